"""Replacing personal data by keyed pseudonyms of the same format, in built-in expressions only.

A value is written as digits in mixed radices, such that every combination is again a valid value,
and a Feistel network permutes those. Equal values therefore get equal pseudonyms in all documents,
and different values never share one, with no lookup table and no shuffle.
"""

import datetime
import functools
import hashlib
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import unique_column_name
from shelfmark.plans.lineage import evaluate_once

# Takes digits and their radices, and returns the permuted digits.
Permute = Callable[[Column, Column], Column]

_FEISTEL_ROUNDS = 10

# The formats that are recognised. Where two fit the same text, the earlier one counts.
_PII_PATTERNS = {
    "email": r"[\p{LC}\d][\p{L}\d._%+-]{0,63}+@LABEL(?:\.LABEL){1,8}".replace(
        "LABEL", r"(?:[\p{LC}\d-]{1,63}+|\p{Lo}{1,63})"
    ),
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d[A-Z\d]{3}){1,6}(?: \d{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
    "ipv4": r"(?<!\d\.)(?:OCTET\.){3}OCTET(?!\.\d)".replace(
        "OCTET", r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    ),
    "date": r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d/\d\d/|\d\d\.\d\d\.)(?:19|20)\d\d",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\d){7,14}",
}
PII_KINDS = tuple(_PII_PATTERNS)
# A value may touch letters without case, since scripts such as Chinese put no space around it.
# A date may also touch the time of day that follows it in a timestamp.
_BEFORE = r"(?<![\p{LC}\d])"
_AFTER = r"(?:(?![\p{LC}\d])|(?=T\d\d:))"
_ANY_PII_PATTERN = f"{_BEFORE}(?:{'|'.join(_PII_PATTERNS.values())}){_AFTER}"

# A character is replaced by one of the same alphabet. Characters in none of them stay.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
    "αβγδεζηθικλμνξοπρςστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
)

_DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}
_DAY_FIRST_DATE_FORMATS = {**_DATE_FORMATS, "/": "dd/MM/yyyy"}
# The years 1900 to 2099 have 17 times 4297 days.
_FIRST_DAY = datetime.date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
# The first value and the number of values of an octet with one, two and three digits.
_OCTET_FIRST = [0, 10, 100]
_OCTET_RADIX = [10, 90, 156]
# Areas run to 899 without 666, groups to 99 and serial numbers to 9999, all from 1.
_SSN_RADICES, _UNUSED_AREA = [898, 99, 9999], 666


def pseudonymise(docs: DataFrame, key: str, *, day_first: bool = False) -> DataFrame:
    """Replace the personal data in each whole ``text``, and list it in ``pseudonyms``.

    Each entry has the ``kind`` and the ``pseudonym``, never the original. Texts keep their length
    and separators. What is preserved beyond that:

    - ``email``: the domain, and letters outside the Latin-1, Greek and Russian alphabets.
    - ``phone``: the country code.
    - ``card``: the Luhn remainder, so a valid number stays valid. A mistyped one is still personal,
      so it is replaced too, and stays invalid.
    - ``iban``: the country, the letters and a right checksum. With a wrong one it is left alone.
    - ``ssn`` and ``ipv4``: the valid ranges. Values outside them are left alone.
    - ``date``: a real day from 1900 to 2099, the same in every layout. Others are left alone.
      With slashes the month comes first, unless ``day_first`` is set. A timestamp keeps its time.

    As in any permutation, a value may by chance be its own pseudonym. A digest of ``key`` is part
    of the query plan, so keep plans and event logs as private as the key.

    A null text stays null, with an empty list. Each row is handled alone, whatever its id. A column
    named ``pseudonyms`` is replaced and all others are kept; an empty table stays empty.
    """
    if not key:
        raise ValueError("the key must not be empty")
    secret = hashlib.sha256(key.encode()).hexdigest()
    name = unique_column_name(docs, "values")
    text, values = F.col("text"), F.col(name)
    matches = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_ANY_PII_PATTERN), 0
    )
    replaced = F.transform(matches, lambda value: _replace(value, secret, day_first))

    stand_ins = F.transform(
        values, lambda value: F.coalesce(value["pseudonym"], value["original"])
    )
    pieces = F.zip_with(
        F.split(text, _ANY_PII_PATTERN), stand_ins, lambda a, b: F.concat_ws("", a, b)
    )
    listed = F.transform(
        F.filter(values, lambda value: value["pseudonym"].isNotNull()),
        lambda value: value.dropFields("original"),
    )
    new_text = F.when(F.size(values) > 0, F.array_join(pieces, "")).otherwise(text)
    return (
        docs.withColumn(name, evaluate_once(replaced))
        .withColumns({"text": new_text, "pseudonyms": listed})
        .drop(name)
    )


def feistel_permute(digits: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of all arrays of digits with the given radices.

    The digits at even and at odd places are the two halves. Each round adds to one half, digit by
    digit, a SHA-256 hash of the key and the other half; subtracting it would undo the round.
    """

    def one_round(state: Column, number: Column) -> Column:
        other_half = F.filter(state, lambda _, place: place % 2 != number % 2)
        parts = F.lit(key), number, F.concat(radices, other_half).cast("array<string>")

        def add(seed: Column, digit: Column, place: Column) -> Column:
            pad = F.conv(
                F.sha2(F.concat_ws(",", seed, place), 256).substr(1, 15), 16, 10
            )
            moved = (digit + pad.cast("bigint")) % radices[place]
            return F.when(place % 2 == number % 2, moved).otherwise(digit)

        return _let(
            F.concat_ws(",", *parts),
            lambda seed: F.transform(
                state, lambda digit, place: add(seed, digit, place)
            ),
        )

    rounds = F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))
    return F.aggregate(rounds, digits.cast("array<bigint>"), one_round).cast(
        "array<int>"
    )


def _replace(value: Column, secret: str, day_first: bool) -> Column:
    """The ``kind`` and the ``pseudonym``, which is null if the value fails validation."""
    pseudonym_of = dict(_PSEUDONYMISERS_BY_KIND)
    if day_first:
        pseudonym_of["date"] = functools.partial(
            _pseudonymise_date, layouts=_DAY_FIRST_DATE_FORMATS
        )

    def as_kind(kind: str) -> Column:
        def permute(digits: Column, radices: Column) -> Column:
            return _let(
                radices,
                lambda known: feistel_permute(digits, known, f"{secret},{kind}"),
            )

        pseudonym = pseudonym_of[kind](value, permute).alias("pseudonym")
        return F.struct(F.lit(kind).alias("kind"), pseudonym, value.alias("original"))

    fitting = (
        F.when(value.rlike(f"^(?:{_PII_PATTERNS[kind]})$"), as_kind(kind))
        for kind in PII_KINDS
    )
    return F.coalesce(*fitting)


def _pseudonymise_email(value: Column, permute: Permute) -> Column:
    local = _permute_characters(F.substring_index(value, "@", 1), _ALPHABETS, permute)
    return F.concat_ws("@", local, F.substring_index(value, "@", -1))


def _pseudonymise_phone(value: Column, permute: Permute) -> Column:
    country = F.regexp_extract(value, r"^\+(?:\d{1,3}(?=\D)|\d)|^", 0)
    return F.concat(
        country, _permute_digits(F.substr(value, F.length(country) + 1), permute)
    )


def _pseudonymise_card(value: Column, permute: Permute) -> Column:
    def with_check_digit(body: Column) -> Column:
        missing = _luhn_sum(value) - _luhn_sum(F.concat(body, F.lit("0")))
        return F.concat(body, F.pmod(missing, F.lit(10)))

    return _let(
        _permute_digits(F.left(value, F.length(value) - 1), permute), with_check_digit
    )


def _pseudonymise_iban(value: Column, permute: Permute) -> Column:
    country = value.substr(1, 2)
    account = F.substr(value, F.lit(5))

    def with_checksum(body: Column) -> Column:
        symbols = _split_characters(
            F.concat(F.replace(body, F.lit(" ")), country, F.lit("00"))
        )
        remainder = F.aggregate(
            symbols,
            F.lit(0),
            lambda so_far, symbol: F.concat(so_far, F.conv(symbol, 36, 10)).cast("int")
            % 97,
        )
        return F.concat(country, F.lpad(98 - remainder, 2, "0"), body)

    is_valid = with_checksum(account) == value
    return F.when(is_valid, _let(_permute_digits(account, permute), with_checksum))


def _pseudonymise_ssn(value: Column, permute: Permute) -> Column:
    area, group, serial = (
        F.split(value, "-")[part].cast("int") - 1 for part in range(3)
    )
    digits = F.array(area - (area >= _UNUSED_AREA).cast("int"), group, serial)

    def write(new: Column) -> Column:
        area, group, serial = (new[part] + 1 for part in range(3))
        area += (area >= _UNUSED_AREA).cast("int")
        return F.format_string("%03d-%02d-%04d", area, group, serial)

    return _let(permute(digits, F.lit(_SSN_RADICES)), write)


def _pseudonymise_ipv4(value: Column, permute: Permute) -> Column:
    octets = F.split(value, r"\.")

    def by_length(table: list[int]) -> Column:
        return F.transform(octets, lambda octet: F.lit(table)[F.length(octet) - 1])

    firsts = by_length(_OCTET_FIRST)
    digits = F.zip_with(
        octets.cast("array<int>"), firsts, lambda octet, first: octet - first
    )
    new = permute(digits, by_length(_OCTET_RADIX))
    return F.array_join(
        F.zip_with(new, firsts, lambda digit, first: digit + first), "."
    )


def _pseudonymise_date(
    value: Column, permute: Permute, layouts: Mapping[str, str] = _DATE_FORMATS
) -> Column:
    def write(day: Column) -> Column:
        number = F.datediff(day, F.lit(_FIRST_DAY))
        low = _DAY_RADICES[1]
        new = permute(F.array(F.floor(number / low), number % low), F.lit(_DAY_RADICES))
        new_day = F.date_add(
            F.lit(_FIRST_DAY), _let(new, lambda two: two[0] * low + two[1])
        )
        return F.when(day.isNotNull(), F.call_function("date_format", new_day, layout))

    fitting = (F.when(value.contains(mark), layout) for mark, layout in layouts.items())
    layout = F.coalesce(*fitting)
    year, month, day = (
        F.substr(value, F.instr(layout, field), F.lit(len(field)))
        for field in ("yyyy", "MM", "dd")
    )
    return _let(F.concat_ws("-", year, month, day).try_cast("date"), write)


_PSEUDONYMISERS_BY_KIND = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "ipv4": _pseudonymise_ipv4,
    "date": _pseudonymise_date,
    "phone": _pseudonymise_phone,
}


def _permute_digits(value: Column, permute: Permute) -> Column:
    return _permute_characters(value, (string.digits,), permute)


def _permute_characters(
    value: Column, alphabets: tuple[str, ...], permute: Permute
) -> Column:
    """Permute the characters that are in an alphabet. The rest stay, and do not affect them."""
    any_symbol = f"[{''.join(alphabets)}]"
    symbols = F.regexp_extract_all(value, F.lit(any_symbol), 0)

    def within(homes: Column) -> Column:
        digits = F.zip_with(
            symbols, homes, lambda symbol, home: F.position(symbol, home) - 1
        )
        new = permute(digits, F.transform(homes, F.length))
        return F.zip_with(
            new, homes, lambda digit, home: F.substr(home, digit + 1, F.lit(1))
        )

    def home_of(symbol: Column) -> Column:
        return F.filter(
            F.lit(list(alphabets)), lambda alphabet: alphabet.contains(symbol)
        )[0]

    new_symbols = _let(F.transform(symbols, home_of), within)
    pieces = F.zip_with(
        F.split(value, any_symbol), new_symbols, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(pieces, "")


def _luhn_sum(number: Column) -> Column:
    digits = _split_characters(F.reverse(F.regexp_replace(number, r"\D", ""))).cast(
        "array<int>"
    )
    doubled = F.transform(digits, lambda digit, place: digit * (1 + place % 2))
    return F.aggregate(
        doubled, F.lit(0), lambda total, x: total + x - 9 * (x > 9).cast("int")
    )


def _split_characters(value: Column) -> Column:
    return F.split(value, "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once for an expression that names it several times."""
    return F.transform(F.array(value), body)[0]
