"""Pseudonymisation is one-to-one and preserves format and validity. All PII here is synthetic."""

import datetime
import ipaddress
import itertools
import re

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, pseudonyms
from tests.llm.corpus import make_documents_df

EXAMPLES = {
    "Zoé.Smith+42@mail7.example.com": "email",
    "Иван.Петров@example.org": "email",
    "νικος@example.org": "email",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111111111111111": "card",
    "3782 822463 10005": "card",
    "078-05-1120": "ssn",
    "192.0.2.33": "ipv4",
    "1984-02-29": "date",
    "12/31/1999": "date",
    "+1 (017) 555-0113": "phone",
    "202.555.0178": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymise_texts(spark, texts, key="key"):
    return [
        row.text
        for row in pseudonyms.pseudonymise(
            make_documents_df(spark, texts), key
        ).collect()
    ]


def shape(text):
    return re.sub(r"\d", "0", re.sub(r"[^\W\d]", "a", text))


def luhn_remainder(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def test_feistel_network_permutes_entire_domain(spark):
    radices = [3, 10, 7]
    domain = [list(digits) for digits in itertools.product(*map(range, radices))]
    digits_df = spark.createDataFrame(
        [(digits,) for digits in domain], "digits array<int>"
    )
    permuted_df = digits_df.select(
        pseudonyms.feistel_permute(F.col("digits"), F.lit(radices), "key")
    )
    outputs = [row[0] for row in permuted_df.collect()]
    assert sorted(outputs) == domain
    assert sum(map(list.__eq__, outputs, domain)) < 8


def test_preserves_format_of_each_pii_type(spark):
    texts = [f"«{value}», 🙂 {value}." for value in EXAMPLES]
    rows = pseudonyms.pseudonymise(make_documents_df(spark, texts), "key").collect()
    for (value, kind), row in zip(EXAMPLES.items(), rows, strict=True):
        pseudonym = row.pseudonyms[0].pseudonym
        assert (
            row.pseudonyms == [(kind, pseudonym)] * 2
            and row.text == f"«{pseudonym}», 🙂 {pseudonym}."
        )
        assert pseudonym != value and shape(pseudonym) == shape(value)
    second_pass = pseudonyms.pseudonymise(
        make_documents_df(spark, [row.text for row in rows]), "key"
    ).collect()
    assert [row.pseudonyms[0].kind for row in second_pass] == list(EXAMPLES.values())
    assert not {*pseudonymise_texts(spark, texts, "other key")} & {
        row.text for row in rows
    }


def test_pseudonyms_are_consistent_across_formats(spark):
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    phones = ["+1 (202) 555-0178", "202-555-0178", "+12025550178"]
    dates = {
        "2001-03-04": "%Y-%m-%d",
        "03/04/2001": "%m/%d/%Y",
        "04.03.2001": "%d.%m.%Y",
    }
    pseudonymised = pseudonymise_texts(spark, [*cards, *phones, *dates])
    assert len({re.sub(r"\D", "", card) for card in pseudonymised[:3]}) == 1
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in pseudonymised[3:6]}) == 1
    assert (
        len(set(map(datetime.datetime.strptime, pseudonymised[6:], dates.values())))
        == 1
    )


def test_date_in_timestamp_gets_same_pseudonym_as_plain_date(spark):
    date, timestamp, code = pseudonymise_texts(
        spark, ["1984-02-29", "1984-02-29T10:15:00Z", "1984-02-29TX7"]
    )
    assert date != "1984-02-29" and (timestamp, code) == (
        f"{date}T10:15:00Z",
        "1984-02-29TX7",
    )


def test_slash_dates_can_be_parsed_day_first(spark):
    docs = make_documents_df(spark, ["25/12/1999 1999-12-25 12/25/1999"])
    [row] = pseudonyms.pseudonymise(docs, "key", day_first=True).collect()
    slash_date, iso_date, invalid_date = row.text.split()
    assert (
        slash_date
        == f"{datetime.date.fromisoformat(iso_date):%d/%m/%Y}"
        != "25/12/1999"
    )
    assert invalid_date == "12/25/1999"


def test_detects_pii_in_scripts_written_without_spaces(spark):
    *standalone, joined = pseudonymise_texts(
        spark, [*EXAMPLES, f"请联系{'或者'.join(EXAMPLES)}谢谢"]
    )
    assert joined == f"请联系{'或者'.join(standalone)}谢谢"


def test_distinct_values_get_distinct_valid_pseudonyms(spark):
    numbers = range(400)
    cards = [f"4000123412340{n:03d}" for n in numbers]
    dates = [
        str(datetime.date(2099, 12, 31) - datetime.timedelta(183 * n)) for n in numbers
    ]
    ips = [f"10.{n // 256}.0.{n % 256}" for n in numbers]
    ssns = [f"{area}-01-0001" for area in range(499, 900) if area != 666]
    pseudonymised = pseudonymise_texts(
        spark, [" ; ".join(values) for values in (cards, dates, ips, ssns)]
    )
    new_cards, new_dates, new_ips, new_ssns = pseudonymised = [
        text.split(" ; ") for text in pseudonymised
    ]
    assert [len(set(values)) for values in pseudonymised] == [400] * 4
    assert list(map(luhn_remainder, new_cards)) == list(map(luhn_remainder, cards))
    assert all(
        1900 <= datetime.date.fromisoformat(date).year <= 2099 for date in new_dates
    )
    assert all(map(ipaddress.IPv4Address, new_ips))
    valid_ssn = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
    assert all(map(valid_ssn.fullmatch, new_ssns))


def test_invalid_values_are_unchanged(spark):
    texts = [
        "2023-02-30 13/01/2020 1850-01-01 GB83WEST12345698765432",
        "256.1.1.1 1.2.3.4.5 version 2.0.1 666-12-3456 000-12-3456",
        "order 123456789012 id9f4111111111111111a 123456789012345678901234 a@b",
        "",
        None,
    ]
    rows = pseudonyms.pseudonymise(make_documents_df(spark, texts), "key").collect()
    assert [(row.text, row.pseudonyms) for row in rows] == [
        (text, []) for text in texts
    ]


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymise_texts(spark, [], "")


def test_pseudonymises_sample_documents_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    pseudonymised_df = jobs.pseudonymise_documents(spark, sample_dir)
    plan = pseudonymised_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    rows = pseudonymised_df.join(
        docs.withColumnRenamed("text", "old"), "doc_id"
    ).collect()
    for row in rows:
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", row.old)
        assert not any(value in row.text for value in pii_pattern.findall(row.old))
    assert sum(row.n_replaced for row in rows) > 20
