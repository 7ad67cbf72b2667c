"""Strict JSON object parsing that preserves numeric literals.

``from_json`` alone rewrites ``1.50`` as ``1.5``, cannot distinguish ``true`` from ``"true"`` and
ignores trailing content after the first value. To avoid this, each string and number is first
rewritten as a string with a marker prefix. Unprefixed values are booleans, arrays or objects.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKER_PREFIX = "="
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Skip numbers used as object keys so that the parser still rejects them.
_NUMBER_PATTERN = (
    r"(?<![0-9])((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*+:)"
)
# Guard against unterminated strings, where each escaped quote would trigger a scan to end of input.
_BALANCED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_STRING_PATTERN})*+\z'

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str(2**31 - 1),
}


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the given top-level keys for use with ``is_object``, ``has_value`` and ``scalar``."""
    balanced = F.when(text.rlike(_BALANCED_QUOTES_PATTERN), text)
    prefixed = F.regexp_replace(
        balanced, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"{_MARKER_PREFIX}$1$2"'
    )
    # The unprefixed sentinel is the second element only if the input is exactly one JSON value.
    wrapped = F.concat(F.lit('{"items":['), prefixed, F.lit(',{"closing":true}]}'))
    fields_ddl = ", ".join(f"`{_MARKER_PREFIX}{key}`: string" for key in keys)
    schema = f"items array<struct<{fields_ddl}, closing: boolean>>, error string"
    return F.from_json(wrapped, schema, _PARSER_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Return whether the entire input was a single well-formed JSON object."""
    payload = F.get(parsed["items"], 0)
    sentinel = F.get(parsed["items"], 1)
    return (
        parsed["error"].isNull() & payload.isNotNull() & sentinel["closing"].isNotNull()
    )


def has_value(parsed: Column, key: str) -> Column:
    """Return whether the object has a non-null value for ``key``."""
    return _get_field(parsed, key).isNotNull()


def scalar(parsed: Column, key: str) -> Column:
    """Return the string or original numeric literal for ``key``, or null for any other type."""
    value = _get_field(parsed, key)
    return F.when(
        value.startswith(_MARKER_PREFIX),
        F.substr(value, F.lit(len(_MARKER_PREFIX) + 1)),
    )


def _get_field(parsed: Column, key: str) -> Column:
    return F.get(parsed["items"], 0)[_MARKER_PREFIX + key]
