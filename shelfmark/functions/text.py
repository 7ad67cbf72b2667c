"""Text trimming, tokenisation and pattern matching."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WILDCARD_PATTERN = "[%_]"

_DIGEST_LENGTH = 64


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def normalize_text(text: Column | str, space: str = " ") -> Column:
    """Lowercase and trim the text, then replace each run of whitespace with ``space``."""
    return F.regexp_replace(trim_whitespace(F.lower(text)), r"(?U)\s+", space)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into tokens on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def distinct_words(*cols: Column | str) -> Column:
    """Return the distinct words across one or more text columns, treating nulls as empty."""
    return F.array_distinct(words(F.concat_ws(" ", *cols)))


def char_ngrams(text: Column | str, size: int) -> Column:
    """Extract all character n-grams of exactly ``size`` code points in a single pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def fingerprint(text: Column) -> Column:
    """Return a compact key to reduce shuffle size when text is only compared for equality.

    Text shorter than a SHA-256 hex digest is returned unchanged; anything else is hashed.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def contains_wildcard_pattern(text: Column, pattern: Column | str) -> Column:
    """Return whether ``text`` contains a match for the wildcard ``pattern``.

    ``%`` matches any sequence of characters and ``_`` matches a single character. Everything else
    is literal, including backslashes. A string without wildcards uses a plain ``contains``, which
    can be pushed down to Parquet scans.
    """
    if isinstance(pattern, str):
        if not re.search(WILDCARD_PATTERN, pattern):
            return text.contains(pattern)
        pattern = F.lit(pattern)
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return F.when(has_wildcard, F.rlike(text, _wildcard_to_regex(pattern))).otherwise(
        text.contains(pattern)
    )


def _wildcard_to_regex(pattern: Column) -> Column:
    # The earliest match of each %-delimited segment is always optimal. Atomic groups commit to it,
    # avoiding the catastrophic backtracking that LIKE can hit on patterns with many wildcards.
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    segments = F.split(F.translate(escaped, "_", "."), "%")
    return F.concat(
        F.lit(r"(?s)\A(?>.*?"), F.array_join(segments, ")(?>.*?"), F.lit(")")
    )
