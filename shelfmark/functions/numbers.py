"""String-to-number conversions that return null on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import null_unless_matches

# Stricter than a cast, which also accepts surrounding spaces, "NaN", "Infinity", "1d" and "0x1p3".
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_PARTS_PATTERN = r"\A[+-]?([0-9]*+)\.?([0-9]*+)[eE]?(.*)"


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent, returning null if invalid."""
    number = null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def to_bigint(text: Column) -> Column:
    """Parse a decimal as a bigint, truncating toward zero. Return null if invalid or out of range.

    Digits are parsed without loss of precision. The double is only used to check the magnitude,
    so that an extreme exponent is never expanded.
    """
    magnitude = F.abs(null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double"))
    int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    n_int_digits = F.length(int_part) + F.zeroifnull(exponent.try_cast("int"))
    sign = F.when(text.startswith("-"), "-0").otherwise("0")
    truncated = F.concat(sign, F.rpad(F.concat(int_part, frac_part), n_int_digits, "0"))
    return F.when(magnitude < 1, 0).when(magnitude < 1e19, truncated.try_cast("bigint"))


def round_to_tenth(number: Column) -> Column:
    """Round a double to one decimal place by scaling by ten and rounding half away from zero."""
    return F.round(number * 10) / 10
