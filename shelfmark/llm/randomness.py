"""Statistical tests for whether a token is uniformly random over an encoding's alphabet."""

import math
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Alphabets of common encodings, smallest first. Each lists its character classes in value order.
ENCODINGS = {
    "decimal": (_DIGITS,),
    "hex": (_DIGITS, "abcdef"),
    "hex_upper": (_DIGITS, "ABCDEF"),
    "base32": (_UPPER, "234567"),
    "base36": (_DIGITS, _LOWER),
    "base36_upper": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_UPPER, _LOWER, _DIGITS + "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS + "-_"),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


class RandomnessResult(NamedTuple):
    """A token's inferred encoding, maximum entropy in bits, and combined p-value."""

    encoding: str
    bits: float
    p_value: float


def assess_randomness(token: str) -> RandomnessResult | None:
    """Test the null hypothesis that the token is random.

    Returns None if the token matches no known encoding or has fewer than two characters. The tests
    are not independent, so their p-values are combined using Simes' method.
    """
    encoding = infer_encoding(token)
    if encoding is None or len(token) < 2:
        return None
    alphabet_size = len(_SYMBOL_VALUES[encoding])
    values = np.fromiter(map(_SYMBOL_VALUES[encoding].get, token), np.int8, len(token))
    counts = Counter(token)
    p_values = sorted(
        [
            symbol_uniformity_p_value(counts, alphabet_size),
            class_uniformity_p_value(counts, ENCODINGS[encoding]),
            runs_p_value(values, alphabet_size),
            serial_correlation_p_value(values, alphabet_size),
        ]
    )
    combined_p_value = min(
        p * len(p_values) / rank for rank, p in enumerate(p_values, 1)
    )
    return RandomnessResult(
        encoding, len(token) * math.log2(alphabet_size), combined_p_value
    )


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    Letter-only tokens are treated as base62: without a digit, there is no evidence of a
    single-case encoding.
    """
    symbols = set(token)
    if token.isalpha() and token.isascii():
        return "base62"
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def symbol_uniformity_p_value(counts: Counter, alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test that all symbols are equally likely."""
    n = counts.total()
    return chi_squared_tail(
        alphabet_size / n * sum(count**2 for count in counts.values()) - n,
        alphabet_size - 1,
    )


def class_uniformity_p_value(counts: Counter, classes: tuple[str, ...]) -> float:
    """Return the chi-squared p-value over character classes (digits, lowercase, uppercase).

    This test can reject randomness even for short tokens.
    """
    expected_per_symbol = counts.total() / sum(map(len, classes))
    statistic = 0.0
    for chars in classes:
        observed = sum(count for symbol, count in counts.items() if symbol in chars)
        statistic += (observed - expected_per_symbol * len(chars)) ** 2 / (
            expected_per_symbol * len(chars)
        )
    return chi_squared_tail(statistic, len(classes) - 1)


def runs_p_value(values: ArrayLike, alphabet_size: int) -> float:
    """Return the runs test p-value. Random values cross their range's midpoint half the time."""
    is_high = np.asarray(values) >= alphabet_size / 2
    crossings = np.count_nonzero(is_high[1:] != is_high[:-1])
    steps = len(is_high) - 1
    return _two_sided_p_value((2 * crossings - steps) / math.sqrt(steps))


def serial_correlation_p_value(values: ArrayLike, alphabet_size: int) -> float:
    """Return the p-value of the lag-1 serial correlation test."""
    # Double the deviations from the midpoint so they are integers and can be stored as int16.
    deviations = 2 * np.asarray(values, np.int16) - (alphabet_size - 1)
    product_sum = (
        int(np.einsum("i,i", deviations[1:], deviations[:-1], dtype=np.int64)) / 4
    )
    return _two_sided_p_value(
        product_sum / ((alphabet_size**2 - 1) / 12 * math.sqrt(len(deviations) - 1))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function using the series for integer degrees of freedom."""
    if not dof or statistic <= 0:
        return 1.0
    half, odd = statistic / 2, dof % 2
    tail = math.erfc(math.sqrt(half)) if odd else 0.0
    term = math.exp(-half) * (2 * math.sqrt(half / math.pi) if odd else 1)
    for index in range(1, dof // 2 + 1):
        tail = tail + term
        term = term * half / (index + odd / 2)
    return min(tail, 1.0)


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
