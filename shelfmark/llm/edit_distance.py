"""Exact edit distance between a pattern and its best-matching substring of a longer sequence."""

import functools
from collections.abc import Hashable, Iterator, Sequence

import numpy as np

_SECTION_CHARS = 64


def closest_part(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the ``text[start:end]`` closest to the pattern.

    Ties are broken by earliest end position, then by shortest length.
    """
    distances = list(_myers_distances(pattern, text, anchored=False))
    min_distance = min(distances)
    end = distances.index(min_distance)
    reverse_distances = _myers_distances(pattern[::-1], text[:end][::-1], anchored=True)
    length = next(
        length for length, dist in enumerate(reverse_distances) if dist == min_distance
    )
    return min_distance, end - length, end


def find_approximate_matches(
    patterns: Sequence[str], max_edits: np.ndarray, text: str
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each section of the text with the indices of the patterns with a match ending in it.

    A pattern matches if it is within its ``max_edits`` of a substring. All patterns are packed into
    one bit vector (Hyyrö, Fredriksson and Navarro, 2005). The bits above each pattern count its
    remaining edit budget, and the counter's top bit is set while that budget is non-negative.
    """
    lengths = np.array([len(pattern) for pattern in patterns])
    counter_width = int(max(lengths.max(), max_edits.max())).bit_length() + 1
    padded = "".join(pattern + " " * counter_width for pattern in patterns)
    symbols = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    counters = (np.cumsum(lengths + counter_width) - counter_width)[
        :, None
    ] + np.arange(counter_width)

    def to_bitmask(positions: np.ndarray) -> int:
        bits = np.zeros(len(symbols), bool)
        bits[positions] = True
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    row_mask = ((1 << len(symbols)) - 1) ^ to_bitmask(counters)
    last_row_mask = to_bitmask(counters[:, 0])
    get_eq_mask = functools.lru_cache(
        lambda symbol: to_bitmask(symbols == ord(symbol)) & row_mask
    )
    initial_budgets = (1 << counter_width - 1) + max_edits - lengths
    budgets = to_bitmask(
        counters[initial_budgets[:, None] >> np.arange(counter_width) & 1 == 1]
    )
    top_bytes, top_bits = np.divmod(counters[:, -1], 8)
    vert_pos, vert_neg = row_mask, 0
    for start in range(0, len(text), _SECTION_CHARS):
        section = text[start : start + _SECTION_CHARS]
        match_bits = 0
        for eq_mask in map(get_eq_mask, section):
            diag_zero = (
                (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask | vert_neg
            ) & row_mask
            horiz_pos = (vert_neg | row_mask ^ (diag_zero | vert_pos)) << 1
            horiz_neg = (vert_pos & diag_zero) << 1
            budgets += (horiz_neg & last_row_mask) - (horiz_pos & last_row_mask)
            vert_pos = (horiz_neg | row_mask ^ (diag_zero | horiz_pos)) & row_mask
            vert_neg = horiz_pos & diag_zero
            match_bits |= budgets
        match_bytes = np.frombuffer(
            match_bits.to_bytes(len(symbols) // 8 + 1, "little"), np.uint8
        )
        yield section, np.flatnonzero(match_bytes[top_bytes] >> top_bits & 1)


def _myers_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator[int]:
    """Yield the minimum distance at each end position, using Myers' bit-vector algorithm (1999)."""
    eq_masks: dict[Hashable, int] = {}
    for index, symbol in enumerate(pattern):
        eq_masks[symbol] = eq_masks.get(symbol, 0) | 1 << index
    distance = len(pattern)
    last_row_mask = 1 << distance
    vert_pos, vert_neg = last_row_mask - 1, 0
    yield distance
    for symbol in text:
        eq_mask = eq_masks.get(symbol, 0)
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | anchored
        horiz_neg = (vert_pos & diag_zero) << 1
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & (last_row_mask - 1)
        vert_neg = horiz_pos & diag_zero & (last_row_mask - 1)
        yield distance
