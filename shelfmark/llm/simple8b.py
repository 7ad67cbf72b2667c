"""Vectorised Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010).

The top 4 bits of each little-endian 64-bit word select the layout of its 60-bit payload, with the
first id in the least significant bits. Words never cross a block boundary, so each block can be
decoded independently. Ids of ``ESCAPE`` or more are encoded as ``ESCAPE`` and stored in full in a
separate array, so that one large id does not force its neighbours into more words.
"""

from typing import NamedTuple

import numpy as np

from shelfmark.llm.tasks import lengths_to_offsets

BLOCK_IDS = 256
ESCAPE = (1 << 20) - 1

# Ids per word and bits per id, indexed by selector.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
_PAYLOAD_BITS = np.uint64(60)
_NO_FIT_SENTINEL = 255


class PackedIds(NamedTuple):
    """Encoded ids. Each offsets array holds the start of every block, then the total length."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Encode ids by greedily packing as many consecutive ids as fit into each word."""
    values = np.minimum(ids, ESCAPE).astype(np.uint32)
    best_selectors = _densest_selectors(values)
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    # Each word starts where the previous one ends, so vectorise across blocks, one word per step.
    is_start = np.zeros(len(ids), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + _COUNTS[best_selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    starts = np.flatnonzero(is_start)

    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << _PAYLOAD_BITS
    for word_indices, slots, shifts, _ in _group_by_selector(selectors):
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + slots] << shifts
        )
    escape_indices = np.flatnonzero(values == ESCAPE)
    word_offsets, escape_offsets = (
        np.searchsorted(indices, block_offsets) for indices in (starts, escape_indices)
    )
    return PackedIds(words, word_offsets, ids[escape_indices], escape_offsets)


def decode(packed: PackedIds, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the ids in blocks ``[first_block, end_block)``, or in all blocks by default."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(_COUNTS[selectors])
    ids = np.empty(starts[-1], "<u4")
    for word_indices, slots, shifts, mask in _group_by_selector(selectors):
        ids[starts[word_indices] + slots] = (words[word_indices] >> shifts) & mask
    escape_start, escape_end = packed.escape_offsets[[first_block, end_block]]
    ids[ids == ESCAPE] = packed.escapes[escape_start:escape_end]
    return ids


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position, within its block."""
    widths = np.frexp(values.astype(np.float32))[1].astype(np.uint8)
    padded = np.pad(
        widths, (0, -len(values) % BLOCK_IDS), constant_values=_NO_FIT_SENTINEL
    )
    max_widths = padded.reshape(-1, BLOCK_IDS)
    span = 1
    selectors = np.full(max_widths.shape, len(_COUNTS) - 1, np.uint8)
    # If a selector fits, so do all later ones. ``max_widths`` is the sliding-window maximum bit
    # width over the next ``span`` ids.
    for count, width in zip(_COUNTS[-2::-1], _WIDTHS[-2::-1], strict=True):
        max_widths = np.maximum(
            max_widths[:, : span - count], max_widths[:, count - span :]
        )
        span = count
        selectors[:, : max_widths.shape[1]] -= max_widths <= width
    return selectors.ravel()[: len(values)]


def _group_by_selector(selectors: np.ndarray):
    """Yield the word indices, slot and shift column vectors, and bit mask of each used selector."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        slots = np.arange(_COUNTS[selector])[:, None]
        width = int(_WIDTHS[selector])
        shifts = (slots * width).astype(np.uint64)
        mask = np.uint64((1 << width) - 1)
        yield np.flatnonzero(selectors == selector), slots, shifts, mask
