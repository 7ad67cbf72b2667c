"""Bit-sampling LSH on the CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016).

The embedding is a random walk over a string. Each step emits the current symbol, then advances or
stays in place based on a random function of the step and that symbol. After an insertion or
deletion, two walks diverge until they realign, after which their output is identical. A small edit
distance thus maps to a small Hamming distance, and sampled coordinates form an LSH key.

Here the random function is a per-step bit XOR a per-symbol bit. Sixteen steps therefore depend
only on the bits of the next sixteen symbols and can be computed with a single table lookup.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from shelfmark.llm.tasks import concat_ranges

_STEPS_PER_JUMP = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Check prefix keys against the index at these sample counts to prune walks that cannot match.
_CHECK_AFTER_JUMPS = (5, 7)
_FILTER_CELLS_PER_KEY, _MIN_FILTER_BITS = 8, 19
# Small enough for a batch's arrays to fit in the CPU cache.
_WALK_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding. Each list in ``jumps`` advances to the next sampled coordinate."""

    symbol_hash: np.uint8
    step_bits: np.ndarray
    jumps: list[list[np.ndarray]]

    @classmethod
    def random(cls, width: int, n_samples: int, rng: np.random.Generator) -> "Walk":
        """Generate a walk over about ``width`` symbols, advancing every other step on average."""
        stride = max(2, 2 * width // n_samples)
        gaps = rng.integers(stride // 2, stride + stride // 2, n_samples, endpoint=True)
        sample_steps = np.cumsum(gaps)
        bits = rng.integers(0, 2, sample_steps[-1], np.uint16)
        jumps = [
            [
                _build_jump_table(segment[i : i + _STEPS_PER_JUMP])
                for i in range(0, len(segment), _STEPS_PER_JUMP)
            ]
            for segment in np.split(bits, sample_steps[:-1])
        ]
        return cls(np.uint8(2 * rng.integers(16, 112) + 1), bits, jumps)

    def symbol_bits(self, data: np.ndarray) -> np.ndarray:
        """Hash each symbol to a pseudorandom bit."""
        return (data * self.symbol_hash).view(np.int8) < 0

    def keys(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        filters: dict[int, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """Run vectorized walks and return the starts that pass the filters, their ends and keys.

        Keys are returned for each sample count. ``data`` must extend past the end of every walk.
        """
        lookahead = _pack_16_bit_windows(self.symbol_bits(data))
        positions = starts.copy()
        key = np.zeros(len(starts), np.uint64)
        keys = {}
        for n_sampled, jump_tables in enumerate(self.jumps, 1):
            for jump_table in jump_tables:
                positions += _take_unchecked(
                    jump_table, _take_unchecked(lookahead, positions)
                )
            keys[n_sampled] = key = key + _take_unchecked(data, positions)
            key *= _HASH_MULTIPLIER
            if filters and n_sampled in filters:
                bitmap = filters[n_sampled]
                passing_idx = np.flatnonzero(
                    _take_unchecked(bitmap, _bucket_index(key, len(bitmap)))
                )
                starts = starts[passing_idx]
                positions = positions[passing_idx]
                key = key[passing_idx]
        return starts, positions, keys


class HashTable:
    """An LSH index of item windows, keyed by a single walk and probed with query windows."""

    def __init__(
        self, walk: Walk, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> None:
        """Index the windows at ``starts`` whose walk ends before the corresponding limit."""
        _, ends, keys = walk.keys(data, starts)
        full_keys = keys[max(keys)]
        valid_idx = np.flatnonzero(ends < limits)
        valid_idx = valid_idx[np.argsort(full_keys[valid_idx], kind="stable")]
        # Keep only the first and last window with the same key and limit; the windows in between
        # produce no additional candidates.
        is_duplicate = (np.diff(full_keys[valid_idx]) == 0) & (
            np.diff(limits[valid_idx]) == 0
        )
        valid_idx = np.delete(
            valid_idx, 1 + np.flatnonzero(is_duplicate[:-1] & is_duplicate[1:])
        )

        self._walk = walk
        self._keys = full_keys[valid_idx]
        self._starts = starts[valid_idx]
        n_buckets = 1 << max(
            _MIN_FILTER_BITS, (_FILTER_CELLS_PER_KEY * len(valid_idx)).bit_length()
        )
        self._filters = {
            n_sampled: np.zeros(n_buckets, bool) for n_sampled in _CHECK_AFTER_JUMPS
        }
        for n_sampled, bitmap in self._filters.items():
            bitmap[_bucket_index(keys[n_sampled][valid_idx], n_buckets)] = True

    def merge_crowds(
        self, max_windows: int, merge_starts: Callable[[np.ndarray], int]
    ) -> None:
        """Collapse each key shared by more than ``max_windows`` windows into a single entry.

        ``merge_starts`` maps the windows' start offsets to the placeholder stored for that key.
        """
        _, first_idx, counts = np.unique(
            self._keys, return_index=True, return_counts=True
        )
        keep_mask = np.ones(len(self._keys), bool)
        for first, end in np.column_stack([first_idx, first_idx + counts])[
            counts > max_windows
        ].tolist():
            self._starts[first] = merge_starts(self._starts[first:end])
            keep_mask[first + 1 : end] = False
        self._keys, self._starts = self._keys[keep_mask], self._starts[keep_mask]

    def collisions(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired arrays of query and indexed start offsets whose windows share a key."""
        for batch in np.split(
            starts, range(_WALK_BATCH_SIZE, len(starts), _WALK_BATCH_SIZE)
        ):
            if len(batch):
                batch_data = data[batch[0] : batch[-1] + len(self._walk.step_bits) + 1]
                candidates, _, keys = self._walk.keys(
                    batch_data, batch - batch[0], self._filters
                )
                full_keys = keys[max(keys)]
                first_idx = self._keys.searchsorted(full_keys)
                n_matches = self._keys.searchsorted(full_keys, "right") - first_idx
                yield batch[0] + candidates.repeat(n_matches), self._starts[
                    concat_ranges(first_idx, n_matches)
                ]


def _build_jump_table(step_bits: np.ndarray) -> np.ndarray:
    """Precompute how far the given steps advance for every possible 16-bit lookahead."""
    lookahead = np.arange(1 << _STEPS_PER_JUMP, dtype=np.uint16)
    offsets = np.zeros_like(lookahead)
    for bit in step_bits:
        offsets += (lookahead >> offsets ^ bit) & 1
    return offsets.astype(np.uint8)


def _pack_16_bit_windows(bits: np.ndarray) -> np.ndarray:
    """Pack the 16 bits starting at each position into a uint16, least significant bit first."""
    packed_8 = bits.astype(np.uint8)
    for shift in (1, 2, 4):
        packed_8[:-shift] += packed_8[shift:] * np.uint8(1 << shift)
    packed_16 = packed_8.astype(np.uint16)
    packed_16[:-8] |= packed_16[8:] << 8
    return packed_16


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. Wrapping is faster than bounds checking."""
    return table.take(indices, mode="wrap")


def _bucket_index(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys >> np.uint64(65 - n_buckets.bit_length())).view(np.int64)
