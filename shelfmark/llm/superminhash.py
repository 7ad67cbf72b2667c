"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfmark.llm.tasks import lengths_to_offsets, mix64

# SplitMix64 increment: each addition advances the state, which is mixed into a random number.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)
# Each element needs its own slot permutation, so cap the batch size to bound memory usage.
_ELEMENTS_AT_ONCE = 1 << 16


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``n_words`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = np.array(pc.binary_length(word_lists.flatten())) > 0
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    text_ids = word_lists.value_parent_indices().to_numpy()[is_word]
    word_counts = np.bincount(text_ids, minlength=len(texts))

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padding = n_words - 1
    offsets = lengths_to_offsets(word_counts + padding)
    stream = np.zeros(offsets[-1] + padding, np.uint64)
    stream[np.arange(len(text_ids)) + padding * text_ids] = hashes[
        words.indices.to_numpy()[is_word]
    ]
    shingles = stream[: offsets[-1]]
    for shift in range(1, n_words):
        shingles = mix64(shingles) + stream[shift : shift + offsets[-1]]
    n_shingles = np.maximum(word_counts - padding, word_counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + n])
        for start, n in zip(offsets, n_shingles, strict=False)
    ]


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Return ``n_slots`` values per set; the share of equal slots estimates Jaccard similarity.

    Each element generates its own permutation of the slots. Its hash value for the slot at rank
    ``j`` is ``j`` plus a random fraction, which is stored in the low 32 bits. Each slot keeps its
    minimum value. Because an element uses each rank only once, the minimums come from more distinct
    elements than with independent hashes, which lowers the variance.
    """
    signatures = np.full((len(sets), n_slots), np.iinfo(np.uint64).max, np.uint64)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        batch = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_ids[batch][[0, -1]]
        _update_slot_minimums(
            signatures[first : last + 1], elements[batch], set_ids[batch] - first
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature into a key that matches when all its slots match."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * _GOLDEN_GAMMA
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)


def _update_slot_minimums(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``signatures`` in place using vectorized Fisher-Yates shuffles with early stopping."""
    n_slots = signatures.shape[1]
    n_elements = len(elements)
    slots = np.repeat(np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), n_elements)
    active, state = np.arange(n_elements), elements
    for rank in range(n_slots):
        state = state + _GOLDEN_GAMMA
        random_bits = mix64(state)
        swap_offset = (
            (random_bits >> _HALF) * np.uint64(n_slots - rank) >> _HALF
        ).view(np.int64)
        current_idx = active + rank * n_elements
        swap_idx = current_idx + swap_offset * n_elements
        slot, slots[swap_idx] = slots[swap_idx], slots[current_idx]
        hash_values = (random_bits & _LOW_HALF) | (np.uint64(rank) << _HALF)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, hash_values)

        # Once every slot of a set is filled, higher ranks cannot lower its minimums.
        remaining = np.flatnonzero((signatures.max(axis=1) >> _HALF > rank)[set_ids])
        if not len(remaining):
            return
        if len(remaining) < len(active):
            active = active[remaining]
            state = state[remaining]
            set_ids = set_ids[remaining]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
