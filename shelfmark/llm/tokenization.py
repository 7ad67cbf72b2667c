"""Token ids and token counts from a ready-made tokenizer file."""

import functools
import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from shelfmark.llm.tasks import (
    iter_chunk_slices,
    array_from_bytes,
    lengths_to_offsets,
    map_text_chunks,
    utf8_bytes,
)

# How much text to give an encoder at once.
TEXT_BYTES = 5 << 20

# Bounds the memory that a worker spends on words it has already encoded.
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_TEXT = 256
_BYTES_PER_CALL = 128 << 10
# The marks that end a clause in Chinese and Japanese, of three bytes each.
_CLAUSE_MARKS = np.array([mark.encode() for mark in "。，、；：？！"])


def resolve_tokenizer_file(path: str | None = None) -> str:
    """The given file, or else the byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_count(tokenizer: str | None = None, text: str = "text") -> Column:
    """A column to select: the number of tokens in each whole text, 0 for null."""
    path = resolve_tokenizer_file(tokenizer)

    def count(texts: pa.Array) -> np.ndarray:
        return np.diff(encoder(path).encode(texts)[1])

    return map_text_chunks(count, "bigint", text, TEXT_BYTES)


class Encoder:
    """Gives exactly the tokenizer's ids, but asks it about each distinct word only once.

    Byte-level BPE never merges across the end of a word, so texts can be cut there. Other kinds of
    tokenizer are given whole texts.
    """

    def __init__(self, path: str) -> None:
        # A task has one core to itself.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _encodes_words_independently(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of_id[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of their edges."""
        data, edges = utf8_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._by_word:
            raw = data.tobytes()
            is_cut[2:-1] = _word_boundary_mask(
                data, not any(token in raw for token in self._added)
            )
        is_cut[edges] = True
        cuts = np.flatnonzero(is_cut)
        words = array_from_bytes(data, cuts, pa.large_string()).dictionary_encode()
        ids, word_edges = utf8_bytes(self._recall(words.dictionary).take(words.indices))
        return ids.view(np.uint32), word_edges[np.searchsorted(cuts, edges)] // 4

    def _recall(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, as bytes."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Remembered words that are not asked for land on a spare last entry.
        entry = np.full(len(words) + 1, -1)
        entry[pc.index_in(self._words, words).fill_null(-1)] = np.arange(
            len(self._words)
        )
        entry = entry[:-1]
        new = np.flatnonzero(entry < 0)
        is_plain = np.array(
            pc.match_substring_regex(words.take(new), r"^[ \n]\pL+$"), bool
        )
        plain = new[is_plain & self._by_word]
        other = new[~(is_plain & self._by_word)]
        entry[np.concatenate([plain, other])] = len(self._words) + np.arange(len(new))
        plain = words.take(plain)
        other = words.take(other)
        learnt = [self._encode_joined(plain), self._encode_each(other)]
        self._ids = pa.concat_arrays([self._ids, *learnt])
        self._words = pa.concat_arrays([self._words, plain, other])
        return self._ids.take(entry)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        batches = (
            texts[rows].to_pylist()
            for rows in iter_chunk_slices(texts, _BYTES_PER_CALL)
        )
        encoded = (one for batch in batches for one in encode(batch))
        return pa.array(
            [array("I", one.ids).tobytes() for one in encoded], pa.large_binary()
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode many words as one text, and tell their ids apart by the bytes that they cover."""
        data, edges = utf8_bytes(words)
        texts = array_from_bytes(
            data, np.append(edges[::_WORDS_PER_TEXT], edges[-1]), pa.large_string()
        )
        ids, _ = utf8_bytes(self._encode_each(texts))
        covered = lengths_to_offsets(self._bytes_of_id[ids.view(np.uint32)])
        return array_from_bytes(ids, 4 * np.searchsorted(covered, edges))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This process's encoder for a file, which every executor must be able to read."""
    return Encoder(path)


def _encodes_words_independently(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _word_boundary_mask(data: np.ndarray, at_punctuation: bool) -> np.ndarray:
    """From the third byte on: does the byte-level splitter surely start anew here?"""
    byte = data[2:]
    before = data[1:-1]
    lead = data[:-2]
    # These are printable ASCII and U+00C0 to U+07FF, none of which is white space.
    after_visible = ((before > 0x20) & (before < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    is_end = ((byte == ord(" ")) | (byte == ord("\n"))) & after_visible
    if at_punctuation:
        after_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
        is_end |= after_letter & (byte < ord("A"))
        is_end[_find_clause_boundaries(data) - 2] = True
    return is_end


def _find_clause_boundaries(data: np.ndarray) -> np.ndarray:
    """Where a mark follows an ideograph, U+5000 to U+8FFF. Such text has no spaces to cut it at."""
    ends = 3 + np.flatnonzero(data[:-5] - np.uint8(0xE5) < 4)
    following = (
        np.column_stack([data[ends + offset] for offset in range(3)]).view("S3").ravel()
    )
    return ends[np.isin(following, _CLAUSE_MARKS) | (data[ends] < ord("A"))]
