"""Licence notice detection using dictionary compression.

A candidate block is the text around trigger keywords. It is compressed once without a dictionary,
and then with each template as a raw zstandard dictionary. Templates are ranked by bytes saved, and
each candidate is verified in rank order with an exact word-level diff.

The savings from a short template can be lost in the noise of the compressed size, so a template is
also verified, regardless of savings, if the block contains enough of its words to match.
"""

import difflib
import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.edit_distance import closest_part
from shelfmark.llm.license_templates import (
    TRIGGER_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    Template,
)
from shelfmark.llm.tasks import map_text_chunks

_NOTICES_SCHEMA = """array<struct<license: string, category: string, start: bigint, end: bigint,
saved_bytes: int, rank: int, n_differences: int, differences: array<string>>>"""

_WORD_PATTERN = re.compile(r"\d+\.\d+|[^\W_]+")
# A match saves about half the template's length, minus a few bytes for the back-reference.
_MIN_SAVING, _REFERENCE_BYTES = 0.2, 6
_COMPRESSION_LEVEL = 9
_NEGATIONS = frozenset({"not", "never"})


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = TRIGGER_KEYWORDS,
    max_difference: float = 0.2,
) -> DataFrame:
    """Scan each full ``text`` and return one row per licence notice, with its ``doc_id``.

    ``max_difference`` is the fraction of a template's words that may differ, provided none is a
    distinguishing word. Case, punctuation and layout are ignored. Each row has the ``license`` and
    ``category``, ``start`` and ``end`` offsets in code points, ``saved_bytes`` and its ``rank``
    within the block, and the word edits as ``n_differences`` and ``differences``. Ties are broken
    by template order.

    Null and empty texts have no notices. Rows are scanned independently, regardless of id. Other
    columns are ignored, and empty input produces empty output.
    """
    settings = tuple(templates), tuple(cues), max_difference
    _get_scanner(*settings)
    notices = map_text_chunks(
        lambda texts: _get_scanner(*settings).scan(texts), _NOTICES_SCHEMA
    )
    return docs.select("doc_id", notices.alias("notices")).select(
        "doc_id", F.inline("notices")
    )


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[Template], cues: Sequence[str], max_difference: float
    ) -> None:
        self._templates = templates
        self._max_difference = max_difference
        self._cue = re.compile("|".join(re.escape(keyword.lower()) for keyword in cues))
        self._wordings = [
            _WORD_PATTERN.findall(template.text.lower()) for template in templates
        ]
        self._dictionaries = [" ".join(words).encode() for words in self._wordings]
        self._alone = _build_compressor(None)
        self._primed = [
            _build_compressor(dictionary) for dictionary in self._dictionaries
        ]
        self._reach = max(map(self._farthest_from_cue, self._wordings), default=0)
        self._longest = 2 * max(map(len, self._wordings), default=1)

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the notices in each text, ordered by position."""
        notices = [[] for _ in range(len(texts))]
        has_keyword = pc.match_substring_regex(
            texts, self._cue.pattern, ignore_case=True
        )
        for row in np.flatnonzero(has_keyword).tolist():
            text = texts[row].as_py()
            words = [match[0].lower() for match in _WORD_PATTERN.finditer(text)]
            blocks = list(self._blocks(words))
            matches = [
                notice for block in blocks for notice in self._read(words, *block)
            ]
            spans = np.fromiter(
                map(re.Match.span, _WORD_PATTERN.finditer(text if matches else "")),
                "i8,i8",
            )
            for start, end, template, *details in sorted(matches):
                span = spans[start][0], spans[end - 1][1]
                notices[row].append(
                    (template.license, template.category, *span, *details)
                )
        return notices

    def _farthest_from_cue(self, template_words: list[str]) -> int:
        """Return the maximum distance in words to the nearest keyword, allowing for insertions."""
        keyword_indices = np.flatnonzero(
            [bool(self._cue.search(word)) for word in template_words]
        )
        if not len(keyword_indices):
            raise ValueError(
                f"this template holds none of the cues: {' '.join(template_words)}"
            )
        max_distance = (
            np.abs(np.arange(len(template_words))[:, None] - keyword_indices)
            .min(axis=1)
            .max()
        )
        return int(max_distance + self._max_difference * len(template_words))

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield word ranges near keywords, split with overlap so every notice fits in one block."""
        is_near_keyword = np.zeros(len(words), bool)
        for index, word in enumerate(words):
            if self._cue.search(word):
                is_near_keyword[
                    max(0, index - self._reach) : index + self._reach + 1
                ] = True
        boundaries = np.flatnonzero(
            np.diff(is_near_keyword, prepend=False, append=False)
        )
        for range_start, range_end in boundaries.reshape(-1, 2).tolist():
            for start in range(range_start, range_end, self._longest):
                yield start, min(start + 2 * self._longest, range_end)

    def _read(
        self, words: list[str], block_start: int, block_end: int
    ) -> Iterator[tuple]:
        """Verify a block's candidate templates by rank, masking matched words to prevent reuse."""
        block = words[block_start:block_end]
        for rank, (saved_bytes, index) in enumerate(self._winners(block), 1):
            template_words = self._wordings[index]
            unmatched = list(block)
            while True:
                distance, start, stop = closest_part(template_words, unmatched)
                if (
                    distance > self._max_difference * len(template_words)
                    or start == stop
                ):
                    break
                edits = _diff_wording(template_words, unmatched[start:stop])
                unmatched[start:stop] = blanks = [""] * (stop - start)
                is_negated = _NEGATIONS & {
                    *words[max(0, block_start + start - 2) : block_start + start]
                }
                if edits is None or is_negated:
                    continue
                block[start:stop] = blanks
                # A notice starting in the overlap may be truncated, so the next block reports it.
                if start < self._longest:
                    words[block_start + start : block_start + stop] = blanks
                    template = self._templates[index]
                    yield block_start + start, block_start + stop, template, saved_bytes, rank, distance, edits

    def _winners(self, block: list[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, index) for templates that save enough or may match, best first."""
        data = " ".join(block).encode()
        vocabulary = set(block)
        baseline_size = len(self._alone.compress(data))
        savings = (
            baseline_size - len(compressor.compress(data))
            for compressor in self._primed
        )
        candidates = [
            (saved_bytes, index)
            for index, saved_bytes in enumerate(savings)
            if saved_bytes + _REFERENCE_BYTES
            >= _MIN_SAVING * len(self._dictionaries[index])
            or self._may_match(self._wordings[index], vocabulary)
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _may_match(self, template_words: list[str], vocabulary: set[str]) -> bool:
        """Check word overlap. Each missing word costs an edit, so there are no false negatives."""
        return sum(
            word not in vocabulary for word in template_words
        ) <= self._max_difference * len(template_words)


@functools.lru_cache(maxsize=1)
def _get_scanner(
    templates: Sequence[Template], cues: Sequence[str], max_difference: float
) -> _LicenseScanner:
    return _LicenseScanner(templates, cues, max_difference)


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=raw_dict)


def _diff_wording(
    template_words: list[str], matched_words: list[str]
) -> list[str] | None:
    """Return the word edits from a template to a match, or None if they change the licence."""
    edits = []
    matcher = difflib.SequenceMatcher(
        None, template_words, matched_words, autojunk=False
    )
    for tag, start, end, match_start, match_end in matcher.get_opcodes():
        if tag == "equal":
            continue
        removed, added = template_words[start:end], matched_words[match_start:match_end]
        removes_version = any(word[0].isdigit() for word in removed)
        if removes_version or "" in added or DISTINGUISHING_WORDS & {*removed, *added}:
            return None
        edits.append(f"{' '.join(removed)} -> {' '.join(added)}".strip())
    return edits
