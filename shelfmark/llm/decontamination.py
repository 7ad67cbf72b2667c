"""Detect benchmark contamination in documents, including edited copies of benchmark items.

A window starting at each word of a document is hashed with the CGK embedding (see ``cgk``). A
collision with an item yields an item-sized candidate span, which is verified by exact edit
distance. The benchmark index is sent to the executors, so document text is never shuffled.

The embedding's distortion is quadratic in the number of edits per window, so the window width
scales with the item size only up to ``longest_window``. Longer items are hashed at every word
start, and a single collision is enough to produce a candidate.

A passage shared by many items, such as an instruction, is indexed once. The text around a hit is
checked against all of those items in one exact pass, and only the matches become candidates.
"""

import itertools
import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.cgk import HashTable, Walk
from shelfmark.llm.columns import row_key, text_or_empty, unique_column_name
from shelfmark.llm.edit_distance import closest_part, find_approximate_matches
from shelfmark.llm.tasks import map_text_chunks, utf8_bytes
from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import (
    broadcast_if_small,
    materialize,
    materialize_and_measure,
)

_log = logging.getLogger(__name__)

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"
)
_SPACE = np.uint8(ord(" "))
_CHUNK_BYTES = 256 << 10
_SAMPLES_PER_KEY = 10
_N_TRIALS = 1_000
# Recall trials use only a prefix of longer items, which is harder to find than the full item.
_TRIAL_CHARS = 2_000
_BANDS_PER_DOUBLING = 2
_HIT_BATCH_SIZE = 1 << 14
_PIECE_CHARS = 5
_MAX_REPETITIONS = 200
# A window is treated as shared if its key occurs more than this many times in a block's items.
CROWDING_THRESHOLD = 16

# Item indices and their candidate spans, given as a (2, n) array of starts and ends.
_Candidates = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and search settings for leak detection.

    Texts are lowercased, and each run of ASCII whitespace and punctuation is collapsed to one
    space. An item leaks if its character edit distance to some span of a document is at most
    ``max_edit_share`` of its length. Items under ``min_bytes`` of UTF-8 would match by chance under
    that rule, so they require an exact match and at least ``min_distinct_bytes`` distinct bytes.
    Short items with fewer distinct bytes are skipped, and a warning logs their count per block.

    Items are grouped into bands by window count. Hash tables are added until the items with the
    fewest windows in each band reach ``target_recall`` on copies with the maximum allowed edits at
    random positions. Recall is higher for closer copies, and exact copies that begin at a word
    start are always found. Bands that cannot reach the target by hashing fall back to a lossless
    search. The benchmark is searched in blocks of ``block_bytes``, which bounds the amount of data
    sent to the executors.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.97
    min_bytes: int = 24
    longest_window: int = 64
    block_bytes: int = 1 << 20
    min_distinct_bytes: int = 12


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``distance`` and the span of each item found in a document.

    ``start`` and ``end`` are code point offsets into the original text and mark the closest match,
    with ties going to the first. Null and empty texts match nothing. Document rows are reported
    independently, even if they share an id. Duplicate benchmark rows count once, and items with
    identical text are reported under each of their ids. Other columns are ignored, and either
    table may be empty.
    """

    def select_leaks(leaks_col: Column) -> DataFrame:
        return docs.select("doc_id", leaks_col.alias("leaks")).select(
            "doc_id", F.inline("leaks")
        )

    searches = _BlockSearches(benchmark, config or MatchConfig())
    block_results = [
        materialize(select_leaks(leaks_col)) for leaks_col in searches.further()
    ]
    return union_by_name([select_leaks(searches.first()), *block_results])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, preserving all columns."""
    temp_col = unique_column_name(docs, "leaks")

    def find_leak_keys(leaks_col: Column) -> DataFrame:
        leaks_df = docs.select(row_key().alias("key"), leaks_col.alias("leaks"))
        return leaks_df.filter(F.size("leaks") > 0).select(F.col("key").alias(temp_col))

    searches = _BlockSearches(benchmark, config or MatchConfig())
    clean_df = docs
    if block_results := [
        materialize(find_leak_keys(col)) for col in searches.further()
    ]:
        leak_keys = broadcast_if_small(union_by_name(block_results).distinct())
        clean_df = docs.join(leak_keys, row_key() == F.col(temp_col), "left_anti")
    return (
        clean_df.withColumn(temp_col, searches.first())
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


class _BlockSearches:
    """One column expression per benchmark block, listing the block's items found in ``text``.

    The first block is searched as part of the caller's query. Each remaining block runs in its own
    pass and only its matches are materialized, so only one index is in use at a time.
    """

    def __init__(self, benchmark: DataFrame, config: MatchConfig) -> None:
        items = benchmark.select(
            F.col("item_id").cast("bigint"), text_or_empty().alias("text")
        )
        n_blocks = F.ceil(F.sum(F.octet_length("text") + 8) / config.block_bytes)
        self._items, metrics = materialize_and_measure(
            items.distinct(), n_blocks=n_blocks
        )
        self._matching = config
        self._n_blocks = metrics["n_blocks"] or 0

    def first(self) -> Column:
        """Return the first block's search column, or an empty array if the benchmark is empty."""
        return self._search(0) if self._n_blocks else F.array().cast(_LEAKS_SCHEMA)

    def further(self) -> Iterator[Column]:
        """Return the search columns for the remaining blocks, building each index lazily."""
        return map(self._search, range(1, self._n_blocks))

    def _search(self, block: int) -> Column:
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(self._n_blocks)) == block
        order = [("item_id", "ascending"), ("text", "ascending")]
        index = BenchmarkIndex(
            self._items.filter(in_block).toArrow().sort_by(order), self._matching
        )
        return map_text_chunks(index.search, _LEAKS_SCHEMA, "text", _CHUNK_BYTES)


class _NormalizedTexts:
    """Normalized texts concatenated into one byte buffer, with a space after each non-empty one."""

    def __init__(self, texts: pa.Array, padding: int) -> None:
        spaced = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        self._raw, self._raw_edges = raw, _ = utf8_bytes(spaced)
        is_word = (
            (raw - np.uint8(ord("a")) < 26)
            | (raw - np.uint8(ord("0")) < 10)
            | (raw >= 0x80)
        )
        self._is_kept = is_word.copy()
        self._is_kept[1:] |= is_word[:-1]
        normalized = np.maximum(raw * is_word, _SPACE)[self._is_kept]
        dropped = np.flatnonzero(~self._is_kept)
        self.edges = self._raw_edges - dropped.searchsorted(self._raw_edges)
        self.data = np.pad(normalized, (0, padding), constant_values=_SPACE)
        # In scripts that are written without spaces, every character may start a word.
        self.word_starts = np.flatnonzero(
            (np.roll(normalized, 1) == _SPACE) | (normalized >= 0xE0)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return self.edges.searchsorted(positions, side="right") - 1

    def text(self, index: int) -> str:
        """Return one normalized text without its trailing space."""
        return (
            self.data[self.edges[index] : self.edges[index + 1]]
            .tobytes()
            .decode()
            .rstrip(" ")
        )

    def around(
        self, positions: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Return a (2, n) array of spans around the positions, clipped to text boundaries."""
        text_indices = self.owners(positions)
        starts = np.maximum(positions - before, self.edges[text_indices])
        return np.stack(
            [starts, np.minimum(positions + after, self.edges[text_indices + 1] - 1)]
        )

    def character_start(self, position: int) -> int:
        """Return the first UTF-8 character boundary at or after ``position``."""
        while self.data[position] & 0xC0 == 0x80:
            position += 1
        return position

    def original_offsets(self, index: int, positions: np.ndarray) -> np.ndarray:
        """Convert buffer positions within one text to code point offsets in the original text."""
        raw_span = slice(*self._raw_edges[index : index + 2])
        raw_positions = np.flatnonzero(self._is_kept[raw_span])[
            positions - self.edges[index]
        ]
        return np.flatnonzero(self._raw[raw_span] & 0xC0 != 0x80).searchsorted(
            raw_positions
        )


class _PigeonholeFilter:
    """Lossless filter that splits each item into k + 1 segments, so k edits leave one intact."""

    def __init__(self, items: Iterable[tuple[str, int, int]]) -> None:
        """Index items given as (text, start position, maximum edits) tuples."""
        starts_by_segment = defaultdict(list)
        for text, start, n_edits in items:
            boundaries = (len(text) * i // (n_edits + 1) for i in range(n_edits + 2))
            for char_start, char_end in itertools.pairwise(boundaries):
                segment = text[char_start:char_end].encode().decode("latin-1")
                starts_by_segment[segment].append(start)
                start += len(segment)
        self._automaton = ahocorasick.Automaton()
        for segment, starts in starts_by_segment.items():
            self._automaton.add_word(segment, (len(segment) - 1, starts))
        self._automaton.make_automaton()

    def collisions(self, data: np.ndarray, _: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (data position, item position) pairs where the same segment starts."""
        hits = self._automaton.iter(data.tobytes().decode("latin-1"))
        pairs = (
            (end - offset, start) for end, (offset, starts) in hits for start in starts
        )
        while batch := list(itertools.islice(pairs, _HIT_BATCH_SIZE)):
            yield np.array(batch).T


class BenchmarkIndex:
    """Hash index over the text windows of a table with ``item_id`` and ``text`` columns."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._items = self._fold(items["text"].combine_chunks())
        self._texts = [self._items.text(index) for index in range(len(self._ids))]
        self._sizes = np.array([len(text.encode()) for text in self._texts], np.int64)
        n_chars = np.array([len(text) for text in self._texts], np.int64)
        self._max_edits = (n_chars * config.max_edit_share + 1e-9).astype(np.int64)
        self.tables: list[HashTable | _PigeonholeFilter] = []
        # Per shared window: the items containing it, and their maximum extent before and after it.
        self._crowds: list[frozenset[int]] = []
        self._crowd_reaches: list[tuple[int, int]] = []
        self._distinct_crowds: dict[frozenset[int], frozenset[int]] = {}
        rng = np.random.default_rng(0)
        is_short = self._sizes < max(config.min_bytes, 2)
        self._max_edits[is_short] = 0
        widths = np.where(is_short, 0, self._window_widths())
        fallback_items = self._distinctive(np.flatnonzero(is_short).tolist())
        for width in np.unique(widths[widths > 0]).tolist():
            fallback_items += self._add_tables(width, widths, rng)
        if fallback_items:
            offsets = self._items.edges.tolist()
            edits = self._max_edits.tolist()
            self.tables.append(
                _PigeonholeFilter(
                    (self._texts[i], offsets[i], edits[i]) for i in fallback_items
                )
            )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches as (item id, edit distance, start, end) tuples."""
        docs = self._fold(texts)
        best_matches = defaultdict(dict)
        for doc, item, low, high in self._candidates(docs):
            if match := self._verify(docs, item, low, high):
                best_matches[doc][item] = min(match, best_matches[doc].get(item, match))
        leaks = [[] for _ in range(len(texts))]
        for doc, matches in best_matches.items():
            rows = np.array(list(matches.values()))
            rows[:, 1:] = docs.original_offsets(doc, rows[:, 1:])
            item_rows = zip(matches, rows.tolist(), strict=True)
            leaks[doc] = [(self._ids[item], *row) for item, row in item_rows]
        return leaks

    def _fold(self, texts: pa.Array) -> _NormalizedTexts:
        return _NormalizedTexts(
            texts, padding=3 * (self._matching.longest_window + _SAMPLES_PER_KEY)
        )

    def _distinctive(self, items: list[int]) -> list[int]:
        """Return the short items eligible for exact matching, and log how many are skipped."""
        min_distinct = max(self._matching.min_distinct_bytes, 1)
        eligible = [
            item
            for item in items
            if len(set(self._texts[item].encode())) >= min_distinct
        ]
        if n_skipped := len(items) - len(eligible):
            message = (
                "%d of %d benchmark items in this block are too short to be searched"
            )
            _log.warning(message, n_skipped, len(self._ids))
        return eligible

    def _window_widths(self) -> np.ndarray:
        """Return each item's size, rounded down to a power of two that leaves room for edits."""
        exponents = np.log2(self._sizes.clip(2) / 1.5).astype(np.int64)
        return np.minimum(self._matching.longest_window, 1 << exponents)

    def _add_tables(
        self, width: int, widths: np.ndarray, rng: np.random.Generator
    ) -> list[int]:
        """Add tables of one width to meet the target recall. Return items in bands that miss it.

        Search cost grows with the number of tables, so each table also indexes all wider items,
        which then need fewer tables of their own.
        """
        items = np.flatnonzero(widths == width)
        starts = self._items.word_starts
        starts = starts[widths[self._items.owners(starts)] >= width]
        item_indices = self._items.owners(starts)
        limits = self._items.edges[item_indices + 1] - 1
        n_windows = np.bincount(
            item_indices[starts + width < limits], minlength=len(self._ids)
        )
        band_ids = (_BANDS_PER_DOUBLING * np.log2(n_windows[items].clip(1))).astype(
            np.int64
        )
        bands = [items[band_ids == band] for band in np.unique(band_ids)]
        pending = [(band, *self._trials(band, n_windows[band], rng)) for band in bands]
        for table in self.tables:
            pending = self._short_of_target(pending, table)
        tables, n_needed = [], 0
        while pending and len(tables) < _MAX_REPETITIONS:
            walk = Walk.random(width, _SAMPLES_PER_KEY, rng)
            tables.append(HashTable(walk, self._items.data, starts, limits))
            tables[-1].merge_crowds(CROWDING_THRESHOLD, self._add_crowd)
            n_pending_before, pending = len(pending), self._short_of_target(
                pending, tables[-1]
            )
            if len(pending) < n_pending_before:
                n_needed = len(tables)
        self.tables += tables[:n_needed]
        _log.info(
            "windows of %d bytes: %d tables for %d bands", width, n_needed, len(bands)
        )
        return [item for band, _, _ in pending for item in band.tolist()]

    def _short_of_target(self, bands: list[tuple], table: HashTable) -> list[tuple]:
        """Return the bands that need more tables after this one, each with its missed trials."""
        pending = []
        for band, *trial_sets in bands:
            missed, unindexed = (self._missed(trials, table) for trials in trial_sets)
            if (
                unindexed
                or len(missed) > (1 - self._matching.target_recall) * _N_TRIALS
            ):
                pending.append((band, missed, unindexed))
        return pending

    def _trials(
        self, band: np.ndarray, n_windows: np.ndarray, rng: np.random.Generator
    ) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
        """Return edited samples of the items with the fewest windows, and every item unedited."""
        edited_trials = []
        for item in rng.choice(band[n_windows == n_windows.min()], _N_TRIALS).tolist():
            prefix = self._texts[item][:_TRIAL_CHARS]
            n_edits = self._max_edits[item] * len(prefix) // len(self._texts[item])
            edited_trials.append((item, _apply_random_edits(prefix, n_edits, rng)))
        return edited_trials, [(item, self._texts[item]) for item in band.tolist()]

    def _add_crowd(self, starts: np.ndarray) -> int:
        """Register a shared window and return its negative placeholder, ``~index``."""
        items, before, after = self._reaches(starts)
        item_set = frozenset(items.tolist())
        self._crowds.append(self._distinct_crowds.setdefault(item_set, item_set))
        self._crowd_reaches.append((int(before.max()), int(after.max())))
        return -len(self._crowds)

    def _reaches(
        self, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item at each position and how far a match can extend before and after it."""
        item = self._items.owners(item_pos)
        offset = item_pos - self._items.edges[item]
        # Each edit shifts the remaining text by at most four bytes.
        slack = 4 * self._max_edits[item]
        return item, offset + slack, self._sizes[item] - offset + slack

    def _missed(
        self, trials: list[tuple[int, str]], table: HashTable
    ) -> list[tuple[int, str]]:
        samples = self._fold(pa.array([text for _, text in trials], pa.string()))
        found = set()
        expected_items = np.array([item for item, _ in trials], np.int64)
        for doc_pos, item_pos in table.collisions(samples.data, samples.word_starts):
            docs = samples.owners(doc_pos)
            is_shared = item_pos < 0
            found.update(
                docs[self._items.owners(item_pos) == expected_items[docs]].tolist()
            )
            shared = zip(
                docs[is_shared].tolist(), (~item_pos[is_shared]).tolist(), strict=True
            )
            found.update(
                doc for doc, window in shared if trials[doc][0] in self._crowds[window]
            )
        return [trial for doc, trial in enumerate(trials) if doc not in found]

    def _candidates(self, docs: _NormalizedTexts) -> list[list[int]]:
        """Return [document, item, start, end] candidates, merging overlapping spans per item."""
        direct, shared = [], []
        for table in self.tables:
            for doc_pos, item_pos in table.collisions(docs.data, docs.word_starts):
                is_direct = item_pos >= 0
                if is_direct.any():
                    item, before, after = self._reaches(item_pos[is_direct])
                    direct.append(
                        _merge_candidates(
                            [(item, docs.around(doc_pos[is_direct], before, after))],
                            docs,
                        )
                    )
                if not is_direct.all():
                    shared.append(np.stack([doc_pos, ~item_pos])[:, ~is_direct])
        candidates = _merge_candidates(direct, docs)
        if shared:
            candidates = _merge_candidates(
                self._sifted(docs, candidates, *np.hstack(shared)), docs
            )
        item, (low, high) = candidates
        return np.column_stack([docs.owners(low), item, low, high]).tolist()

    def _sifted(
        self,
        docs: _NormalizedTexts,
        candidates: _Candidates,
        doc_pos: np.ndarray,
        windows: np.ndarray,
    ) -> Iterator[_Candidates]:
        """Filter shared-window hits, and the candidates touching them, by exact edit distance."""
        items, direct = candidates
        shared = docs.around(doc_pos, *np.array(self._crowd_reaches)[windows].T)
        merged = _merge_intervals(np.hstack([direct, shared]))
        item_sets_by_span = defaultdict(set)
        direct_ids, shared_ids = (
            merged[1].searchsorted(spans[1]) for spans in (direct, shared)
        )
        for span_id, window in zip(shared_ids.tolist(), windows.tolist(), strict=True):
            item_sets_by_span[span_id].add(self._crowds[window])
        is_disjoint = ~np.isin(direct_ids, shared_ids)
        yield items[is_disjoint], direct[:, is_disjoint]
        for span_id, item_sets in item_sets_by_span.items():
            candidate_items = frozenset(items[direct_ids == span_id].tolist()).union(
                *item_sets
            )
            yield from self._held(docs, candidate_items, *merged[:, span_id].tolist())

    def _held(
        self, docs: _NormalizedTexts, items: frozenset[int], low: int, high: int
    ) -> Iterator[_Candidates]:
        """Yield candidates for exactly those items that have a match within the span."""
        low = docs.character_start(low)
        high = docs.character_start(high)
        span_text = docs.data[low:high].tobytes().decode()
        exact_matches = [item for item in items if self._texts[item] in span_text]
        if exact_matches:
            yield np.array(exact_matches), np.tile([[low], [high]], len(exact_matches))
        remaining = np.array(list(items.difference(exact_matches)))
        end = low
        if not len(remaining):
            return
        texts = [self._texts[item] for item in remaining.tolist()]
        for section, hits in find_approximate_matches(
            texts, self._max_edits[remaining], span_text
        ):
            start, end = end, end + len(section.encode())
            if len(hits):
                item, _, max_len = self._reaches(self._items.edges[remaining[hits]])
                yield item, np.stack(
                    [np.maximum(start - max_len, low), np.full(len(item), end)]
                )

    def _verify(
        self, docs: _NormalizedTexts, item: int, low: int, high: int
    ) -> tuple[int, int, int] | None:
        low = docs.character_start(low)
        high = docs.character_start(high)
        span_text = docs.data[low:high].tobytes().decode()
        text = self._texts[item]
        pos = span_text.find(text)
        # Reject false positives cheaply: each segment missing from the span costs at least one edit.
        segments = (
            text[i : i + _PIECE_CHARS] for i in range(0, len(text), _PIECE_CHARS)
        )
        if (
            pos < 0
            and sum(segment not in span_text for segment in segments)
            > self._max_edits[item]
        ):
            return None
        distance, start, end = (
            (0, pos, pos + len(text)) if pos >= 0 else closest_part(text, span_text)
        )
        if distance > self._max_edits[item]:
            return None
        return (
            distance,
            low + len(span_text[:start].encode()),
            low + len(span_text[:end].encode()),
        )


def _merge_candidates(
    candidates: Iterable[_Candidates], docs: _NormalizedTexts
) -> _Candidates:
    """Merge candidate spans per item by offsetting each item into its own disjoint range."""
    shifted_spans = [spans + item * len(docs.data) for item, spans in candidates]
    merged = _merge_intervals(np.hstack([np.empty((2, 0), np.int64), *shifted_spans]))
    return merged[0] // len(docs.data), merged % len(docs.data)


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals, given as a (2, n) array of starts and ends."""
    starts, ends = np.sort(intervals)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.stack([np.delete(starts, overlaps + 1), np.delete(ends, overlaps)])


def _apply_random_edits(text: str, n_edits: int, rng: np.random.Generator) -> str:
    """Apply insertions, deletions and non-identity substitutions at distinct random positions."""
    characters = list(text)
    positions = rng.choice(len(text), n_edits, replace=False).tolist()
    edits = rng.integers(0, [3, len(text)], (n_edits, 2)).tolist()
    for pos, (edit_type, source_pos) in zip(positions, edits, strict=True):
        new_char = next(
            char for char in (text[source_pos], "0", "1") if char != text[pos]
        )
        characters[pos] = ("", new_char, new_char + text[pos])[edit_type]
    return "".join(characters)
