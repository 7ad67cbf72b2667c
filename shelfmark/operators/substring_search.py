"""Multi-pattern substring search over many documents.

Each search pattern is indexed by one *anchor*: a substring that any match must contain. A document
is tested only against patterns whose anchor it contains. If the patterns are small enough to
broadcast, an Aho-Corasick automaton finds the anchors in a single pass. Otherwise, a join is used.
Wildcard-only patterns have no anchor and are matched by minimum length.
"""

import bisect
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import (
    WILDCARD_PATTERN,
    contains_wildcard_pattern,
    char_ngrams,
)
from shelfmark.plans.lineage import materialize_and_measure
from shelfmark.plans.skew import lookup_join
from shelfmark.session import BROADCAST_BYTES_CONF, get_setting

# N-gram sizes for the join. Each pattern uses the largest size that fits between its wildcards.
ANCHOR_SIZES = (8, 4, 2, 1)

# Approximate size of an automaton node, with one node per pattern character.
_BYTES_PER_CHARACTER = 48


def match_searches(
    documents: DataFrame,
    searches: DataFrame,
    *,
    text: str,
    row_id: str,
    search: str = "mot"
) -> DataFrame:
    """Return one row per document and matching pattern, per ``contains_wildcard_pattern``.

    ``searches`` must contain distinct patterns. The result has the document columns plus the
    ``search`` column.
    """
    searches, metrics = materialize_and_measure(
        searches, n_bytes=F.sum((F.length(search) + 1) * _BYTES_PER_CHARACTER)
    )
    if (metrics["n_bytes"] or 0) <= get_setting(
        documents.sparkSession, BROADCAST_BYTES_CONF
    ):
        patterns = [row[search] for row in searches.collect()]
        candidates = _candidates_by_automaton(documents, patterns, text, search)
    else:
        candidates = _candidates_by_join(documents, searches, text, row_id, search)
    contains_pattern = contains_wildcard_pattern(F.col(text), F.col(search))
    is_match = F.when(_has_literal(search), contains_pattern).otherwise(
        F.length(text) >= _min_match_length(search)
    )
    return candidates.filter(is_match).select(*documents.columns, search)


def _candidates_by_automaton(
    documents: DataFrame, searches: Sequence[str], text: str, search: str
) -> DataFrame:
    """Scan each document once for the anchors of all patterns (Aho and Corasick, 1975)."""
    patterns_by_anchor = _index_by_literal(searches)
    unanchored = sorted(
        patterns_by_anchor.pop("", []), key=lambda pattern: pattern.count("_")
    )
    min_lengths = [pattern.count("_") for pattern in unanchored]
    automaton = ahocorasick.Automaton()
    for anchor, anchor_patterns in patterns_by_anchor.items():
        automaton.add_word(anchor, anchor_patterns)
    automaton.make_automaton()
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        (automaton, unanchored, min_lengths)
    )

    @F.arrow_udf("array<string>")
    def find_candidates(batch: pa.Array) -> pa.Array:
        matcher, unanchored_patterns, required_lengths = broadcast_index.value
        candidates = []
        for document in batch.to_pylist():
            anchor_matches = matcher.iter(document) if document and len(matcher) else ()
            length_matches = unanchored_patterns[
                : bisect.bisect_right(required_lengths, len(document or ""))
            ]
            candidates.append(
                list(
                    set(length_matches).union(
                        *(patterns for _, patterns in anchor_matches)
                    )
                )
            )
        return pa.array(candidates, pa.list_(pa.string()))

    return documents.withColumn(search, F.explode(find_candidates(text)))


def _index_by_literal(searches: Sequence[str]) -> dict[str, list[str]]:
    """Index each pattern by its literal segment that is least common across all patterns."""
    literals_by_pattern = {
        pattern: set(re.split(WILDCARD_PATTERN, pattern)) - {""} for pattern in searches
    }
    literal_counts = Counter(
        literal for literals in literals_by_pattern.values() for literal in literals
    )
    index = defaultdict(list)
    for pattern, literals in literals_by_pattern.items():
        index[
            min(
                literals,
                key=lambda literal: (literal_counts[literal], -len(literal)),
                default="",
            )
        ].append(pattern)
    return index


def _candidates_by_join(
    documents: DataFrame, searches: DataFrame, text: str, row_id: str, search: str
) -> DataFrame:
    """Join document n-grams to pattern anchors. Only row IDs are shuffled with the n-grams."""

    def to_length_bucket(n_bits: Column) -> Column:
        return F.concat(F.lit("%"), n_bits)

    is_anchored = _has_literal(search)
    min_length_bucket = to_length_bucket(F.length(F.bin(_min_match_length(search))))
    anchor_index, metrics = materialize_and_measure(
        _choose_anchors(searches.filter(is_anchored), search).unionByName(
            searches.filter(~is_anchored).withColumn("anchor", min_length_bucket)
        ),
        sizes=F.collect_set(F.when(is_anchored, F.length("anchor"))),
    )
    length_buckets = F.transform(
        F.sequence(F.lit(1), F.length(F.bin(F.length(text)))), to_length_bucket
    )
    ngrams = (char_ngrams(text, size) for size in metrics["sizes"])
    probe_keys = F.array_distinct(F.concat(length_buckets, *ngrams))
    probes = documents.select(row_id, F.explode(probe_keys).alias("anchor"))
    return documents.join(
        lookup_join(probes, anchor_index, ["anchor"], row_id=row_id), row_id
    )


def _choose_anchors(searches: DataFrame, search: str) -> DataFrame:
    """For each pattern, select the candidate anchor shared with the fewest other patterns."""
    candidates = searches.select(
        search, F.explode(_candidate_anchors(F.col(search))).alias("anchor")
    )
    anchor_counts = candidates.groupBy("anchor").agg(F.count("*").alias("n_searches"))
    return (
        lookup_join(candidates, anchor_counts, ["anchor"], row_id=search)
        .groupBy(search)
        .agg(F.min(F.struct("n_searches", "anchor"))["anchor"].alias("anchor"))
    )


def _candidate_anchors(search: Column) -> Column:
    ngrams_by_size = [
        F.filter(
            char_ngrams(search, size), lambda ngram: ~ngram.rlike(WILDCARD_PATTERN)
        )
        for size in ANCHOR_SIZES
    ]
    return F.array_distinct(
        F.get(F.filter(F.array(*ngrams_by_size), lambda ngrams: F.size(ngrams) > 0), 0)
    )


def _has_literal(search: str) -> Column:
    return F.regexp_replace(search, WILDCARD_PATTERN, "") != ""


def _min_match_length(search: str) -> Column:
    return F.length(F.replace(search, F.lit("%")))
