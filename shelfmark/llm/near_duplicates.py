"""Near-duplicate detection using SuperMinHash LSH bands and exact Jaccard verification.

1. Compute all signatures in one pass. Documents with identical shingle sets become one vertex.
2. Merge vertices that share a band and have similar signatures into candidate groups.
3. Re-read only the texts in candidate groups and shuffle them by group. Links are verified on the
   full shingle sets and merged with union-find.

No step enumerates all pairs in a bucket or candidate group; see ``grouping`` for how oversized
ones are split.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import superminhash
from shelfmark.llm.columns import row_key, text_or_empty, unique_column_name
from shelfmark.llm.grouping import (
    LinkPredicate,
    components,
    add_group_min,
    find_spanning_links,
)
from shelfmark.llm.tasks import (
    lengths_to_offsets,
    map_text_chunks,
    concat_ranges,
    utf8_bytes,
)
from shelfmark.plans.lineage import (
    broadcast_if_small,
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from shelfmark.plans.skew import (
    find_hot_keys,
    lookup_join,
    shuffle_partitions,
    max_tile_rows,
)
from shelfmark.session import ROWS_PER_TASK_CONF, get_setting

# Maximum text size per tile, applied in addition to the row limit.
_TEXT_BYTES_PER_TILE = 8 << 20
# Prune a pair only if its signature agreement is this many standard deviations below the threshold.
_SIGMAS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``n_words``-word shingle sets reach a Jaccard ``threshold``.

    With the default bands, the false negative rate is 6 in 100,000 at a similarity of exactly 0.8,
    and 3 in 10 million at 0.85. A lower threshold needs more bands or fewer slots per band.
    """

    n_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    slots_per_band: int = 6

    @property
    def n_slots(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.slots_per_band

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, set digest, band keys and one-byte-per-slot sketch."""
        shingle_sets = superminhash.shingle_sets(texts, self.n_words)
        signatures = superminhash.compute_signatures(shingle_sets, self.n_slots)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "bands": pa.array(list(superminhash.band_keys(signatures, self.n_bands))),
            "sketch": pa.array(
                [row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def test_signatures(self, tile: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate that accepts every pair in a tile that might reach the threshold."""
        sketches = utf8_bytes(tile["sketch"])[0].reshape(-1, self.n_slots)
        expected_matches = self.threshold * self.n_slots
        min_matches = expected_matches - _SIGMAS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda row, candidates: (sketches[candidates] == sketches[row]).sum(
                1, np.uint16
            )
            >= min_matches
        )

    def test_sets(self, tile: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate that checks exact Jaccard similarity on a tile's full shingle sets."""
        passes_prefilter = self.test_signatures(tile)
        shingle_sets = superminhash.shingle_sets(tile["text"], self.n_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        last_seen_row = np.full(len(encoded.dictionary), -1)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
            linked = passes_prefilter(row, candidates)
            candidates = candidates[linked]
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            linked[linked] = denominator * n_shared >= numerator * (
                sizes[row] + sizes[candidates] - n_shared
            )
            return linked

        return is_linked


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own id. A text that is null or has no words has no shingles and is
    never linked. Links depend only on text, so rows that share an id are each reported with their
    own group. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    component_id = F.col("leader.doc_id")
    return _assign_representatives(docs, similarity or SimilarityConfig()).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Deduplicate each group to exactly one row with the smallest id, preserving all columns.

    This also holds for identical rows and null ids. Rows without words are ungrouped and all kept.
    """
    is_representative = F.col("row_key") == F.col("leader.row_key")
    duplicates_df, metrics = materialize_and_measure(
        _assign_representatives(docs, similarity or SimilarityConfig())
        .filter("is_grouped")
        .groupBy("row_key", is_representative.alias("is_leader"))
        .count()
        .filter(~F.col("is_leader") | (F.col("count") > 1)),
        n_repeated_leaders=F.count_if("is_leader"),
    )
    join_key = unique_column_name(docs, "row_key")
    keyed_df = docs.withColumn(join_key, row_key())
    duplicate_keys_df = duplicates_df.select(F.col("row_key").alias(join_key))
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), join_key, "left_anti"
    )
    if metrics["n_repeated_leaders"]:
        repeated_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df.filter("is_leader")),
            join_key,
            "left_semi",
        )
        representatives_df = (
            repeated_df.groupBy(join_key)
            .agg(F.first(F.struct("*")).alias("row"))
            .select("row.*")
        )
        deduplicated_df = deduplicated_df.unionByName(representatives_df)
    return deduplicated_df.drop(join_key)


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each row its group's representative (the row with the smallest id) as ``leader``."""
    schema = "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    keyed_df = docs.select("doc_id", row_key().alias("row_key"), "text")
    signatures_df, n_rows = materialize_and_count(
        keyed_df.withColumn("signed", map_text_chunks(similarity.sign, schema)).select(
            "doc_id", "row_key", "signed.*"
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    vertices_df = materialize(
        signatures_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("leader"),
            F.count("*").alias("n_rows"),
            *(F.first(name).alias(name) for name in ("bands", "sketch")),
        )
        .withColumn("vertex", F.monotonically_increasing_id())
    )
    groups_df = _verify_candidate_groups(
        _find_candidate_groups(vertices_df, similarity),
        vertices_df,
        keyed_df,
        similarity,
    )
    linked_df = add_group_min(
        groups_df, vertices_df.select("vertex", "digest", "leader"), "leader"
    )
    duplicate_sets_df = vertices_df.filter(F.col("n_rows") > 1).select(
        *linked_df.columns
    )
    representatives_df = (
        linked_df.unionByName(duplicate_sets_df)
        .groupBy("digest")
        .agg(F.min("leader").alias("leader"))
    )
    digests_df = signatures_df.select("doc_id", "row_key", "n_shingles", "digest")
    hot_keys = find_hot_keys(
        digests_df, ["digest"], _skew_threshold(docs.sparkSession, n_rows)
    )
    return lookup_join(
        digests_df,
        representatives_df,
        ["digest"],
        "left",
        row_id="row_key",
        hot=hot_keys,
    ).withColumns(
        {"is_grouped": F.isnotnull("leader"), "leader": F.coalesce("leader", sort_key)}
    )


def _find_candidate_groups(
    vertices_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group potential near-duplicate vertices using signatures only."""
    bands_df = vertices_df.select("vertex", F.explode("bands").alias("group"))
    # Near-duplicates share most of their bands, so deduplicate buckets with identical members.
    buckets_df = (
        bands_df.groupBy("group")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("vertex")).alias("members")
        )
        .filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    members_df = bands_df.join(
        broadcast_if_small(buckets_df.select("group")), "group"
    ).join(vertices_df.select("vertex", "sketch"), "vertex")
    row_weight = F.lit(1 / max_tile_rows(vertices_df.sparkSession))
    return components(
        find_spanning_links(
            materialize(members_df), row_weight, similarity.test_signatures
        )
    )


def _verify_candidate_groups(
    groups_df: DataFrame,
    vertices_df: DataFrame,
    keyed_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Split candidate groups into connected components using exact Jaccard similarity."""
    candidates_df = materialize(
        groups_df.join(
            vertices_df.select("vertex", "leader.row_key", "sketch"), "vertex"
        )
    )
    texts_df = (
        keyed_df.join(
            broadcast_if_small(candidates_df.select("row_key")), "row_key", "left_semi"
        )
        .groupBy("row_key")
        .agg(F.first(text_or_empty()).alias("text"))
    )
    members_df = materialize(candidates_df.join(texts_df, "row_key").drop("row_key"))
    min_row_weight = F.lit(1 / max_tile_rows(vertices_df.sparkSession))
    row_weight = F.greatest(
        F.octet_length("text") / _TEXT_BYTES_PER_TILE, min_row_weight
    )
    return components(find_spanning_links(members_df, row_weight, similarity.test_sets))


def _skew_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return how many duplicates of one text a shuffle partition can hold before it is skewed."""
    return min(
        get_setting(spark, ROWS_PER_TASK_CONF), 1 + n_rows // shuffle_partitions(spark)
    )
