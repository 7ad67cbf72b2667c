"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tasks import lengths_to_offsets
from shelfmark.llm.tokenization import token_count
from shelfmark.plans.lineage import materialize
from shelfmark.plans.ordered import number_rows


def batch_documents(
    docs: DataFrame, tokenizer: str | None = None, **options: int
) -> DataFrame:
    """Run ``bucket_batches`` on the token count of each full ``text``, plus one EOS token."""
    token_counts = docs.select("doc_id", token_count(tokenizer).alias("n_tokens"))
    return bucket_batches(
        token_counts.withColumn("n_tokens", F.col("n_tokens") + 1), **options
    )


def bucket_batches(
    docs: DataFrame,
    length_col: str = "n_tokens",
    *,
    n_buckets: int = 16,
    max_length: int = 4096,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all documents to batches of at most ``token_budget`` tokens, including padding.

    Documents longer than ``max_length`` are split into pieces, so nothing is truncated and the
    global histogram has at most that many entries. Returns one row per piece: ``doc_id``,
    ``piece``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and
    ``slot``. Batches and their slots are numbered consecutively from 0, only a bucket's last batch
    may be partial, and ``seed`` controls the random order of pieces within each bucket.

    A null, zero or negative length yields one empty piece in the first bucket. Rows with null or
    duplicate ids each get their own slots. Other columns are ignored; empty input returns no rows.
    """
    if not (n_buckets >= 1 and 1 <= max_length <= token_budget):
        raise ValueError("need n_buckets >= 1 and 1 <= max_length <= token_budget")
    pieces = materialize(_split_documents(docs, length_col, max_length))
    clamped_length = F.greatest("n_tokens", F.lit(1))
    histogram = sorted(pieces.groupBy(clamped_length).count().collect()) or [(1, 0)]
    lengths, counts = np.array(histogram, np.int64).T
    bounds = optimal_boundaries(lengths, counts, n_buckets)

    rank_offsets = lengths_to_offsets(counts)[
        np.searchsorted(lengths, [0, *bounds], side="right")
    ]
    batch_sizes = token_budget // bounds
    batch_offsets = lengths_to_offsets(-(-np.diff(rank_offsets) // batch_sizes))

    bucket = F.size(
        F.filter(_array_literal(bounds), lambda bound: bound < F.col("n_tokens"))
    )
    order = [
        "bucket",
        F.xxhash64("doc_id", "piece", F.lit(seed)),
        "doc_id",
        "piece",
        "n_tokens",
    ]
    # Rank all pieces with a single range shuffle, so a skewed bucket is spread across many tasks.
    ranked = number_rows(
        pieces.withColumn("bucket", bucket), [], order, "rank", start=0
    )

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return _array_literal(values)[F.col("bucket")]

    local_rank = F.col("rank") - lookup_by_bucket(rank_offsets)
    batch_id = lookup_by_bucket(batch_offsets) + F.call_function(
        "div", local_rank, lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        *pieces.columns,
        "bucket",
        lookup_by_bucket(bounds).alias("padded_length"),
        batch_id.alias("batch_id"),
        (local_rank % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the padded lengths of up to ``n_buckets`` buckets that minimise total padding.

    ``lengths`` must be sorted ascending. Uses dynamic programming: ``min_cost[k, end]`` is the
    minimum padded token count for the first ``end`` lengths in ``k`` buckets, and ``backpointers``
    records where the last of those buckets starts.
    """
    n_buckets = min(n_buckets, len(lengths))
    prefix_sums = lengths_to_offsets(counts).astype(float)
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    backpointers = np.zeros(min_cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (prefix_sums[end] - prefix_sums[:end])
        backpointers[1:, end] = costs.argmin(axis=1)
        min_cost[1:, end] = costs[np.arange(n_buckets), backpointers[1:, end]]
    ends = [len(lengths)]
    for bucket in range(n_buckets, 1, -1):
        ends.append(backpointers[bucket, ends[-1]])
    return lengths[np.array(ends[::-1]) - 1]


def _split_documents(docs: DataFrame, length_col: str, max_length: int) -> DataFrame:
    total = F.col("total")
    starts = F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length))
    return (
        docs.select(
            "doc_id",
            F.greatest(F.col(length_col).cast("bigint"), F.lit(0)).alias("total"),
        )
        .select("*", F.posexplode(starts).alias("piece", "token_start"))
        .withColumn(
            "n_tokens", F.least(total - F.col("token_start"), F.lit(max_length))
        )
        .drop("total")
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<bigint>")
