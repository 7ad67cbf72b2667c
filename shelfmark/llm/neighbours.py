"""Top-k maximum inner product search for a set of query vectors.

Vectors and queries are both hash-partitioned by id into blocks of bounded size, so duplicate
vectors do not cause skew. Each pair of blocks (a tile) is searched in its own task using
``multiprobe`` hash tables, and only each task's top-k rows are shuffled for the final merge.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfmark.llm import multiprobe
from shelfmark.llm.tasks import configure_workers
from shelfmark.plans.lineage import materialize_and_measure
from shelfmark.plans.ranking import top_n_per_group
from shelfmark.plans.skew import shuffle_partitions

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Per-vector overhead in a block's hash tables, measured in vector components.
_VALUES_PER_ROW = 16
_TARGET_TILE_COUNT = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    target_recall: float = 0.95,
    values_per_block: int = 1 << 22,
    min_queries_per_batch: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id`` and the exact ``score``. Each true neighbour is found with probability at least
    ``target_recall``; 1 selects brute-force search. Ties go to the smaller id, and the vector with
    the query's own id is excluded. Only vectors of the same dimension are compared.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or has a null or
    non-finite component. Duplicate ids keep the lexicographically greatest vector. Other columns
    are ignored, and either input may be empty.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("need k >= 1 and 0 < target_recall <= 1")
    spark = vectors.sparkSession
    configure_workers(spark)
    vectors, _, n_blocks = _filter_valid_vectors(vectors, values_per_block)
    queries, n_queries, n_batches = _filter_valid_vectors(queries, values_per_block)
    # All vectors are replicated per batch, so only use smaller batches while the tile count is low.
    n_batches = max(
        n_batches,
        min(n_queries // min_queries_per_batch, _TARGET_TILE_COUNT // n_blocks),
    )
    counts = {"block": n_blocks, "batch": n_batches}

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        bucketed = df.withColumn(
            hash_col, F.pmod(F.hash("vec_id"), F.lit(counts[hash_col]))
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(counts[replica_col] - 1)))
        )
        # Tiles are small but expensive to search, so they must not be coalesced by size.
        partitioned = replicated.repartition(
            shuffle_partitions(spark), "block", "batch"
        )
        return partitioned.groupBy("block", "batch")

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        batch = batch.sort_by("vec_id")
        return _search_tile(block, batch, k, target_recall, seed)

    cogrouped = group_by_tile(vectors, "block", "batch").cogroup(
        group_by_tile(queries, "batch", "block")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    ranked = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 20
) -> float:
    """Compute recall@k of ``results`` against a brute-force search for the given queries."""
    join_keys = ["query_id", "vec_id"]
    exact = nearest_neighbours(vectors, queries, k, target_recall=1).select(*join_keys)
    joined = exact.join(
        results.select(*join_keys, F.lit(1.0).alias("hit")), join_keys, "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(
    df: DataFrame, values_per_block: int
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their row count and their block count."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    valid_vectors, metrics = materialize_and_measure(
        df.filter(is_valid)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding")),
        n_rows=F.count("*"),
        n_blocks=F.ceil(
            F.sum(F.size("embedding") + _VALUES_PER_ROW) / values_per_block
        ),
    )
    return valid_vectors, metrics["n_rows"], metrics["n_blocks"] or 1


def _search_tile(
    block: pa.Table, batch: pa.Table, k: int, target_recall: float, seed: int
) -> pa.Table:
    results = []
    candidates = _group_by_dimension(block)
    for dim, (query_ids, queries) in _group_by_dimension(batch).items():
        if dim not in candidates:
            continue
        ids, vectors = candidates[dim]
        index = (
            multiprobe.MultiProbeIndex(vectors, queries, k, seed)
            if target_recall < 1
            else None
        )
        for query_id, query in zip(query_ids, queries, strict=True):
            if index:
                rows, scores, _ = index.search(query, ids == query_id, k, target_recall)
            else:
                rows, scores = multiprobe.rerank(
                    vectors, query, np.flatnonzero(ids != query_id), k
                )
            columns = [np.full(len(rows), query_id), ids[rows], scores]
            results.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(results, _RESULT_SCHEMA).combine_chunks()


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each embedding dimension to its vector ids and a float64 matrix of the vectors."""
    dims = table["embedding"].combine_chunks().value_lengths().to_numpy()
    matrices = {}
    for dim in np.unique(dims).tolist():
        group = table.filter(dims == dim)
        values = group["embedding"].combine_chunks().flatten().to_numpy().astype(float)
        matrices[dim] = group["vec_id"].to_numpy(), values.reshape(-1, dim)
    return matrices
