"""Shard assignment that balances bytes, tokens and row counts using vector bin packing.

Each group is assigned to the shard that maximises the dot product of its demand and the residual
capacity (Panigrahy, Talwar, Uyeda and Wieder, 2011). Outlier groups, both very large and very
small, are assigned first, while other groups remain to balance them out.

The heuristic is sequential, so it runs in two phases. Heavy groups, of which there can only be a
few per shard, are assigned first. The rest are hash-partitioned into lanes that are packed in
parallel, each into its own share of the residual capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tasks import configure_workers
from shelfmark.plans.lineage import materialize, materialize_and_measure
from shelfmark.plans.ordered import number_rows
from shelfmark.plans.skew import HotKeys, find_hot_keys, lookup_join
from shelfmark.session import ROWS_PER_TASK_CONF, get_setting

# A group is heavy if it exceeds this fraction of a shard, or of a lane's share of a shard.
_HEAVY_IN_SHARD, _HEAVY_IN_LANE = 0.01, 0.25
# Oversized groups are split into pieces of roughly this fraction of a shard.
_PIECE_SHARD_FRACTION = 0.125


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group_col: str,
    size_cols: Sequence[str] = ("size", "n_tokens"),
    *,
    row_id: str = "doc_id",
    split_threshold_rows: int = 64,
) -> DataFrame:
    """Add a zero-based ``shard``, and a zero-based ``slot`` within it in ``row_id`` order.

    Shards are balanced on row count and on the sum of each column in ``size_cols``. If these
    conflict, the first size column takes priority. Rows with the same ``group_col`` value are
    co-located, unless the group has more than ``split_threshold_rows`` rows and exceeds a shard's
    capacity, in which case it is split into pieces by ``row_id``.

    A null group key is treated like any other, and null or negative sizes count as 0. Every row
    gets its own slot, even with a null or duplicate id. Existing ``shard`` and ``slot`` columns are
    overwritten and all other columns are preserved; empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = df.sparkSession
    configure_workers(spark)
    measure_exprs = [
        *(F.greatest(F.col(name).cast("bigint"), F.lit(0)) for name in size_cols),
        F.lit(1),
    ]
    measures = {f"measure_{index}": expr for index, expr in enumerate(measure_exprs)}
    passthrough_cols = [F.col(f"`{name}`") for name in df.drop("shard", "slot").columns]
    # A hash collision is harmless: it only co-locates the two groups.
    items, totals = materialize_and_measure(
        df.select(
            F.struct(*passthrough_cols).alias("row"),
            F.col(row_id).alias("id"),
            F.xxhash64(group_col).alias("group"),
            *(expr.alias(name) for name, expr in measures.items()),
        ),
        n_rows=F.count("*"),
        **{name: F.sum(name) for name in measures},
    )
    # Demands are in units of one shard's capacity.
    demand = F.array(
        *(F.sum(name) * (n_shards / (totals[name] or 1)) for name in measures)
    )
    items = _split_oversized_groups(items, demand, split_threshold_rows)
    groups = materialize(items.groupBy("group").agg(demand.alias("demand")))
    n_lanes = max(
        1, math.ceil(totals["n_rows"] / get_setting(spark, ROWS_PER_TASK_CONF))
    )
    assignments = _assign_groups_to_shards(
        groups, np.ones((n_shards, len(measures))), n_lanes
    )

    hot_groups = find_hot_keys(items, ["group"], max_rows=totals["n_rows"])
    sharded = materialize(
        lookup_join(items, assignments, ["group"], row_id="id", hot=hot_groups)
    )
    hot_shards = find_hot_keys(sharded, ["shard"], max_rows=totals["n_rows"])
    numbered = number_rows(
        sharded, ["shard"], ["id", "group"], "slot", start=0, hot=hot_shards
    )
    return numbered.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to ``<path>/shard=N`` in slot order, splitting large shards across tasks."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each demand to a bin by dot product with the residual capacity.

    The first measure is a hard constraint: only bins with enough of it left are eligible, falling
    back to those with the most left. Ties go to the first bin.
    """
    residual = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    primary_residual = residual[:, 0]
    for index, demand in enumerate(demands):
        scores = residual @ demand
        best = scores.argmax()
        if primary_residual[best] < demand[0]:
            best = np.where(
                primary_residual >= min(demand[0], primary_residual.max()),
                scores,
                -np.inf,
            ).argmax()
        bins[index] = best
        residual[best] -= demand
    return bins


def _split_oversized_groups(
    items: DataFrame, demand: Column, split_threshold_rows: int
) -> DataFrame:
    """Split groups that exceed a shard's capacity by salting their group key.

    Each measure has fewer oversized groups than there are shards, so they are safe to collect.
    """
    oversized = (
        items.groupBy("group")
        .agg(F.array_max(demand).alias("share"), F.count("*").alias("n_rows"))
        .filter((F.col("share") > 1) & (F.col("n_rows") > split_threshold_rows))
        .select(F.xxhash64("group"), F.ceil(F.col("share") / _PIECE_SHARD_FRACTION))
    )
    hot_keys = HotKeys(["group"], dict(oversized.collect()))
    if not hot_keys:
        return items
    salted = hot_keys.scatter(items, "id", "piece")
    return salted.withColumn("group", F.xxhash64("group", "piece")).drop("piece")


def _assign_groups_to_shards(
    groups: DataFrame, capacity: np.ndarray, n_lanes: int
) -> DataFrame:
    # Fewer than ``n_shards / threshold`` groups exceed a threshold, so a minimum threshold bounds
    # the number of heavy groups.
    min_threshold = len(capacity) / get_setting(groups.sparkSession, ROWS_PER_TASK_CONF)
    is_heavy = F.array_max("demand") > min(
        _HEAVY_IN_SHARD, max(_HEAVY_IN_LANE / n_lanes, min_threshold)
    )
    heavy = materialize(_pack_lanes(groups.filter(is_heavy), capacity, 1))
    # Sum as decimals so the result does not depend on row order.
    demand = F.col("demand").cast("array<decimal(30,15)>")
    load_aggs = (F.sum(demand[measure]) for measure in range(capacity.shape[1]))
    residual = capacity.copy()
    for shard, *load in heavy.groupBy("shard").agg(*load_aggs).collect():
        residual[shard] -= np.array(load, float)
    light = _pack_lanes(groups.filter(~is_heavy), residual, n_lanes)
    return heavy.unionByName(light).select("group", "shard")


def _pack_lanes(groups: DataFrame, capacity: np.ndarray, n_lanes: int) -> DataFrame:
    n_shards, n_measures = capacity.shape
    total_capacity = np.maximum(capacity.clip(0).sum(axis=0), np.finfo(float).eps)

    def pack_lane(lane: pa.Table) -> pa.Table:
        demands = (
            lane["demand"].combine_chunks().flatten().to_numpy().reshape(-1, n_measures)
        )
        distance_from_median = np.linalg.norm(
            demands - np.median(demands, axis=0), axis=1
        )
        order = np.lexsort([lane["group"].to_numpy(), -distance_from_median])
        demands = demands[order]
        # Vary the tie-break order per lane, or one shard would get every lane's largest group.
        shards = np.random.default_rng(lane["lane"][0].as_py()).permutation(n_shards)
        bins = place_by_dot_product(
            demands, capacity[shards] * demands.sum(axis=0) / total_capacity
        )
        sorted_groups = lane.select(["group", "demand"]).take(order)
        return sorted_groups.append_column("shard", pa.array(shards[bins], pa.int32()))

    lanes = groups.withColumn("lane", F.pmod("group", F.lit(n_lanes))).groupBy("lane")
    return lanes.applyInArrow(
        pack_lane, "group bigint, demand array<double>, shard int"
    )
