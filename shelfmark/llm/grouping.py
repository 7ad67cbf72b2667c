"""Find connected components within groups of any size without materializing all pairs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tasks import configure_workers
from shelfmark.operators.graphs import connected_components
from shelfmark.plans.lineage import (
    broadcast_if_small,
    materialize,
    materialize_and_count,
)
from shelfmark.plans.skew import lookup_join, shuffle_partitions
from shelfmark.session import ROWS_PER_TASK_CONF, get_setting

# Takes a row of a tile and candidate rows, and returns a mask of the candidates linked to that row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds the link predicate for the rows of a tile.
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]

# A link is only two integers, so a task can hold many more links than ordinary rows.
_LINKS_PER_ROW = 10


def find_spanning_links(
    members: DataFrame, load: Column, make_predicate: LinkPredicateFactory
) -> DataFrame:
    """Return ``source``-``target`` links with the same connectivity as an all-pairs comparison.

    ``members`` is a materialized table of ``group``, ``vertex`` and any columns the predicate
    reads. ``load`` is the fraction of a task's capacity that a member uses. A group that exceeds
    that capacity is split into chunks, and one member, the anchor, is replicated to all of them.
    Members connected to the anchor within their own chunk are transitively connected to each other,
    so only the unanchored members are compared against the other chunks. The work is therefore
    linear for a large group of near-duplicates.
    """
    configure_workers(members.sparkSession)
    vertex = F.col("vertex")
    vertex_hash = F.xxhash64("vertex", "group")
    large_groups, n_large_groups = materialize_and_count(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum(load)).alias("n_chunks"),
            F.min_by(vertex, vertex_hash).alias("anchor"),
        )
        .filter(F.col("n_chunks") > 1)
    )
    if not n_large_groups:
        return _build_root_links(
            _connect_tiles(members, F.lit(0), F.lit(0), make_predicate)
        )

    members = members.join(broadcast_if_small(large_groups), "group", "left").fillna(
        1, "n_chunks"
    )
    chunk_id = F.pmod(vertex_hash, F.col("n_chunks"))
    chunk_ids = F.when(vertex == F.col("anchor"), _index_range("n_chunks")).otherwise(
        F.array(chunk_id)
    )
    chunked = members.withColumn("chunk", F.explode(chunk_ids))
    local_roots = materialize(
        _connect_tiles(
            chunked, F.col("chunk"), F.lit(0), make_predicate, F.col("anchor")
        )
    )
    unanchored, n_unanchored = materialize_and_count(
        local_roots.filter("is_stray").select("group", "vertex")
    )
    if not n_unanchored:
        return _build_root_links(local_roots)

    unanchored = materialize(members.join(unanchored, ["group", "vertex"]))
    bucket_counts = unanchored.groupBy("group").agg(
        F.ceil(F.sum(load)).alias("n_parties")
    )
    bucket_counts = broadcast_if_small(bucket_counts)
    probe_rows = unanchored.join(bucket_counts, "group").select(
        "*",
        F.explode(_index_range("n_chunks")).alias("chunk"),
        F.pmod(vertex_hash, F.col("n_parties")).alias("party"),
        F.lit(False).alias("is_host"),
    )
    host_rows = members.join(bucket_counts, "group").select(
        "*",
        chunk_id.alias("chunk"),
        F.explode(_index_range("n_parties")).alias("party"),
        F.lit(True).alias("is_host"),
    )
    cross_chunk_rows = host_rows.unionByName(
        probe_rows.filter(F.col("chunk") != chunk_id)
    )
    cross_chunk_roots = _connect_tiles(
        cross_chunk_rows,
        F.col("chunk"),
        F.col("party"),
        make_predicate,
        is_host=F.col("is_host"),
    )
    return _build_root_links(local_roots.unionByName(cross_chunk_roots))


def components(links: DataFrame) -> DataFrame:
    """Label each linked ``vertex`` with a ``group`` that identifies its connected component.

    Each task reduces its links to star graphs with union-find. If all links fit in one task, that
    result is final. Otherwise the stars are merged by general distributed graph contraction.
    """
    links, n_links = materialize_and_count(links.distinct())
    n_tasks = 1 + n_links // (
        _LINKS_PER_ROW * get_setting(links.sparkSession, ROWS_PER_TASK_CONF)
    )

    def to_stars(partition: pa.Table) -> pa.Table:
        endpoints = np.stack(
            [partition["source"].to_numpy(), partition["target"].to_numpy()]
        )
        vertices, vertex_indices = np.unique(endpoints, return_inverse=True)
        roots = union_find(len(vertices), *vertex_indices.reshape(2, -1))
        return pa.table({"vertex": vertices, "group": vertices[roots]})

    task_id = F.pmod(F.xxhash64("source"), F.lit(n_tasks))
    links_by_task = links.withColumn("task", task_id).groupBy("task")
    stars = materialize(
        links_by_task.applyInArrow(to_stars, "vertex bigint, group bigint")
    )
    if n_tasks == 1:
        return stars
    return materialize(connected_components(stars.toDF("source", "target")))


def add_group_min(groups: DataFrame, values: DataFrame, value_col: str) -> DataFrame:
    """Return the rows of ``values`` that have a group, with ``value_col`` set to its minimum."""
    members = materialize(values.join(groups, "vertex"))
    minimums = members.groupBy("group").agg(F.min(value_col).alias(value_col))
    return lookup_join(
        members.drop(value_col), minimums, ["group"], row_id="vertex"
    ).drop("group")


def union_find(n_vertices: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, vectorized over all links."""
    parent = np.arange(n_vertices)
    while (is_unmerged := parent[sources] != parent[targets]).any():
        sources = parent[sources[is_unmerged]]
        targets = parent[targets[is_unmerged]]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _connect_tiles(
    members: DataFrame,
    chunk_id: Column,
    probe_bucket: Column,
    make_predicate: LinkPredicateFactory,
    anchor: Column | None = None,
    is_host: Column | None = None,
) -> DataFrame:
    """Find each member's ``root`` within its tile and flag those not connected to the anchor."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            host_mask = np.array(batch["is_host"])
            anchor_mask = np.array(batch["is_anchor"])
            roots = np.arange(batch.num_rows)
            is_unanchored = np.zeros(batch.num_rows, bool)
            for tile in map(slice, offsets, offsets[1:]):
                roots[tile] = tile.start + _find_tile_roots(
                    host_mask[tile], make_predicate(batch[tile])
                )
                for anchor_root in roots[tile][anchor_mask[tile]]:
                    is_unanchored[tile] = roots[tile] != anchor_root
            columns = [
                batch["group"],
                batch["vertex"],
                batch["vertex"].take(roots),
                is_unanchored,
            ]
            yield pa.record_batch(columns, ["group", "vertex", "root", "is_stray"])

    tiles = members.withColumns(
        {
            "tile": F.xxhash64("group", chunk_id, probe_bucket),
            "is_anchor": (
                F.lit(False) if anchor is None else anchor.eqNullSafe(F.col("vertex"))
            ),
            "is_host": F.lit(False) if is_host is None else is_host,
        }
    )
    return (
        tiles.repartition(shuffle_partitions(members.sparkSession), "tile")
        .sortWithinPartitions("tile", "group")
        .mapInArrow(
            assign_roots, "group bigint, vertex bigint, root bigint, is_stray boolean"
        )
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch a sorted stream so no tile is split, yielding each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changes = np.diff(batch["tile"].to_numpy()) | np.diff(
            batch["group"].to_numpy()
        )
        offsets = [0, *(np.flatnonzero(key_changes) + 1).tolist()]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        remainder = batch[offsets[-1] :]
    if remainder is not None:
        yield remainder, [0, remainder.num_rows]


def _find_tile_roots(is_host: np.ndarray, is_linked: LinkPredicate) -> np.ndarray:
    """Run union-find on a tile, skipping repeated, already connected and host-host pairs."""
    roots = np.arange(len(is_host))
    is_unvisited = np.ones(len(is_host), bool)
    for row in np.flatnonzero(~is_host):
        is_unvisited[row] = False
        candidates = np.flatnonzero(is_unvisited & (roots != roots[row]))
        if len(candidates) and len(linked := candidates[is_linked(row, candidates)]):
            should_merge = np.zeros(len(roots), bool)
            should_merge[roots[linked]] = True
            roots[should_merge[roots]] = roots[row]
    return roots


def _build_root_links(vertex_roots: DataFrame) -> DataFrame:
    non_roots = vertex_roots.filter(F.col("vertex") != F.col("root"))
    return non_roots.select(
        F.col("vertex").alias("source"), F.col("root").alias("target")
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)
