"""Graph algorithms implemented as iterative joins and aggregations over an edge DataFrame.

Edges have the columns ``source`` and ``target``. Every iteration is materialized, so query plans
stay short and losing an executor costs at most one iteration. Intermediate results are released as
soon as they are no longer needed, and only the final result is retained. Joins on a vertex are
salted for high-degree vertices (hubs) to mitigate skew.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import (
    keeping_only_the_result,
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)
from shelfmark.plans.ordered import number_rows
from shelfmark.plans.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    repeated_lookups,
    tiled_join,
)
from shelfmark.session import ROWS_PER_TASK_CONF, get_setting

_RANK_STEPS_PER_PASS = 6
# After each BFS stage, the stride (hops per iteration) may grow up to the depth the stage covered.
_DOUBLINGS_PER_STAGE = 4
_PASSES_PER_STAGE = 2**_DOUBLINGS_PER_STAGE
# Maximum factor by which path doubling may increase the number of walks.
_MAX_WALK_GROWTH = 8


@keeping_only_the_result
def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add a PageRank ``score`` to each ``vertex``, with a relative error below ``tolerance``.

    Dangling vertices redistribute their score uniformly, which only scales the solution, so this
    solves ``mass = 1 + damping * inflow`` and normalizes once at the end. Mass increases
    monotonically, and the gain from the last step bounds the residual.
    """
    shares = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    weighted_edges = materialize(
        lookup_join(edges, shares, ["source"], row_id="target")
    )
    share = F.col("share")
    gain = F.col("gain")
    receiver = F.col("target").alias("source")
    inflow_aggs = [
        (1 + F.sum(share * F.coalesce("mass", F.lit(1.0)))).alias("mass"),
        F.sum(share * gain).alias("gain"),
    ]

    initial_gains = weighted_edges.groupBy(receiver).agg(F.sum(share).alias("gain"))
    checkpoint = materialize(initial_gains.withColumn("mass", 1 + gain))
    residual = 1.0
    with repeated_lookups(weighted_edges, ["source"], row_id="target") as join_edges:
        while residual >= tolerance / (1 + tolerance):
            state = prev_checkpoint = checkpoint
            for _ in range(_RANK_STEPS_PER_PASS):
                state = join_edges(state, "left").groupBy(receiver).agg(*inflow_aggs)
            checkpoint, gain_stats = materialize_and_measure(
                state,
                largest=F.max(gain),
                relative=F.max(gain / F.col("mass")),
                total=F.sum(gain),
            )
            release(prev_checkpoint)
            residual = (
                _residual_mass_bound(damping, **gain_stats)
                if gain_stats["total"]
                else 0.0
            )
    masses = checkpoint.select(F.col("source").alias("vertex"), "mass")
    scored = vertices.join(masses, "vertex", "left").fillna(1.0, "mass")
    total_mass = scored.agg(F.sum("mass")).scalar()
    return scored.withColumn("score", F.col("mass") / total_mass).drop("mass")


@keeping_only_the_result
def shortest_paths_to(goals: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``hops`` and the smallest ``next`` vertex for each ``vertex`` that can reach a goal.

    Runs a breadth-first search (BFS) over reversed edges, starting at one hop per iteration. For
    deep graphs, edges are joined into longer walks so that each iteration covers multiple hops.
    """
    null_vertex = F.lit(None).cast(goals.schema["vertex"].dataType)
    visited = materialize(
        goals.select(
            F.col("vertex").alias("source"), _route_struct(F.lit(0), null_vertex)
        )
    )
    walks = materialize(edges.select("source", "target", F.col("target").alias("next")))
    stride = 1
    while True:
        frontiers = _run_search_stage(visited, walks, stride)
        if len(frontiers) <= _PASSES_PER_STAGE:
            return union_by_name(frontiers).select(
                F.col("source").alias("vertex"), "route.*"
            )
        visited = materialize(union_by_name(frontiers))
        extended_walks, stride = _double_walks(walks, stride)
        walks = materialize(
            lookup_join(
                extended_walks, visited, ["source"], "left_anti", row_id="target"
            )
        )
        release(*frontiers, extended_walks)


@keeping_only_the_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` that has an edge with its connected component, as ``group``.

    Each iteration maps every vertex to the vertex with the smallest hash within two hops, then
    contracts vertices with the same label. This removes a constant fraction of the vertices in
    expectation, even on a long chain, so the number of iterations is logarithmic (based on
    Bögeholz, Brand and Todor, ICDE 2020).
    """
    graph = original_graph = _Undirected.of(edges.withColumn("weight", F.lit(1)))
    mappings = []
    for seed in itertools.count():
        min_neighbours = graph.edges.groupBy("target").agg(
            F.min(
                F.least(
                    _random_order_key("source", seed), _random_order_key("target", seed)
                )
            ).alias("least")
        )
        mapping = (
            graph.look_up("target", min_neighbours)
            .groupBy(F.col("source").alias("vertex"))
            .agg(F.min("least")["id"].alias("group"))
        )
        mappings.append(materialize(mapping))
        graph = graph.replaced_by(graph.renamed(mappings[-1]).filter(~_is_self_loop()))
        if not graph.n_edges:
            return _compose_vertex_mappings(mappings, original_graph)


@keeping_only_the_result
def modularity_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-3
) -> DataFrame:
    """Assign a ``group`` to each ``vertex`` that has an edge by greedy modularity maximization.

    Edges are undirected and have an integer ``weight``. Each iteration merges communities with
    their best neighbours and contracts them into single vertices, shrinking the graph until
    modularity converges to within ``tolerance``. A higher ``resolution`` gives smaller
    communities. Iterations shuffle numeric ids instead of vertex names.
    """
    vertex_names, indexed_edges = _number_vertices(edges)
    graph = original_graph = _Undirected.of(indexed_edges)
    degrees, modularity = _degrees_and_modularity(graph, vertex_names, resolution)
    mappings = []
    while True:
        mappings.append(_merge_with_best_neighbours(graph, degrees, resolution))
        graph = graph.replaced_by(graph.renamed(mappings[-1]))
        prev_degrees = degrees
        prev_modularity = modularity
        degrees, modularity = _degrees_and_modularity(graph, prev_degrees, resolution)
        release(prev_degrees)
        if modularity < prev_modularity and len(mappings) > 1:
            mappings.pop()
        if modularity < prev_modularity + tolerance:
            return _restore_names(
                _compose_vertex_mappings(mappings, original_graph), vertex_names
            )


@dataclass(frozen=True)
class _Undirected:
    """A materialized graph with each edge in both directions, so both endpoints share hot keys."""

    edges: DataFrame
    n_edges: int
    total_weight: int
    hubs: HotKeys

    @classmethod
    def of(cls, edges: DataFrame) -> "_Undirected":
        forward = F.struct("source", "target")
        backward = F.struct(
            F.col("target").alias("source"), F.col("source").alias("target")
        )
        return cls.store(edges.select(F.inline(F.array(forward, backward)), "weight"))

    @classmethod
    def store(cls, symmetric_edges: DataFrame) -> "_Undirected":
        edges, metrics = materialize_and_measure(
            symmetric_edges.groupBy("source", "target").agg(
                F.sum("weight").alias("weight")
            ),
            n_edges=F.count("*"),
            total_weight=F.sum("weight"),
        )
        hubs = find_hot_keys(edges, ["source"], max_rows=metrics["n_edges"])
        return cls(edges, hubs=hubs, **metrics)

    def replaced_by(self, symmetric_edges: DataFrame) -> "_Undirected":
        """Materialize the next graph and release this one."""
        next_graph = self.store(symmetric_edges)
        release(self.edges)
        return next_graph

    def look_up(
        self, endpoint: str, lookup: DataFrame, edges: DataFrame | None = None
    ) -> DataFrame:
        """Join the edges to a lookup table with one row per vertex, on the ``endpoint`` column."""
        other_endpoint = "target" if endpoint == "source" else "source"
        edges_df = self.edges if edges is None else edges
        return lookup_join(
            edges_df,
            lookup,
            [endpoint],
            row_id=other_endpoint,
            hot=self.hubs.on(endpoint),
        )

    def with_ends(self, vertex_attrs: DataFrame, *columns: str) -> DataFrame:
        """Join ``vertex`` attributes to the edges as ``source_<name>`` and ``target_<name>``."""
        edges = self.edges
        for endpoint in ("target", "source"):
            prefixed_cols = (
                F.col(name).alias(f"{endpoint}_{name}") for name in columns
            )
            edges = self.look_up(
                endpoint,
                vertex_attrs.select(F.col("vertex").alias(endpoint), *prefixed_cols),
                edges,
            )
        return edges

    def renamed(self, mapping: DataFrame) -> DataFrame:
        """Return the edges with each ``vertex`` replaced by its ``group`` from ``mapping``."""
        return self.with_ends(mapping, "group").select(
            F.col("source_group").alias("source"),
            F.col("target_group").alias("target"),
            "weight",
        )


def _residual_mass_bound(
    damping: float, largest: float, relative: float, total: float
) -> float:
    """Return an upper bound on any vertex's residual, as a fraction of its final mass.

    The residual is at most ``largest`` times the final mass, since a gain of 1 at every vertex
    yields exactly that mass. A two-part bound is tighter around hubs: ``n`` further steps that add
    at most ``relative`` each, plus the first bound applied to the remaining ``total`` gain.
    """
    return min(
        largest, *(n * relative + total * damping ** (n + 1) for n in range(500))
    )


def _run_search_stage(
    visited: DataFrame, walks: DataFrame, stride: int
) -> list[DataFrame]:
    """Run one BFS stage and return ``visited`` followed by each iteration's frontier.

    Each iteration materializes only its own frontier. The first expands from all visited vertices,
    since a multi-hop walk may end at any of them.
    """
    frontiers = [visited]
    with repeated_lookups(walks, ["target"], row_id="source") as join_walks:
        for _ in range(_PASSES_PER_STAGE):
            candidates = join_walks(
                frontiers[-1].select(F.col("source").alias("target"), "route.hops")
            )
            best_route = F.min(
                _route_struct(F.col("hops") + stride, F.col("next"))
            ).alias("route")
            unvisited = (
                candidates.groupBy("source")
                .agg(best_route)
                .join(union_by_name(frontiers), "source", "left_anti")
            )
            frontier, frontier_size = materialize_and_count(unvisited)
            if not frontier_size:
                break
            frontiers.append(frontier)
    return frontiers


def _double_walks(walks: DataFrame, stride: int) -> tuple[DataFrame, int]:
    """Repeatedly self-join walks of ``stride`` edges to double their length, within a row limit.

    Each join's output size is computed before it runs. The number of walks does not grow along
    chains. If the fan-out is too high, the search keeps its current stride.
    """
    max_rows = _MAX_WALK_GROWTH * max(
        walks.count(), get_setting(walks.sparkSession, ROWS_PER_TASK_CONF)
    )
    for _ in range(_DOUBLINGS_PER_STAGE):
        prefixes = walks.select("source", "next", F.col("target").alias("middle"))
        suffixes = walks.select(F.col("source").alias("middle"), "target")
        in_degrees, out_degrees = (
            df.groupBy("middle").count() for df in (prefixes, suffixes)
        )
        degrees = in_degrees.toDF("middle", "n_in").join(
            out_degrees.toDF("middle", "n_out"), "middle"
        )
        n_joined = degrees.agg(
            F.sum(F.col("n_in").cast("double") * F.col("n_out"))
        ).first()[0]
        if (n_joined or 0) > max_rows:
            break
        joined = tiled_join(
            prefixes, suffixes, ["middle"], left_id="source", right_id="target"
        )
        extended_walks = materialize(
            joined.groupBy("source", "target").agg(F.min("next").alias("next"))
        )
        release(walks)
        walks, stride = extended_walks, 2 * stride
    return walks, stride


def _number_vertices(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an order-preserving ``name`` to ``vertex`` id mapping and the edges using its ids."""
    edges, n_edges = materialize_and_count(edges)
    distinct_names = edges.select(
        F.explode(F.array("source", "target")).alias("name")
    ).distinct()
    vertex_names = materialize(number_rows(distinct_names, [], ["name"], "vertex"))
    indexed_edges = edges
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        hot_keys = find_hot_keys(edges, [endpoint], max_rows=n_edges)
        lookup = vertex_names.withColumnRenamed("name", endpoint)
        joined = lookup_join(
            indexed_edges, lookup, [endpoint], row_id=other_endpoint, hot=hot_keys
        )
        indexed_edges = joined.drop(endpoint).withColumnRenamed("vertex", endpoint)
    return vertex_names, indexed_edges


def _restore_names(groups: DataFrame, vertex_names: DataFrame) -> DataFrame:
    """Map numeric ``vertex`` and ``group`` ids back to their original names."""
    members, n_members = materialize_and_count(groups)
    hot_keys = find_hot_keys(members, ["group"], max_rows=n_members)
    labels = vertex_names.select(
        F.col("vertex").alias("group"), F.col("name").alias("label")
    )
    labelled = lookup_join(
        members, labels, ["group"], row_id="vertex", hot=hot_keys
    ).join(vertex_names, "vertex")
    return labelled.select(F.col("name").alias("vertex"), F.col("label").alias("group"))


def _degrees_and_modularity(
    graph: _Undirected, vertex_names: DataFrame, resolution: float
) -> tuple[DataFrame, float]:
    """Return vertex names and normalized degrees, and modularity with one community per vertex."""
    degree = F.col("degree")
    total_weight = F.lit(graph.total_weight)
    weight_shares = graph.edges.groupBy(F.col("source").alias("vertex")).agg(
        (F.sum("weight") / total_weight).alias("degree"),
        (
            F.sum(F.when(_is_self_loop(), F.col("weight")).otherwise(0)) / total_weight
        ).alias("inside"),
    )
    degrees, metrics = materialize_and_measure(
        weight_shares.join(vertex_names.select("vertex", "name"), "vertex"),
        modularity=F.sum(F.col("inside") - resolution * degree * degree),
    )
    return degrees, metrics["modularity"] or 0.0


@keeping_only_the_result
def _merge_with_best_neighbours(
    graph: _Undirected, degrees: DataFrame, resolution: float
) -> DataFrame:
    """Run one merge iteration and return a ``vertex`` to ``group`` mapping for the whole graph.

    Each vertex selects the neighbour with the highest modularity gain, or itself if no gain is
    positive. Vertices that select each other merge, and a vertex that is not selected joins its
    choice. All others wait for the next iteration, so chains do not collapse into one group.
    """
    expected_share = resolution * F.col("source_degree") * F.col("target_degree")
    gain = F.col("weight") / F.lit(graph.total_weight) - expected_share
    # The tie-breaker is symmetric, so both endpoints always select a locally best edge.
    name_cols = "source_name", "target_name"
    tie_breaker = F.xxhash64(F.least(*name_cols), F.greatest(*name_cols))
    preference = F.when(
        ~_is_self_loop() & (gain > 0), F.struct(gain, tie_breaker, "target")
    )
    best_neighbours = materialize(
        graph.with_ends(degrees, "degree", "name")
        .groupBy(F.col("source").alias("vertex"))
        .agg(F.max(preference)["target"].alias("best"))
        .withColumn("best", F.coalesce("best", "vertex"))
    )
    vertex, best = F.col("vertex"), F.col("best")

    def join_on_best(lookup: DataFrame) -> DataFrame:
        return lookup_join(
            best_neighbours,
            lookup,
            ["best"],
            row_id="vertex",
            hot=graph.hubs.on("best"),
        )

    # One row per selected vertex, with its group label after this iteration.
    centres = (
        join_on_best(best_neighbours.select(vertex.alias("best"), best.alias("reply")))
        .groupBy("best")
        .agg(
            F.least(best, F.min(F.when(F.col("reply") == vertex, vertex))).alias(
                "centre"
            )
        )
    )
    centre_labels = centres.select(best.alias("vertex"), F.col("centre").alias("own"))
    joined = join_on_best(centres).join(centre_labels, "vertex", "left")
    return joined.select(vertex, F.coalesce("own", "centre").alias("group"))


def _compose_vertex_mappings(
    mappings: Sequence[DataFrame], graph: _Undirected
) -> DataFrame:
    """Compose successive vertex mappings into one, starting from the last (smallest) mapping."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        lookup = composed.select(
            F.col("vertex").alias("group"), F.col("group").alias("later")
        )
        hot_keys = find_hot_keys(mapping, ["group"], max_rows=graph.n_edges)
        composed = lookup_join(
            mapping, lookup, ["group"], "left", row_id="vertex", hot=hot_keys
        ).select("vertex", F.coalesce("later", "group").alias("group"))
    return composed


def _route_struct(hops: Column, next_vertex: Column) -> Column:
    """Build a ``route`` struct that sorts by hops to the goal, then by next vertex."""
    return F.struct(hops.alias("hops"), next_vertex.alias("next")).alias("route")


def _is_self_loop() -> Column:
    return F.col("source") == F.col("target")


def _random_order_key(vertex_col: str, seed: int) -> Column:
    """Build a sort key that gives vertices a different pseudo-random order for each seed."""
    return F.struct(
        F.xxhash64(vertex_col, F.lit(seed)).alias("hash"), F.col(vertex_col).alias("id")
    )
