"""Tests comparing graph algorithms with reference results on adversarial graph topologies."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.jobs import network, network_sql
from shelfmark.operators import graphs
from tests.helpers import arrow_to_tuples, make_dataframe, run_duckdb, collect_tuples


def make_edges_df(spark, edges):
    return make_dataframe(spark, "source bigint, target bigint", edges)


def collect_components(vertex_labels):
    vertices_by_label = {}
    for vertex, label in vertex_labels:
        vertices_by_label.setdefault(label, set()).add(vertex)
    return {frozenset(component) for component in vertices_by_label.values()}


def exact_page_rank(vertices, edges):
    vertex_index = {vertex: i for i, vertex in enumerate(vertices)}
    n = len(vertices)
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[vertex_index[target], vertex_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(vertices, scores, strict=True))


@pytest.fixture(scope="module")
def sample_links(sample_dir):
    return arrow_to_tuples(run_duckdb(sample_dir, network_sql.ALSO_BOUGHT_LINKS))


def test_page_rank_matches_exact_solution_on_sample_catalog(
    spark, sample_dir, sample_links
):
    ranked_rows = network.also_bought_rank(spark, sample_dir).collect()
    scores = {row.uniq_id: row.score for row in ranked_rows}
    assert scores == pytest.approx(
        exact_page_rank(list(scores), sample_links), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)
    in_degrees = Counter(target for _, target in sample_links)
    assert all(row.n_in == in_degrees[row.uniq_id] for row in ranked_rows)


def test_page_rank_is_accurate_far_downstream_of_hub(spark, as_if_huge):
    hub_edges = [(vertex, 0) for vertex in range(100, 400)]
    chain_into_cycle = [*itertools.pairwise(range(31)), (30, 29)]
    edges = hub_edges + chain_into_cycle + [(399, vertex) for vertex in range(40, 60)]
    ranks_df = graphs.page_rank(
        spark.range(400).toDF("vertex"), make_edges_df(spark, edges)
    )
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        exact_page_rank(range(400), edges), rel=1e-3
    )


def test_connected_components_of_long_chain_star_and_pair(spark, at_any_scale):
    chain = random.Random(0).sample(range(600), 600)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 1000) for leaf in range(1001, 1300)),
        (-1, -2),
    ]
    components_df = graphs.connected_components(make_edges_df(spark, edges))
    assert collect_components(collect_tuples(components_df)) == set(
        map(frozenset, [chain, range(1000, 1300), [-1, -2]])
    )


def test_shortest_paths_follow_edge_direction_at_any_depth(spark):
    rng = random.Random(0)
    chain = [0, *rng.sample(range(1, 1500), 1499)]
    edges = {(source, target) for target, source in itertools.pairwise(chain)} | {
        (0, 9999),
        (0, chain[-1]),
    }
    for i in rng.sample(range(1490), 60):
        detour_vertex = -1 - i if i % 2 else 2000 + i
        edges |= {(chain[i + 2], detour_vertex), (detour_vertex, chain[i])}
    edges |= {(chain[i], chain[i + rng.choice([-5, 3])]) for i in range(50, 1400, 97)}

    expected, frontier = {0: (0, None)}, {0}
    for hops in itertools.count(1):
        frontier_edges = [
            edge for edge in edges if edge[1] in frontier and edge[0] not in expected
        ]
        frontier = {
            source: (hops, target)
            for source, target in sorted(frontier_edges, reverse=True)
        }
        if not frontier:
            break
        expected |= frontier
    paths_df = graphs.shortest_paths_to(
        spark.range(1).toDF("vertex"), make_edges_df(spark, edges)
    )
    assert sorted(collect_tuples(paths_df)) == sorted(
        (vertex, *route) for vertex, route in expected.items()
    )


def test_sparsely_connected_cliques_form_separate_communities(spark, at_any_scale):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [edge for clique in cliques for edge in itertools.combinations(clique, 2)]
    weighted_edges_df = make_edges_df(
        spark, [*edges, (0, 6), (7, 12), (13, 18)]
    ).withColumn("weight", F.lit(1))
    communities_df = graphs.modularity_communities(weighted_edges_df)
    assert collect_components(collect_tuples(communities_df)) == set(
        map(frozenset, cliques)
    )


def test_sample_catalog_communities_have_high_modularity(
    spark, sample_dir, sample_links
):
    rows = network.also_bought_communities(spark, sample_dir).collect()
    community_ids = {row.uniq_id: row.community_id for row in rows}
    edges = {frozenset(link) for link in sample_links}
    n_internal_edges = sum(
        len({community_ids[vertex] for vertex in edge}) == 1 for edge in edges
    )
    degree_sums = Counter(community_ids[vertex] for edge in edges for vertex in edge)
    assert (
        n_internal_edges / len(edges)
        - sum((n / (2 * len(edges))) ** 2 for n in degree_sums.values())
        > 0.7
    )

    families = run_duckdb(sample_dir, network_sql.PRODUCT_FAMILIES)
    family_ids = {
        uniq_id: family_id for uniq_id, family_id, _ in arrow_to_tuples(families)
    }
    community_sizes = Counter(community_ids.values())
    assert community_ids.keys() == family_ids.keys()
    for row in rows:
        assert family_ids[row.uniq_id] == family_ids[row.community_id]
        assert community_ids[row.community_id] == row.community_id <= row.uniq_id
        assert row.community_size == community_sizes[row.community_id]


@pytest.mark.parametrize(
    "job", [network.also_bought_rank, network.also_bought_communities]
)
def test_empty_catalog_produces_empty_network(spark, empty_dir, job):
    assert collect_tuples(job(spark, empty_dir)) == []


@pytest.mark.parametrize(
    "job",
    [
        network.also_bought_rank,
        network.product_families,
        network.also_bought_communities,
        network.hops_to_product,
    ],
)
def test_intermediate_results_are_cleaned_up(spark, awkward_dir, own_shared_dir, job):
    assert collect_tuples(job(spark, awkward_dir))
    assert len(list(own_shared_dir.iterdir())) == 1
