"""LSH search meets its recall target against brute force and returns exact scores."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, multiprobe, neighbours
from tests.helpers import collect_tuples


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def generate_clustered_vectors(n_rows, rng):
    centres = rng.standard_normal((n_rows // 50, 32))
    points = centres[rng.integers(0, len(centres), n_rows)]
    points += 0.2 * rng.standard_normal((n_rows, 32))
    return points / np.linalg.norm(points, axis=1)[:, None]


VECTOR_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.standard_normal((3_000, 32)),
    "clustered": lambda rng: generate_clustered_vectors(3_000, rng),
    "uneven lengths": lambda rng: generate_clustered_vectors(3_000, rng)
    * rng.lognormal(0, 3, (3_000, 1)),
    "a third equal": lambda rng: generate_clustered_vectors(3_000, rng)[
        np.maximum(np.arange(3_000), 1_000)
    ],
}


def compute_recall(neighbours_df, matrix, query_ids, k):
    """Return recall@k against brute force, asserting that ranks, order and scores are correct."""
    results_by_query = dict(
        list(neighbours_df.toPandas().sort_values("rank").groupby("query_id"))
    )
    n_hits = 0
    assert sorted(results_by_query) == list(query_ids)
    for query_id, top_k in results_by_query.items():
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert top_k["rank"].tolist() == list(range(1, k + 1))
        assert top_k.score.tolist() == pytest.approx(
            scores[top_k.vec_id].tolist(), rel=1e-9
        )
        assert top_k.vec_id.tolist() == sorted(
            top_k.vec_id, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        n_hits += len({*top_k.vec_id} & {*np.argsort(-scores, kind="stable")[:k]})
    return n_hits / (k * len(results_by_query))


def test_probes_visit_query_bucket_then_nearest_adjacent_buckets():
    weights = np.uint64(10) ** np.arange(multiprobe.N_HASHES, dtype=np.uint64)
    positions = np.array([5.02, 5.9, 5.2, *[5.5] * (multiprobe.N_HASHES - 3)])
    keys = multiprobe.probe_keys(positions, weights)
    assert (keys[:5] % 1_000).tolist() == [555, 554, 565, 564, 455]
    assert len(set(keys)) == multiprobe.N_PROBES


def test_search_scores_few_candidates_on_clustered_vectors():
    points = generate_clustered_vectors(20_000, np.random.default_rng(0))
    index = multiprobe.MultiProbeIndex(points, points, 10, seed=0)
    n_scored = [
        index.search(points[n], np.arange(20_000) == n, 10, 0.95)[2] for n in range(50)
    ]
    assert np.mean(n_scored) < 0.05 * len(points)


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_recall_meets_target_across_multiple_blocks(spark, shape):
    matrix = VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(1)).astype(np.float32)
    vectors = make_vectors_df(spark, enumerate(matrix))
    queries = vectors.where("vec_id % 20 = 0")
    neighbours_df = neighbours.nearest_neighbours(
        vectors, queries, 10, values_per_block=60_000, min_queries_per_batch=70
    )
    recall = compute_recall(
        neighbours_df, matrix.astype(float), range(0, 3_000, 20), 10
    )
    assert recall >= 0.95
    assert neighbours.measure_recall(
        neighbours_df, vectors, queries, 10
    ) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [-1, 1]),
        (4, [1, 1, 1]),
    ]
    vectors = make_vectors_df(
        spark, [*rows, (None, [9, 9]), *enumerate(invalid_embeddings, 10)]
    )
    vectors = vectors.withColumns(
        {name: F.lit("mine") for name in ("block", "batch", "score")}
    )
    neighbours_df = neighbours.nearest_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id > 3")
    )
    assert sorted(collect_tuples(neighbours_df)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_vectors_df(spark, [])
    assert neighbours.nearest_neighbours(non_empty_df, empty_df).count() == 0
    assert neighbours.nearest_neighbours(empty_df, non_empty_df).count() == 0


def test_recall_meets_target_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    neighbours_df = jobs.search_embeddings(spark, data_root / "sf0.1")
    assert compute_recall(neighbours_df, matrix, range(0, len(matrix), 20), 20) >= 0.95
