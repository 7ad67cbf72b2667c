"""Shards are balanced on every metric, co-locate groups and number their rows contiguously."""

import random

import numpy as np
import pytest

from shelfmark.llm import jobs, jobs_sql, sharding
from tests.helpers import configured, make_dataframe, collect_tuples
from tests.llm.stated import assert_matches_corpus_sql

SCHEMA = "doc_id bigint, content string, size bigint, n_tokens bigint"


def compute_relative_shard_loads(sharded):
    """Return each shard's byte, token and row totals as multiples of the mean."""
    totals = sharded.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    return totals / totals.mean()


def assert_contiguous_slots(sharded):
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in sharded.groupby("shard")
    )


def make_rows_with_uncorrelated_sizes(n_rows):
    rng = random.Random(1)
    return [
        (
            index,
            f"text {index}",
            int(rng.lognormvariate(6, 1)),
            int(rng.lognormvariate(4, 1)),
        )
        for index in range(n_rows)
    ]


def test_placement_maximises_dot_product_with_remaining_capacity():
    capacity = np.array([[4.0, 1.0], [1.0, 4.0]])
    demands = np.array([[0.0, 2.0], [2.0, 0.0], [1.0, 1.0], [1.0, 1.0]])
    assert sharding.place_by_dot_product(demands, capacity).tolist() == [1, 0, 0, 1]


@pytest.mark.parametrize("rows_per_lane", ["100000", "400"])
def test_balances_uncorrelated_metrics_simultaneously(spark, rows_per_lane):
    with configured(spark, {"spark.shelfmark.rowsPerTask": rows_per_lane}):
        docs = make_dataframe(spark, SCHEMA, make_rows_with_uncorrelated_sizes(4_000))
        sharded = sharding.assign_shards(docs, 8, "content").toPandas()
    assert (abs(compute_relative_shard_loads(sharded) - 1) < 0.02).all(axis=None)
    assert sorted(sharded.doc_id) == list(range(4_000))
    assert_contiguous_slots(sharded)


def test_splits_only_groups_exceeding_shard_capacity(spark):
    duplicates = [
        (10_000 + index, "huge" if index > 99 else None, 600, 90)
        for index in range(1_100)
    ]
    docs = make_dataframe(
        spark, SCHEMA, make_rows_with_uncorrelated_sizes(2_000) + duplicates
    )
    with configured(spark, {"spark.shelfmark.rowsPerTask": "500"}):
        sharded = sharding.assign_shards(docs, 10, "content").toPandas()
    assert sharded[sharded.content.isna()].shard.nunique() == 1
    assert (abs(compute_relative_shard_loads(sharded) - 1) < 0.03).all(axis=None)
    assert_contiguous_slots(sharded)


def test_assignment_is_independent_of_input_partitioning(spark):
    docs = make_dataframe(spark, SCHEMA, make_rows_with_uncorrelated_sizes(500))
    first, second = (
        sharding.assign_shards(docs.repartition(n), 7, "content") for n in (1, 5)
    )
    assert sorted(collect_tuples(first)) == sorted(collect_tuples(second))


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    sharded = sharding.assign_shards(
        make_dataframe(spark, SCHEMA, make_rows_with_uncorrelated_sizes(50)),
        3,
        "content",
    )
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert collect_tuples(stored) == collect_tuples(
        sharded.where("shard = 1").drop("shard").orderBy("slot")
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    sharded = jobs.shard_documents(spark, sample_dir)
    sizes = sharded.select("doc_id", "size", "text_crc32")
    assert_matches_corpus_sql(sizes, sample_dir, jobs_sql.DOCUMENT_SIZES)
    sharded = sharded.toPandas()
    assert sorted(sharded.shard.unique()) == list(range(40))
    assert sharded.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    assert (abs(compute_relative_shard_loads(sharded)["size"] - 1) < 0.05).all()
    assert_contiguous_slots(sharded)


def test_groups_exceeding_partition_capacity_are_treated_as_heavy(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "if(id < 100, 300, 1) AS size"
    )
    with configured(spark, {"spark.shelfmark.rowsPerTask": "1000"}):
        sharded = sharding.assign_shards(docs, 4, "doc_id", ["size"])
        totals = [total for _, total in sharded.groupBy("shard").sum("size").collect()]
    assert max(totals) < 1.002 * min(totals)
