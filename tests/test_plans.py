"""Test that skew-handling helpers match native Spark results and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.plans import ordered, ranking, skew
from shelfmark.session import ROWS_PER_TASK_CONF
from tests.helpers import assert_same_rows, configured, make_dataframe, collect_tuples


@pytest.fixture
def rows(spark, as_if_huge):
    """Yield 3,000 skewed rows: 1/3 with key 0, 1/6 with a null key, and about 10 per other key."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, 1 + id_col % 149)
    value = F.when((id_col % 7 == 0) & ~id_col.between(500, 2500), id_col)
    with configured(spark, {ROWS_PER_TASK_CONF: "50"}):
        yield spark.range(3000).select("id", key.alias("key"), value.alias("value"))


def get_max_partition_fraction(df):
    hot_key_df = df.select("key", F.spark_partition_id().alias("task")).filter(
        "key = 0"
    )
    partition_sizes = [size for _, size in hot_key_df.groupBy("task").count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_hot_keys_from_sample(spark):
    id_col = F.col("id")
    skewed_df = spark.range(1_500_000).select(
        F.when(id_col % 3 == 0, 0).otherwise(id_col).alias("key")
    )
    assert list(skew.find_hot_keys(skewed_df, ["key"]).parts.values()) in ([5], [6])
    assert not skew.find_hot_keys(skewed_df.filter("key > 0"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, rows, how):
    lookup_df = spark.range(0, 200, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = skew.lookup_join(rows, lookup_df, ["key"], how, row_id="id")
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(rows.join(lookup_df, "key", how))
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, rows):
    joined_df = skew.lookup_join(
        rows, spark.range(150).toDF("key"), ["key"], row_id="id"
    )
    assert get_max_partition_fraction(joined_df) < 0.35


def test_salt_is_deterministic_after_repartitioning(rows):
    hot_keys = skew.find_hot_keys(rows, ["key"])
    salted_df, repartitioned_df = (
        hot_keys.scatter(df, "id", "salt") for df in (rows, rows.repartition(5))
    )
    assert_same_rows(collect_tuples(salted_df), collect_tuples(repartitioned_df))


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(rows):
    left_df = rows.select("key", "id")
    right_df = rows.select("key", F.col("id").alias("other"))
    joined_df = skew.tiled_join(
        left_df, right_df, ["key"], left_id="id", right_id="other"
    )
    fingerprint = F.count("*"), F.bit_xor(F.xxhash64("key", "id", "other"))
    assert collect_tuples(joined_df.agg(*fingerprint)) == collect_tuples(
        left_df.join(right_df, "key").agg(*fingerprint)
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_hot_key_limit_prioritizes_keys_with_most_matches(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    unmatched_df = spark.range(3000, 5000).select(
        F.lit(-1).cast("bigint").alias("key"), "id"
    )
    left_df = rows.select("key", "id").union(unmatched_df)
    right_df = left_df.replace(-1, -2, "key").toDF("key", "other")
    joined_df = skew.tiled_join(
        left_df, right_df, ["key"], left_id="id", right_id="other"
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_repeated_lookups_shuffle_only_lookup_side(spark, rows):
    lookup_df = spark.range(150).select((F.col("id") + 0).alias("key"))
    with skew.repeated_lookups(rows, ["key"], row_id="id") as join:
        joined_df = join(lookup_df)
        assert_same_rows(
            collect_tuples(joined_df), collect_tuples(rows.join(lookup_df, "key"))
        )
        plan = joined_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert "Exchange" not in plan.partition("InMemoryTableScan")[0]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_matches_window_row_number(rows, keys):
    order = [F.desc_nulls_first("value"), "id"]
    window = Window.partitionBy(keys).orderBy(order)
    expected_df = rows.withColumn("position", F.row_number().over(window))
    assert_same_rows(
        collect_tuples(ordered.number_rows(rows, keys, order)),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_propagate_across_all_null_slices(rows, keys):
    window = (
        Window.partitionBy(keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = F.col("value")
    expected_df = rows.select(
        "*",
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.last(value, True).over(window),
    )
    actual_df = ordered.with_preceding_aggregates(
        rows, keys, ["id"], sums={"total": value}, latest={"last": value}
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))
    assert get_max_partition_fraction(actual_df.filter("total >= 0")) < 0.7


def test_join_top_n_respects_each_request_limit(spark, at_any_scale):
    limits = [0, 1, 9, 10, 11, 100, 999_999_999]
    requests_df = make_dataframe(
        spark, "key string, limit int", [("a", limit) for limit in limits]
    )
    ranked_df = make_dataframe(
        spark, "key string, position int", [(k, n) for k in "ab" for n in range(1, 121)]
    )
    top_n_df = ranking.join_top_n(requests_df, ranked_df, ["key"], row_id="limit")
    expected = [(limit, n) for limit in limits for n in range(1, min(limit, 120) + 1)]
    assert_same_rows(collect_tuples(top_n_df, "limit", "position"), expected)


def test_join_rank_ranges_handles_multi_page_and_empty_ranges(spark, at_any_scale):
    ranges = [(0, 0), (30, 33), (31, 200), (64, 63), (90, 5)]
    requests_df = make_dataframe(spark, "first bigint, last bigint", ranges)
    joined_df = ranking.join_rank_ranges(
        requests_df, spark.range(150).toDF("rank"), row_id="first"
    )
    expected = [
        (first, n) for first, last in ranges for n in range(first, min(last + 1, 150))
    ]
    assert_same_rows(collect_tuples(joined_df, "first", "rank"), expected)
