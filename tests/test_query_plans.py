"""Test the physical plan properties that the library's performance depends on."""

import re

import pytest

from shelfmark.jobs import editing, querying, reports
from shelfmark.operators import quality, records
from shelfmark.session import BROADCAST_BYTES_CONF
from shelfmark.sources.store import TABLE_BUILDERS
from shelfmark.sources.tables import read_table
from tests.helpers import NO_BROADCAST_CONF, configured


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", TABLE_BUILDERS)
def test_table_builders_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(TABLE_BUILDERS[name](read_table(spark, sample_dir, "catalog_raw")))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (querying.products_in_price_range, "LessThanOrEqual(price,19.25)"),
        (querying.search_conversations, "StringContains(conversation,battery)"),
        (querying.reviews_on_date, "EqualTo(date_clean,2022-12-28)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, job, pushed):
    assert pushed in re.search("PushedFilters: .*", plan_of(job(spark, sample_dir)))[0]


def test_price_spread_from_export_prunes_columns_and_shuffles_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(querying.price_spread_from_export(spark, sample_dir))
    assert "ReadSchema: struct<uniq_id:string,sellers:string>" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_min" in plan


def test_top_n_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(querying.top_manufacturers(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        reports.latest_reviews(spark, sample_dir)
    )


def test_product_lookup_shuffles_only_above_broadcast_threshold(
    spark, sample_dir, plan_of
):
    for threshold, expect_shuffle in (("1000000", False), ("1000", True)):
        options = {
            BROADCAST_BYTES_CONF: threshold,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with configured(spark, options):
            plan = plan_of(editing.lookup_products(spark, sample_dir))
        assert ("hashpartitioning" in plan) == expect_shuffle


def test_filtering_validated_calls_does_not_reparse_json(spark, sample_dir, plan_of):
    calls_df = records.check_calls(read_table(spark, sample_dir, "product_edits"))
    assert (
        plan_of(records.accepted_calls(calls_df, records.UPDATE)).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    ("operator", "names"),
    [
        (quality.deduplicate_products, ["produits"]),
        (quality.copied_reviews, ["reviews"]),
    ],
)
def test_duplicate_detection_does_not_shuffle_wide_rows(
    spark, sample_dir, plan_of, operator, names
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            operator(*(read_table(spark, sample_dir, name) for name in names))
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert not re.search("description|commentaire|body", "".join(shuffle_inputs))


def test_seller_self_join_reuses_exchange(spark, sample_dir, plan_of):
    with configured(spark, NO_BROADCAST_CONF):
        rivals_df = reports.seller_rivals(spark, sample_dir)
        assert rivals_df.collect()
    assert re.search(r"ReusedExchange .*\nOutput .*is_narrow", plan_of(rivals_df))


def test_seller_self_join_shuffles_on_bigint_keys(spark, sample_dir, plan_of):
    with configured(spark, NO_BROADCAST_CONF):
        plan = plan_of(reports.seller_rivals(spark, sample_dir))
    shuffle_keys = "".join(re.findall(r"hashpartitioning\(.*", plan))
    # Spark plans mark bigint columns with an L suffix.
    assert set(
        re.findall(r"\b(?:product|seller_a|seller_b)#\d+(L?)", shuffle_keys)
    ) == {"L"}


@pytest.mark.parametrize(
    "job",
    [
        querying.products_per_category,
        querying.offers_for_product,
        editing.lookup_products,
    ],
)
def test_read_only_jobs_write_no_intermediate_files(
    spark, sample_dir, own_shared_dir, job
):
    assert job(spark, sample_dir).collect() and not any(own_shared_dir.iterdir())
