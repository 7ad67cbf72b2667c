"""Tests that dashboard panels reconcile with their source tables."""

import re

import pytest

from shelfmark.jobs import querying, reports
from shelfmark.operators.dashboard import dashboard_panels
from shelfmark.plans import lineage
from shelfmark.sources.snapshots import get_latest_snapshot_path
from shelfmark.sources.tables import read_store
from tests.helpers import collect_tuples


def test_panel_totals_match_source_tables(spark, awkward, awkward_dir, tmp_path):
    rows = collect_tuples(
        reports.catalog_dashboard(spark, awkward_dir, out_dir=str(tmp_path))
    )
    metric_values = {row[:3]: row[3] for row in rows}
    assert len(metric_values) == len(rows)

    def sum_metric(panel, metric):
        return sum(row[3] for row in rows if (row[0], row[2]) == (panel, metric))

    for panel in ("totals", "categories", "conditions", "price_bands"):
        assert sum_metric(panel, "n_products") == len(awkward["produits"])
    for panel in ("totals", "reviews_by_month", "reviews_by_score"):
        assert sum_metric(panel, "n_reviews") == len(awkward["reviews"])
    ratings = [review["note"] for review in awkward["reviews"] if review["note"]]
    assert metric_values["totals", "reviews", "mean_note"] == pytest.approx(
        sum(ratings) / len(ratings)
    )
    alpha_offers = [
        offer for offer in awkward["vendeurs"] if offer["revendeur"] == "Alpha"
    ]
    assert metric_values["top_sellers", "Alpha", "n_offers"] == len(alpha_offers)
    assert sum_metric("top_manufacturers", "n_products") == len(awkward["produits"])

    snapshot_path = get_latest_snapshot_path(spark, f"{tmp_path}/dashboard")
    assert not spark.read.parquet(f"{snapshot_path}/panel=top_manufacturers").isEmpty()


def test_leaderboards_are_complete_and_ranked(spark, sample_dir):
    ranks_df = reports.catalog_dashboard(spark, sample_dir).filter("metric = 'rank'")
    expected_df = querying.top_manufacturers(spark, sample_dir, limit=None)
    actual_ranks = dict(
        collect_tuples(ranks_df.filter("panel = 'top_manufacturers'"), "label", "value")
    )
    assert actual_ranks == dict(collect_tuples(expected_df, "manufacturer", "position"))
    assert ranks_df.filter("panel = 'top_sellers'").count() > 10


def test_each_table_is_scanned_once(spark, sample_dir, monkeypatch, capsys):
    original_store = lineage._store

    def explain_and_store(df, folder):
        df.explain("formatted")
        return original_store(df, folder)

    monkeypatch.setattr(lineage, "_store", explain_and_store)
    tables = read_store(spark, sample_dir)
    dashboard_panels(tables).explain("formatted")
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet]", capsys.readouterr().out
    )
    assert sorted(scanned_tables) == sorted(tables)


def test_empty_store_produces_empty_dashboard(spark, empty_dir):
    assert reports.catalog_dashboard(spark, empty_dir).isEmpty()
