"""Tests for store-wide jobs: their output and the state left after a failure or rerun."""

import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from shelfmark.jobs import editing, loading
from shelfmark.operators import auditing
from shelfmark.sources import publishing
from shelfmark.sources.run_reports import read_run_reports
from shelfmark.sources.tables import read_store, read_table
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    at,
    configured,
    count_shuffled_rows,
    collect_tuples,
    write_tables,
)


def collect_store_rows(spark, *data_dirs):
    return {
        name: sorted(collect_tuples(df))
        for name, df in read_store(spark, data_dirs).items()
    }


def test_audit_shuffles_at_most_each_row_once_plus_product_ids(spark, sample_dir):
    store = read_store(spark, sample_dir)
    with configured(spark, NO_BROADCAST_CONF):
        failures_df = auditing.find_failures(store)
        assert failures_df.collect()
    row_counts = {name: df.count() for name, df in store.items()}
    assert (
        count_shuffled_rows(failures_df)
        <= sum(row_counts.values()) + row_counts["produits"]
    )


def test_audit_never_matches_null_keys_and_flags_all_duplicates(
    spark, tmp_path, at_any_scale
):
    products = [{"uniq_id": uniq_id} for uniq_id in ("a", "a", "hit", None, None, "")]
    offer_keys = [
        ("a", 0),
        ("a", 0),
        ("hit", 1),
        ("hit", 1),
        ("hit", None),
        ("hit", None),
        ("hit", 2),
    ]
    offer_keys += [("", None)] * 2 + [(None, 0)] * 4 + [("gone", 0)] * 4
    offers = [
        {"uniq_id": uniq_id, "num_offre": position} for uniq_id, position in offer_keys
    ]
    offers += [{"offer_id": 99, "uniq_id": "hit", "num_offre": 3, "prix": 0.0}] * 2
    store = read_store(
        spark, write_tables(tmp_path, produits=products, vendeurs=offers)
    )
    failing_ids_by_rule = {
        ("produits", "missing_id"): [3, 4, 5],
        ("produits", "repeated_id"): [0, 1],
        ("vendeurs", "orphan"): range(9, 17),
        ("vendeurs", "repeated_position"): [0, 1, 2, 3, 13, 14, 15, 16, 99, 99],
        ("vendeurs", "bad_price"): [99, 99],
    }
    expected = [
        (*rule, row_id) for rule, ids in failing_ids_by_rule.items() for row_id in ids
    ]
    assert_same_rows(collect_tuples(auditing.find_failures(store)), expected)


def test_incremental_publish_preserves_ids_and_does_not_restore_deleted_products(
    spark, tmp_path
):
    exports_dir = tmp_path / "exports"
    store_dir = str(tmp_path / "store")
    exports_dir.mkdir()

    def publish(filename, *uniq_ids):
        (exports_dir / filename).write_text("\n".join(["uniq_id", *uniq_ids]))
        loading.publish_csv_folder(spark, str(exports_dir), store_dir)
        return sorted(
            collect_tuples(
                read_table(spark, store_dir, "produits"), "id_prod", "uniq_id"
            )
        )

    assert publish("m.csv", "x", "y") == [(0, "x"), (1, "y")]
    delete_edit = {"route": "delete", "id_prod": 1, "sent_at": at(0)}
    edits_dir = write_tables(tmp_path / "calls", product_edits=[delete_edit])
    editing.delete_products(spark, [store_dir, edits_dir], out_dir=store_dir)
    assert publish("a.csv", "z") == publish("a.csv", "z") == [(0, "x"), (2, "z")]
    report_df = read_run_reports(spark, f"{store_dir}/{publishing.REPORT}")
    report_df = report_df.filter("table_name = 'produits'")
    assert sorted(collect_tuples(report_df.drop("table_name"))) == [
        (1, 2, 0),
        (2, 1, 2),
        (3, 0, 3),
    ]
