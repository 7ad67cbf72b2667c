"""Tests for editing products and replaying the edit log. The API calls are synthetic test data."""

import json

import pytest

from shelfmark.jobs import editing
from shelfmark.operators import maintenance
from shelfmark.sources.snapshots import read_snapshot
from shelfmark.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    at,
    make_dataframe,
    table,
    collect_tuples,
    write_tables,
)

STORED_PRODUCTS = [
    {"id_prod": 1, "uniq_id": "a1", "manufacturer": "Acme", "price": 10.25, "stock": 5},
    {"id_prod": 2, "uniq_id": "a2", "stock": 0},
]


def call(edit_id, minute, route, id_prod, **body):
    timestamps = {"sent_at": at(minute), "logged_at": at(999)}
    metadata = {"edit_id": edit_id, "route": route, "id_prod": id_prod}
    return {**metadata, **timestamps, "body": json.dumps(body)}


CALLS = [
    call(9, 1, "update", 1, price=12, stock=0, manufacturer=""),
    call(3, 2, "update", 1, price=12.0),
    call(4, 3, "update", 1, price=8),
    call(5, 3, "update", 1, price=9, stock=-1),
    call(5, 3, "update", 1, price=9, stock=-1),
    call(6, 4, "update", 1, price=1, stock="many"),
    call(7, 5, "delete", 2),
    call(8, 6, "update", 2, price=3, stock=0),
    call(1, 7, "add", 1, uniq_id="a1", stock=0),
    call(2, 8, "delete", 3),
    call(0, 9, "delete", None),
]


@pytest.fixture
def products(spark):
    return table(spark, "produits", STORED_PRODUCTS)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    lookups = [(1, 0), (1, 3), (2, 4), (2, 5), (3, 9), (None, 9)]
    read_requests = [
        {
            "route": "product",
            "id_prod": id_prod,
            "sent_at": at(minute),
            "logged_at": at(999),
        }
        for id_prod, minute in lookups
    ]
    data_dir = tmp_path_factory.mktemp("log")
    return write_tables(
        data_dir, produits=STORED_PRODUCTS, product_edits=CALLS, api_reads=read_requests
    )


def test_insert_never_overwrites_and_is_idempotent(spark, products):
    incoming_df = table(
        spark, "produits", [{"id_prod": 2, "price": 1.0}, {"id_prod": 5, "price": 2.0}]
    )
    merged_df = maintenance.insert_if_absent(products, incoming_df)
    assert sorted(collect_tuples(merged_df, "id_prod", "outcome", "price")) == [
        (1, "untouched", 10.25),
        (2, "conflict", None),
        (5, "created", 2.0),
    ]
    assert (
        maintenance.insert_if_absent(merged_df.drop("outcome"), incoming_df).count()
        == 3
    )


@pytest.mark.parametrize(
    ("skip_blank", "expected"), [(True, ("Acme", 2.0, 9)), (False, ("", 2.0, 0))]
)
def test_patches_are_merged_per_field(spark, products, skip_blank, expected):
    schema = "uniq_id string, seq int, manufacturer string, price double, stock bigint"
    patch_rows = [
        ("a1", 2, "", 2.0, 0),
        ("a1", 1, None, 1.0, 9),
        ("zz", 3, "x", 1.0, 1),
    ]
    patches_df = make_dataframe(spark, schema, patch_rows)
    patched_df = maintenance.patch_products(
        products, patches_df, "uniq_id", ["seq"], skip_blank
    )
    rows = collect_tuples(
        patched_df.orderBy("id_prod"), "manufacturer", "price", "stock"
    )
    assert rows == [expected, (None, None, 0)]


def test_lookup_and_delete_handle_unknown_null_and_duplicate_ids(spark, products):
    ids_df = make_dataframe(
        spark, "uniq_id string", [("a2",), ("a2",), ("zz",), (None,)]
    )
    assert collect_tuples(
        maintenance.lookup_products(products, ids_df, "uniq_id"), "id_prod"
    ) == [(2,)]
    assert collect_tuples(
        maintenance.delete_products(products, ids_df, "uniq_id"), "id_prod"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("stored", "fresh"),
    [
        ([], [0, 1]),
        ([-7, 2**40], [2**40 + 1, 2**40 + 2]),
        ([2**63 - 3], [2**63 - 2, 2**63 - 1]),
        ([1, 2**63 - 1], [0, 2]),
    ],
)
def test_appended_records_get_unused_ids(spark, products, stored, fresh):
    existing_df = table(spark, "produits", [{"id_prod": id_prod} for id_prod in stored])
    appended_df = maintenance.append_products(existing_df, products, source="id_prod")
    added_df = appended_df.filter("origin = 'added'")
    assert sorted(collect_tuples(added_df, "uniq_id", "id_prod")) == [
        ("a1", fresh[0]),
        ("a2", fresh[1]),
    ]


def test_edit_log_is_applied_exactly_once_in_sent_at_order(spark, log_dir, tmp_path):
    first_df = editing.apply_edit_log(spark, log_dir, out_dir=str(tmp_path))
    second_df = editing.apply_edit_log(spark, log_dir, out_dir=str(tmp_path))
    columns = ("origin", "source_id", "id_prod", "manufacturer", "price", "stock")
    expected = [("added", 1, 3, None, None, 0), ("stored", 1, 1, "Acme", 9.0, -1)]
    assert (
        sorted(collect_tuples(first_df, *columns))
        == sorted(collect_tuples(second_df, *columns))
        == expected
    )
    rejected_df = read_snapshot(spark, f"{tmp_path}/rejected_calls")
    assert dict(collect_tuples(rejected_df, "edit_id", "reason")) == {
        0: "no id_prod",
        6: "invalid stock",
    }


def test_downstream_job_can_read_new_snapshot(spark, log_dir, tmp_path):
    editing.delete_products(spark, log_dir, out_dir=str(tmp_path))
    assert collect_tuples(
        editing.lookup_products(spark, [str(tmp_path), log_dir]), "id_prod"
    ) == [(1,)]


def test_rejected_records_are_quarantined_with_request_body(spark, log_dir, tmp_path):
    editing.conform_products(spark, log_dir, out_dir=str(tmp_path))
    rejected_df = read_snapshot(spark, f"{tmp_path}/rejected_records")
    assert collect_tuples(rejected_df) == [
        (6, '{"price": 1, "stock": "many"}', "stock")
    ]
    assert read_snapshot(spark, f"{tmp_path}/accepted_records").count() == 6


def test_every_call_gets_an_outcome(spark, log_dir):
    outcomes = collect_tuples(
        editing.edit_outcomes(spark, log_dir), "edit_id", "outcome", "n_changed"
    )
    assert sorted(outcomes) == [
        (0, "rejected", 0),
        (1, "created", 0),
        (2, "not_found", 0),
        (3, "noop", 0),
        (4, "updated", 1),
        (5, "updated", 2),
        (6, "rejected", 0),
        (7, "deleted", 0),
        (8, "not_found", 0),
        (9, "updated", 1),
    ]


def test_blank_value_is_reported_as_dropped_only_if_latest_and_different(
    spark, log_dir
):
    assert collect_tuples(editing.dropped_patch_values(spark, log_dir)) == [
        (1, "manufacturer", 9, at(1))
    ]


def test_price_periods_are_contiguous_and_end_on_delete(spark, log_dir):
    assert sorted(collect_tuples(editing.product_price_history(spark, log_dir))) == [
        (1, 0, 10.25, None, at(1)),
        (1, 1, 12.0, at(1), at(3)),
        (1, 2, 8.0, at(3), at(3)),
        (1, 3, 9.0, at(3), None),
        (2, 0, None, None, at(5)),
    ]


def test_as_of_lookup_includes_edits_with_same_timestamp(spark, log_dir):
    result_df = editing.lookup_products_as_of(spark, log_dir).orderBy("request_id")
    expected_hits = [(True, 10.25, 5), (True, 9.0, -1), (True, None, 0)]
    assert (
        collect_tuples(result_df, "found", "price", "stock")
        == expected_hits + [(False, None, None)] * 3
    )


def edit_in_place(spark, job, out_dir, calls):
    """Run a job on its previous output and return sorted (id_prod, uniq_id, price) tuples."""
    data_dir = write_tables(
        out_dir / f"in {len(calls)}", produits=STORED_PRODUCTS, product_edits=calls
    )
    edited_df = job(spark, [str(out_dir), data_dir], out_dir=str(out_dir))
    return sorted(collect_tuples(edited_df, "id_prod", "uniq_id", "price"))


@pytest.mark.parametrize(
    "job", [editing.apply_edit_log, editing.append_products, editing.patch_products]
)
def test_rerun_on_own_output_is_idempotent(spark, tmp_path, job):
    assert edit_in_place(spark, job, tmp_path, CALLS) == edit_in_place(
        spark, job, tmp_path, CALLS
    )


def test_deleted_id_is_not_reused(spark, tmp_path):
    for job in (
        editing.delete_products,
        editing.append_products,
        editing.delete_products,
    ):
        rows = edit_in_place(spark, job, tmp_path, CALLS)
    assert rows == [(1, "a1", 10.25), (3, "a1", None)]


def test_late_arriving_update_does_not_overwrite_newer_values(spark, tmp_path):
    newer_call = call(1, 5, "update", 1, price=5)
    late_call = call(2, 0, "update", 1, price=1, uniq_id="b")
    edit_in_place(spark, editing.apply_edit_log, tmp_path, [newer_call])
    assert edit_in_place(
        spark, editing.apply_edit_log, tmp_path, [newer_call, late_call]
    )[0] == (1, "b", 5.0)


def test_id_overflow_is_logged(spark, products, caplog):
    near_max_id_df = table(spark, "produits", [{"id_prod": 2**63 - 2}])
    maintenance.append_products(near_max_id_df, products, source="id_prod")
    assert "no room above id_prod" in caplog.text


@pytest.mark.parametrize(
    "folder", ["log_dir", "awkward_dir", "sample_dir", "empty_dir"]
)
def test_replaying_exported_changes_reproduces_edited_products(
    spark, request, tmp_path, folder
):
    def collect_documents(df):
        rows = df.toArrow().to_pylist()
        sparse_rows = (
            {name: row[name] for name in row if row[name] is not None} for row in rows
        )
        return {fields.pop("id_prod"): fields for fields in sparse_rows}

    data_dir = request.getfixturevalue(folder)
    changes_df = editing.export_index_changes(spark, data_dir, out_dir=str(tmp_path))
    index = collect_documents(read_table(spark, data_dir, "produits"))
    applied_changes = []
    text = "".join(
        file.read_text("utf-8") for file in (tmp_path / "documents").rglob("part-*")
    )
    lines = map(json.loads, text.splitlines())
    for line in lines:
        [(action, metadata)] = line.items()
        doc_id, fields = int(metadata["_id"]), (
            None if action == "delete" else next(lines)
        )
        old_doc = index.pop(doc_id, None)
        assert (old_doc is None) == (action == "create")
        if action == "update":
            assert fields and all(
                old_doc.get(name) != value for name, value in fields.items()
            )
        if fields is not None:
            index[doc_id] = {**(old_doc or {}), **fields}
        applied_changes.append(
            (action, doc_id, None if fields is None else ",".join(sorted(fields)))
        )
    assert index == collect_documents(
        editing.apply_edit_log(spark, data_dir).drop("origin", "source_id")
    )
    assert_same_rows(
        collect_tuples(changes_df, "action", "doc_id", "field_names"), applied_changes
    )
