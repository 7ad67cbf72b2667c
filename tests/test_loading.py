"""Tests for the output and rerun behavior of loads and other jobs that write data."""

import json
from pathlib import Path

import pytest

from shelfmark.jobs import loading, loading_sql, quality, querying
from shelfmark.operators.summaries import compute_control_totals
from shelfmark.schemas import LIST_POSITIONS, TABLE_IDS
from shelfmark.sources import store
from shelfmark.sources.run_reports import read_run_reports
from shelfmark.sources.snapshots import get_latest_snapshot_path, read_snapshot
from shelfmark.sources.store import TABLE_BUILDERS, load_tables
from shelfmark.sources.tables import read_table
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    write_tables,
)


class SimulatedLoadFailure(Exception):
    """Raised to simulate a failure partway through a load."""


def get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@pytest.mark.parametrize("commits_before_stop", [1, 3, 6])
def test_resumed_load_matches_uninterrupted_load(
    spark, awkward_dir, tmp_path, commits_before_stop
):
    raw_df = read_table(spark, awkward_dir, "catalog_raw")
    committed_counts = []

    def fail_after_n_commits(table_name, n_written, n_skipped):
        committed_counts.append(n_written)
        if len(committed_counts) == commits_before_stop:
            raise SimulatedLoadFailure

    with pytest.raises(SimulatedLoadFailure):
        load_tables(raw_df, str(tmp_path), commits=2, on_commit=fail_after_n_commits)
    mtimes_before = get_data_file_mtimes(tmp_path)

    report = load_tables(raw_df, str(tmp_path), commits=3)
    assert sum(result.skipped for result in report.values()) == sum(committed_counts)
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    for name, build_table in TABLE_BUILDERS.items():
        expected = collect_tuples(build_table(raw_df))
        assert_same_rows(collect_tuples(report[name].table), expected)
        assert report[name].written + report[name].skipped == len(expected)
    reports_by_run = read_run_reports(spark, f"{tmp_path}/{store.REPORT}").groupBy(
        "run"
    )
    n_resumed = sum(result.written for result in report.values())
    assert sorted(collect_tuples(reports_by_run.sum("n_written", "n_skipped"))) == [
        (1, sum(committed_counts), 0),
        (2, n_resumed, sum(committed_counts)),
    ]


def test_uncommitted_files_from_killed_write_do_not_create_duplicates(
    spark, awkward_dir, tmp_path
):
    raw_df = read_table(spark, awkward_dir, "catalog_raw")
    reviews_df = TABLE_BUILDERS["reviews"](raw_df)
    task_output_dir = (
        tmp_path / "reviews" / "_temporary" / "0" / "task_20240301_0001_m_000000"
    )
    reviews_df.limit(5).write.parquet(str(task_output_dir))
    assert_same_rows(
        collect_tuples(load_tables(raw_df, str(tmp_path))["reviews"].table),
        collect_tuples(reviews_df),
    )


def test_reload_does_not_modify_data_files(spark, awkward_dir, tmp_path):
    loading.load_catalog(spark, awkward_dir, out_dir=str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    totals_df = loading.load_catalog(spark, awkward_dir, out_dir=str(tmp_path))
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(totals_df, awkward_dir, loading_sql.LOAD_TOTALS)


def test_incremental_folder_load_matches_load_from_table(
    spark, awkward, awkward_dir, tmp_path
):
    exports_dir = tmp_path / "exports"
    out_dir = str(tmp_path / "out")
    exports_dir.mkdir()
    reports = []
    for batch in (range(5), range(5, 10)):
        for file_index in batch:
            content = awkward["catalog_files"][file_index]["content"]
            (exports_dir / f"export {file_index}.csv").write_bytes(content.encode())
        reports.append(
            loading.load_csv_folder(spark, str(exports_dir), out_dir).collect()
        )

    assert [row.n_skipped for row in reports[1]] == [
        row.n_written for row in reports[0]
    ]
    tables = {name: spark.read.parquet(f"{out_dir}/{name}") for name in TABLE_IDS}
    assert_matches_sql(
        compute_control_totals(tables), awkward_dir, loading_sql.LOAD_TOTALS
    )


@pytest.mark.parametrize("n_files", [0, 1])
def test_loads_folder_with_fewer_files_than_commits(spark, tmp_path, n_files):
    (exports_dir := tmp_path / "exports").mkdir()
    for file_index in range(n_files):
        (exports_dir / f"100% [toys] {file_index}.csv").write_text("uniq_id\nx")
    report_df = loading.load_csv_folder(
        spark, str(exports_dir), str(tmp_path / "out"), commits=2
    )
    assert collect_tuples(report_df)[0] == ("produits", n_files, 0)


def test_only_files_from_failed_commit_are_reparsed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    exports = store.Exports.in_table(read_table(spark, awkward_dir, "catalog_files"))
    parsed_batches = []

    def parse_spy(file_ids_df):
        parsed_batches.append(sorted(file_id for (file_id,) in file_ids_df.collect()))
        return exports.parse(file_ids_df)

    def append_or_fail(df, path, original_append=store.append):
        if len(parsed_batches) == 2 and path.endswith("/questions"):
            raise SimulatedLoadFailure
        return original_append(df, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedLoadFailure):
        patch.setattr(store, "append", append_or_fail)
        store.load_exports(exports._replace(parse=parse_spy), str(tmp_path), commits=3)
    for _ in range(2):
        report = store.load_exports(exports._replace(parse=parse_spy), str(tmp_path))

    committed_ids, failed_ids, resumed_ids = parsed_batches
    assert committed_ids + resumed_ids == list(range(10)) and {*failed_ids} < {
        *resumed_ids
    }
    assert all(
        result.written == 0 and result.skipped == result.table.count()
        for result in report.values()
    )
    totals_df = compute_control_totals({name: report[name].table for name in TABLE_IDS})
    assert_matches_sql(totals_df, awkward_dir, loading_sql.LOAD_TOTALS)


def test_malformed_records_are_quarantined_with_file_id(spark, tmp_path):
    data_dir = write_tables(tmp_path, catalog_files=[{"content": "price\n1\n2,3\n"}])
    assert collect_tuples(
        loading.read_catalog(spark, data_dir, out_dir=data_dir), "price"
    ) == [("1",)]
    quarantine_path = (
        f"{get_latest_snapshot_path(spark, f'{data_dir}/raw_records')}/status=malformed"
    )
    quarantined_rows = collect_tuples(
        spark.read.parquet(quarantine_path), "file_id", "problem", "text"
    )
    assert quarantined_rows == [(0, "too many cells", "2,3")]


def test_invalid_read_requests_are_quarantined_with_parameters(spark, tmp_path):
    read_requests = [{"route": "manufacturers", "nb": limit} for limit in ("5", "five")]
    data_dir = write_tables(tmp_path, api_reads=read_requests)
    querying.validate_read_requests(spark, data_dir, out_dir=data_dir)
    invalid_df = read_snapshot(spark, f"{tmp_path}/invalid_requests")
    assert collect_tuples(invalid_df, "request_id", "nb", "invalid_params") == [
        (1, "five", "nb")
    ]


def test_insert_if_absent_is_idempotent(spark, awkward, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    first_df = loading.insert_if_absent(spark, awkward_dir, out_dir=out_dir)
    second_df = loading.insert_if_absent(spark, [out_dir, awkward_dir], out_dir=out_dir)
    assert_same_rows(
        collect_tuples(second_df.drop("outcome")),
        collect_tuples(first_df.drop("outcome")),
    )
    assert read_snapshot(spark, f"{out_dir}/conflicting_ids").count() == len(
        awkward["catalog_raw"]
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [(loading.upsert_products, "produits"), (loading.replace_offers, "vendeurs")],
)
def test_table_refresh_produces_unique_ids_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, name
):
    out_dir, versions = str(tmp_path), []
    for _ in range(2):
        job(spark, [out_dir, awkward_dir], out_dir=out_dir)
        rows = collect_tuples(read_table(spark, out_dir, name))
        assert len({row[0] for row in rows} - {None}) == len(rows)
        versions.append([row[1:] for row in rows])
    assert_same_rows(*versions)


def test_csv_folder_is_ingested_as_raw_table_for_downstream_jobs(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    out_dir = str(tmp_path / "out")
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text("uniq_id,price\nx,1.5\ntoo,many,cells\ny,2.5\n")
    (exports_dir / "b.csv").write_text("price,uniq_id\n3.5,z\n")
    loading.read_csv_folder(spark, str(exports_dir), out_dir, start=10)
    products = collect_tuples(
        loading.build_products(spark, out_dir), "record_no", "uniq_id", "price"
    )
    assert sorted(products) == [(10, "x", 1.5), (11, "y", 2.5), (12, "z", 3.5)]


def test_upsert_quarantines_rows_with_null_key(spark, awkward, awkward_dir, tmp_path):
    loading.upsert_products(spark, awkward_dir, out_dir=str(tmp_path))
    expected = [
        ("stored", row["id_prod"])
        for row in awkward["produits"]
        if row["uniq_id"] is None
    ]
    expected += [
        ("export", r["record_no"])
        for r in awkward["catalog_raw"]
        if r["uniq_id"] is None
    ]
    quarantined_df = read_snapshot(spark, f"{tmp_path}/products_without_id")
    assert_same_rows(collect_tuples(quarantined_df, "origin", "source_id"), expected)


def test_union_of_valid_and_orphan_rows_equals_input(spark, awkward_dir, tmp_path):
    quality.purge_orphans(spark, awkward_dir, out_dir=str(tmp_path))
    for name in LIST_POSITIONS:
        valid_df = read_table(spark, str(tmp_path), name)
        orphans_df = read_snapshot(spark, f"{tmp_path}/orphans/{name}").drop("reason")
        assert_same_rows(
            collect_tuples(valid_df.union(orphans_df)),
            collect_tuples(read_table(spark, awkward_dir, name)),
        )


def test_review_extract_is_partitioned_by_date(spark, awkward_dir, tmp_path):
    for _ in range(2):
        querying.extract_requested_review_days(
            spark, awkward_dir, out_dir=str(tmp_path)
        )
    snapshot_path = get_latest_snapshot_path(spark, f"{tmp_path}/requested_review_days")
    partition_df = spark.read.parquet(f"{snapshot_path}/date_clean=2022-12-28")
    assert (
        partition_df.count() == querying.reviews_on_date(spark, awkward_dir).count() > 0
    )


def test_exported_documents_round_trip_to_source_rows(spark, awkward, tmp_path):
    special_text = "a\N{LINE SEPARATOR}b\x85\\\x00"
    edge_case_product = {"id_prod": -1, "description": special_text, "price": 0.1 + 0.2}
    tables = {
        **awkward,
        "produits": [*awkward["produits"], edge_case_product, {"id_prod": 2**60}],
    }
    exported_rows = loading.export_documents(
        spark, write_tables(tmp_path / "in", **tables), out_dir=str(tmp_path)
    ).collect()

    for name, id_column in TABLE_IDS.items():
        expected = {}
        for row in json.loads(
            json.dumps(make_arrow_table(name, tables[name]).to_pylist(), default=str)
        ):
            doc_id = row.pop(id_column)
            expected[doc_id] = {
                field: value for field, value in row.items() if value is not None
            }
        index_rows = [row for row in exported_rows if row.index_name == name]
        assert {row.doc_id: json.loads(row.document) for row in index_rows} == expected
        assert all(
            row.field_names == ",".join(sorted(expected[row.doc_id]))
            for row in index_rows
        )

        files = (tmp_path / "documents" / name).rglob("part-*")
        text = "".join(file.read_text("utf-8") for file in files)
        lines = [json.loads(line) for line in text.splitlines()]
        assert {line["create"]["_index"] for line in lines[::2]} == {name}
        doc_ids = [int(line["create"]["_id"]) for line in lines[::2]]
        assert dict(zip(doc_ids, lines[1::2], strict=True)) == expected
