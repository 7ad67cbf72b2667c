"""Streams reach the same tables however their input is batched, and wherever they are stopped."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.jobs import editing, editing_sql, streams, streams_sql
from shelfmark.session import (
    BATCHES_PER_COMPACTION,
    BYTES_PER_BATCH,
    ROWS_PER_TASK_CONF,
)
from shelfmark.sources import appends, increments
from shelfmark.sources.snapshots import read_snapshot
from shelfmark.sources.tables import stream_table
from shelfmark.streaming import offers, products
from shelfmark.streaming.reviews import track_low_scores
from tests.helpers import (
    make_arrow_table,
    arrow_to_tuples,
    assert_matches_sql,
    assert_same_rows,
    at,
    configured,
    run_duckdb,
    table,
    collect_tuples,
    write_tables,
)
from tests.stated_results import REFERENCE_SQL_BY_JOB

STREAMED_TABLES = {
    streams.stream_catalog_files: ["catalog_files"],
    streams.stream_price_spread: ["vendeurs"],
    streams.stream_daily_review_scores: ["reviews"],
    streams.stream_low_score_alerts: ["reviews"],
    streams.stream_request_traffic: ["api_reads"],
    streams.stream_edit_sessions: ["product_edits"],
    streams.stream_reads_after_delete: ["api_reads", "product_edits"],
}
N_INPUT_BATCHES = 4


@pytest.fixture(autouse=True)
def small_batches_in_another_time_zone(spark):
    options = {
        BYTES_PER_BATCH: "1",
        BATCHES_PER_COMPACTION: "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with configured(spark, options):
        yield


def write_input_file(inbox, name, rows):
    folder = Path(inbox, f"{name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")


def write_input_batch(inbox, source_dir, name, delivery):
    rows = pq.read_table(f"{source_dir}/{name}.parquet")
    write_input_file(
        inbox, name, rows.take(list(range(delivery, rows.num_rows, N_INPUT_BATCHES)))
    )


def fail_after_write(monkeypatch, run, n_writes):
    """Run a stream that fails after some writes, before it has recorded their batch as done."""
    done = []

    def failing(write):
        def write_then_fail(*args):
            done.append(write(*args))
            if len(done) == n_writes:
                raise OSError("stopped by the test")
            return done[-1]

        return write_then_fail

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(increments, "write_snapshot", failing(increments.write_snapshot))
        patch.setattr(appends, "append", failing(appends.append))
        run()


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_restarts_and_batches_do_not_change_the_result(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    inbox = str(tmp_path / "inbox")

    def run():
        return job(spark, [inbox, awkward_dir], out_dir=str(tmp_path / "out"))

    for delivery in range(N_INPUT_BATCHES):
        for name in STREAMED_TABLES[job]:
            write_input_batch(inbox, awkward_dir, name, delivery)
        if delivery == 0:
            run()
    fail_after_write(monkeypatch, run, n_writes=2)
    assert_matches_sql(run(), awkward_dir, REFERENCE_SQL_BY_JOB[job])


def test_streamed_edits_give_the_table_of_the_whole_log(
    spark, awkward, awkward_dir, tmp_path, monkeypatch
):
    inbox = str(tmp_path / "inbox")
    out_dir = str(tmp_path / "out")

    def run():
        return streams.stream_product_edits(
            spark, [inbox, awkward_dir], out_dir=out_dir
        )

    given_ids = {}
    for delivery in range(N_INPUT_BATCHES):
        write_input_batch(inbox, awkward_dir, "product_edits", delivery)
        if delivery in (1, 2):
            fail_after_write(monkeypatch, run, n_writes=1 + delivery)
        live = run()
        added = dict(
            collect_tuples(live.filter("origin = 'added'"), "source_id", "id_prod")
        )
        assert given_ids.items() <= added.items()
        given_ids = added

    sql = f"SELECT * EXCLUDE (id_prod) FROM ({editing_sql.PRODUCTS_AFTER_EDITS})"
    assert_matches_sql(live.drop("id_prod"), awkward_dir, sql)
    stored_ids = {row["id_prod"] for row in awkward["produits"]}
    assert len(set(given_ids.values()) - stored_ids) == len(given_ids)
    editing.apply_edit_log(spark, awkward_dir, out_dir=out_dir)
    rejected = read_snapshot(spark, f"{out_dir}/rejected_calls")
    assert_same_rows(
        collect_tuples(products.read_rejected_calls(spark, out_dir)),
        collect_tuples(rejected),
    )


def test_a_small_batch_of_edits_reads_only_the_part_that_it_touches(spark, tmp_path):
    def edit(edit_id, route):
        call = {
            "edit_id": edit_id,
            "sent_at": at(edit_id),
            "route": route,
            "id_prod": 7,
        }
        body = f'{{"stock": {edit_id}}}'
        write_input_file(
            tmp_path,
            "product_edits",
            make_arrow_table("product_edits", [{**call, "body": body}]),
        )
        edits = stream_table(spark, str(tmp_path), "product_edits")
        products.track_products(edits, stored, str(tmp_path)).awaitTermination()

    stored = table(spark, "produits", [{}] * 100)
    with configured(spark, {ROWS_PER_TASK_CONF: "10"}):
        edit(1, "update")
    files = (tmp_path / "first_products").rglob("part-*.parquet")
    others = {
        f: f.read_bytes()
        for f in files
        if 7 not in pq.read_table(f)["id_prod"].to_pylist()
    }
    for file in others:
        file.write_text("made unreadable by the test")
    edit(2, "update")
    edit(3, "add")
    for file, content in others.items():
        file.write_bytes(content)
    edited = products.read_products(spark, str(tmp_path)).dropna(subset="stock")
    assert len(others) == 10 and sorted(collect_tuples(edited, "id_prod", "stock")) == [
        (7, 2),
        (100, 3),
    ]


def test_streamed_edits_in_one_batch(spark, sample_dir, empty_dir):
    for data_dir in (sample_dir, empty_dir):
        live = streams.stream_product_edits(spark, data_dir)
        assert_matches_sql(live, data_dir, editing_sql.PRODUCTS_AFTER_EDITS)


def test_a_late_update_joins_two_sessions(spark, tmp_path):
    def after_updates_at(*minutes):
        calls = [
            {"edit_id": m, "sent_at": at(m), "route": "update", "id_prod": 1}
            for m in minutes
        ]
        write_input_file(
            tmp_path, "product_edits", make_arrow_table("product_edits", calls)
        )
        sessions = streams.stream_edit_sessions(
            spark, str(tmp_path), out_dir=str(tmp_path)
        )
        return sorted(collect_tuples(sessions))

    assert after_updates_at(0, 60) == [(1, at(0), at(0), 1), (1, at(60), at(60), 1)]
    assert after_updates_at(30, 60, 91) == [
        (1, at(0), at(60), 3),
        (1, at(91), at(91), 1),
    ]


def test_later_reviews_undo_an_alert(spark, tmp_path):
    def alerts_after(*notes):
        reviews = [
            {"uniq_id": "a", "note": note, "date_clean": at(0).date()} for note in notes
        ]
        write_input_file(tmp_path, "reviews", make_arrow_table("reviews", reviews))
        return streams.stream_low_score_alerts(
            spark, str(tmp_path), out_dir=str(tmp_path)
        ).count()

    assert [alerts_after(1.0, 2.0, 5.0, 5.0), alerts_after(3.0)] == [4, 0]


def test_a_review_is_shuffled_to_at_most_two_rows_of_state(spark, tmp_path):
    days = [at(0).date() + datetime.timedelta(days=n) for n in range(120)]
    reviews = [{"uniq_id": str(day), "note": 1.0, "date_clean": day} for day in days]
    write_input_file(tmp_path, "reviews", make_arrow_table("reviews", reviews))
    query = track_low_scores(
        stream_table(spark, str(tmp_path), "reviews"), str(tmp_path)
    )
    query.awaitTermination()
    assert (
        len(days) <= query.lastProgress.stateOperators[0].numRowsTotal <= 2 * len(days)
    )


def test_alerts_count_copies_and_null_ids_on_any_day(spark, tmp_path):
    days = [
        datetime.date(1970, 1, 1) + datetime.timedelta(days=n) for n in range(-120, 120)
    ]
    reviews = [
        {"review_id": 1, "uniq_id": name, "note": note, "date_clean": day}
        for day in [*days, None]
        for name in (str(day), "", None)
        for note in (2.0, 2.0, 4.0, None)
    ]
    data_dir = write_tables(tmp_path, reviews=reviews)
    alerts = streams.stream_low_score_alerts(spark, data_dir)
    assert assert_matches_sql(alerts, data_dir, streams_sql.LOW_SCORE_ALERTS) > 4 * len(
        days
    )


def test_a_watched_folder_loads_each_file_once(spark, awkward, awkward_dir, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    for arrivals in (range(4), range(4, 10), []):
        for number in arrivals:
            content = awkward["catalog_files"][number]["content"]
            (exports / f"100% [toys] {number}.csv").write_bytes(content.encode())
        counts = streams.watch_csv_folder(spark, str(exports), str(tmp_path / "out"))
    numbered = [
        (int(path.removesuffix(".csv")[-1]), *rest)
        for path, *rest in collect_tuples(counts)
    ]
    assert_same_rows(
        numbered, arrow_to_tuples(run_duckdb(awkward_dir, streams_sql.ROWS_PER_FILE))
    )


def test_a_stream_with_an_interval_keeps_running(spark, tmp_path):
    def offer(price):
        write_input_file(
            tmp_path / "staging",
            "vendeurs",
            make_arrow_table("vendeurs", [{"prix": price}]),
        )
        staged = tmp_path / "staging" / "vendeurs.parquet" / "0.parquet"
        staged.rename(tmp_path / "vendeurs.parquet" / f"{price}.parquet")

    (tmp_path / "vendeurs.parquet").mkdir()
    arriving = stream_table(spark, str(tmp_path), "vendeurs")
    query = offers.track_price_spreads(
        arriving, str(tmp_path), every="100 milliseconds"
    )
    try:
        for price in (1.0, 3.0):
            offer(price)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(offers.read_price_spreads(spark, str(tmp_path))) == [
        (None, 2, 1.0, 3.0, 2.0)
    ]
