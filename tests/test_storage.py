"""Test snapshots, incremental tables and the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from shelfmark.plans.lineage import materialize
from shelfmark.session import BATCHES_PER_COMPACTION, SHARED_DIR_CONF, shared_dir
from shelfmark.sources import folders
from shelfmark.sources.increments import IncrementalTable, make_upsert_merge
from shelfmark.sources.snapshots import read_snapshot, write_snapshot
from shelfmark.sources.tables import read_table
from tests.helpers import configured, make_dataframe, collect_tuples


def test_previous_snapshot_remains_readable_after_write(spark, tmp_path):
    previous_df = write_snapshot(spark.range(2), str(tmp_path))
    write_snapshot(spark.range(3), str(tmp_path))
    assert (previous_df.count(), read_snapshot(spark, str(tmp_path)).count()) == (2, 3)


def test_incomplete_snapshot_is_skipped(spark, tmp_path):
    write_snapshot(spark.range(2), str(tmp_path))
    (tmp_path / "version=000002").mkdir()
    (tmp_path / "version=000002" / "part-0.parquet").write_text("half a file")
    assert read_snapshot(spark, str(tmp_path)).count() == 2
    write_snapshot(spark.range(3), str(tmp_path))
    assert read_snapshot(spark, str(tmp_path)).count() == 3


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="reviews"):
        read_table(spark, str(tmp_path), "reviews")


def test_incremental_table_handles_batch_replays_and_compaction(spark, tmp_path):
    schema = "key string, value int"
    upsert_table = IncrementalTable(
        spark, str(tmp_path), schema, make_upsert_merge("key")
    )
    assert collect_tuples(upsert_table.read()) == []
    with configured(spark, {BATCHES_PER_COMPACTION: "2"}):
        for batch_id in (0, 1, 1, 2, 2, 3):
            rows = [(None, batch_id), (f"only in {batch_id}", batch_id)]
            upsert_table.write(make_dataframe(spark, schema, rows), batch_id)
    assert dict(collect_tuples(upsert_table.read())) == {
        None: 3,
        **{f"only in {n}": n for n in range(4)},
    }
    assert dict(collect_tuples(upsert_table.read(before=2))) == {
        None: 1,
        "only in 0": 0,
        "only in 1": 1,
    }
    assert set(collect_tuples(upsert_table.read_unmerged(), "batch_id")) == {(2,), (3,)}


def test_batch_write_lists_only_active_parts(spark, tmp_path, monkeypatch):
    upsert_table = IncrementalTable(
        spark, str(tmp_path), "id bigint", make_upsert_merge("id")
    )
    with configured(spark, {BATCHES_PER_COMPACTION: "2"}):
        for batch_id in range(3):
            upsert_table.write(spark.range(1), batch_id)
        monkeypatch.setattr(folders, "find", find_spy := Mock(wraps=folders.find))
        upsert_table.write(spark.range(1), 3)
    listed_dirs = {
        Path(call.args[1]).name.lstrip("0") for call in find_spy.call_args_list
    }
    assert listed_dirs == {"3-whole", "4-whole", "4-changes"}


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_scope_removes_only_its_own_intermediate_results(spark):
    before_df = materialize(spark.range(3))
    with folders.temporary_scope():
        scoped_files = materialize(before_df).inputFiles()
    after_df = materialize(before_df)
    assert not any(folders.exists(spark, file) for file in scoped_files)
    assert before_df.count() == after_df.count() == 3


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_DIR_CONF):
        shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
