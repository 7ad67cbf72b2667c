"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from shelfmark.plans import lineage
from shelfmark.session import SHARED_DIR_CONF, build_session
from shelfmark.sources import folders
from tests.awkward_catalog import generate_edge_case_tables
from tests.helpers import LARGE_SCALE_CONF, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    if not session.conf.get(SHARED_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def own_shared_dir(tmp_path, monkeypatch):
    """Provide an isolated directory for this test's intermediate results."""
    monkeypatch.setattr(folders, "shared_dir", lambda spark: str(tmp_path))
    return tmp_path


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of every intermediate result materialized during a test."""
    row_counts, original_store = [], lineage._store

    def store_and_count(df, directory):
        stored_df = original_store(df, directory)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(lineage, "_store", store_and_count)
    return row_counts


@pytest.fixture
def as_if_huge(spark):
    """Force small inputs through the code paths for very large, skewed tables."""
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_scale(request):
    """Run a test with both the small-table and large-table query plans."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
