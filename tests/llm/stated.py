"""Compare a corpus job's output with a reference SQL query."""

import zlib

import duckdb
import pyarrow as pa

from tests.helpers import arrow_to_tuples, assert_same_rows


def assert_matches_corpus_sql(df, data_dir, sql):
    """Assert that columns and rows match a DuckDB query over the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda data: zlib.crc32(data), ["BLOB"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    assert df.columns == expected.column_names
    assert_same_rows(arrow_to_tuples(df.toArrow()), arrow_to_tuples(expected))
