"""Helpers for building small test tables and comparing results."""

import datetime
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark import session
from shelfmark.schemas import TABLE_COLUMNS

LARGE_SCALE_CONF = {
    session.ROWS_PER_TASK_CONF: "3",
    session.BROADCAST_BYTES_CONF: "0",
    session.MAX_WHOLE_FILE_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
}

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def configured(spark, options):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(minutes):
    """Return the timestamp ``minutes`` minutes after the start of the test logs."""
    return datetime.datetime(2024, 3, 1) + datetime.timedelta(minutes=minutes)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. The ID defaults to the row index, other columns to null."""
    columns = TABLE_COLUMNS[table_name]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    records = [{schema.names[0]: index, **row} for index, row in enumerate(rows)]
    assert all(row.keys() <= columns.keys() for row in records)
    return pa.Table.from_pylist(records, schema)


def table(spark, table_name, rows):
    """Build a catalog table with ``make_arrow_table`` and return it as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_dataframe(spark, schema, rows):
    """Build a DataFrame from tuples and a DDL schema string of primitive types."""
    columns = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(data_dir, **rows_by_table):
    """Write all catalog tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def collect_tuples(df, *columns):
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def count_plan_output_rows(df, node_name, metric="numOutputRows"):
    """Sum a row metric over plan nodes whose name contains ``node_name``. Collect ``df`` first."""

    def sum_metric(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        if name == "ReusedExchange":
            return 0
        row_count = node.metrics().apply(metric).value() if node_name in name else 0
        return row_count + sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )

    return sum_metric(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df):
    """Count the shuffle records written. Collect ``df`` first, with broadcast joins disabled."""
    return count_plan_output_rows(df, "Exchange", "shuffleRecordsWritten")


def run_duckdb(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def arrow_to_tuples(arrow_table):
    """Convert an Arrow table to a list of row tuples."""
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that lists of tuples match, ignoring row order and floating-point summation error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that columns, types and rows match the DuckDB result, and return the row count."""
    expected = run_duckdb(data_dir, sql)
    assert df.columns == expected.column_names
    assert [_ARROW_TYPES[dtype] for _, dtype in df.dtypes] == expected.schema.types
    assert_same_rows(arrow_to_tuples(df.toArrow()), arrow_to_tuples(expected))
    return expected.num_rows


def _row_sort_key(row):
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [value for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
