"""Tests for reading CSV exports. The malformed files are synthetic test data."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from shelfmark.session import MAX_WHOLE_FILE_BYTES
from shelfmark.sources.csv_exports import (
    get_malformed_records,
    parse_files,
    read_exports,
)
from tests.helpers import configured, make_dataframe, collect_tuples

COLUMNS = ("uniq_id", "price")
CUT = "cut off inside quotes"
TOO_WIDE = "too many cells"

EXPECTED_RECORDS_BY_CONTENT = {
    "": [],
    "uniq_id,price": [],
    'uniq_id,"price': [],
    'uniq_id,price\n"a,""b""\r\nc",d\\\n': [('a,"b"\r\nc', "d\\")],
    'uniq_id,price\n5" tall,"x"\n a , "b"': [('5" tall', "x"), (" a ", ' "b"')],
    '\N{ZERO WIDTH NO-BREAK SPACE}"price",other,uniq_id\r\n1,2,3\r\n': [("3", "1")],
    "\n\r\nprice,price,Uniq_id\n\n1,2,3\r\n\r\n": [(None, "1")],
    'uniq_id,price\n"",N/A\n"null", NA\n""\n,': [
        (None, None),
        (None, " NA"),
        *[(None, None)] * 2,
    ],
    "uniq_id,price\na\na,b,\nc\rd,e": [("a", None), TOO_WIDE, ("c\rd", "e")],
    'uniq_id,price\na,b\nc,"d\ne,""': [("a", "b"), CUT],
    'uniq_id,price\n"a"b"c,d': [('ab"c', "d")],
}


def group_records_by_file(records, n_files):
    """Return each file's records in order, as field values if valid or the error if malformed."""
    records_by_file = [[] for _ in range(n_files)]
    for file_id, record_no, problem, *fields in sorted(
        collect_tuples(
            records.filter("piece = 0"), "file_id", "record_no", "problem", *COLUMNS
        )
    ):
        file_index = int(str(file_id).rpartition("/")[2].partition(".")[0])
        assert record_no == len(records_by_file[file_index])
        records_by_file[file_index].append(problem or tuple(fields))
    return records_by_file


@pytest.fixture(params=["table", "whole files", "blocks"])
def read(request, spark, tmp_path):
    """Return a function that parses file contents into records, parametrized by read mode."""

    def read_from_table(contents):
        files_df = make_dataframe(
            spark, "file_id bigint, content string", enumerate(contents)
        )
        return group_records_by_file(parse_files(files_df), len(contents))

    def read_from_folder(contents):
        for file_index, content in enumerate(contents):
            (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
        block_bytes = str(max(7, max(map(len, contents)) // 12))
        block_conf = {
            MAX_WHOLE_FILE_BYTES: "14",
            "spark.sql.files.maxPartitionBytes": block_bytes,
        }
        with configured(spark, block_conf if request.param == "blocks" else {}):
            return group_records_by_file(
                read_exports(spark, str(tmp_path)), len(contents)
            )

    return read_from_table if request.param == "table" else read_from_folder


def test_parses_headers_quotes_null_markers_and_malformed_records(read):
    assert (
        dict(
            zip(
                EXPECTED_RECORDS_BY_CONTENT,
                read(list(EXPECTED_RECORDS_BY_CONTENT)),
                strict=True,
            )
        )
        == EXPECTED_RECORDS_BY_CONTENT
    )


def test_matches_python_csv_module_on_random_input(read):
    def get_expected_records(content):
        *rows, last_row = filter(
            None, csv.reader(io.StringIO(content + "\nend", newline=""))
        )
        padded_rows = ([field or None for field in row] + [None] for row in rows[1:])
        records = [TOO_WIDE if len(row) > 3 else tuple(row[:2]) for row in padded_rows]
        return records + ([] if last_row == ["end"] else [CUT])

    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
        "\U0001f388",
    ]
    contents = [
        "uniq_id,price\n" + "".join(rng.choices(tokens, k=400)) for _ in range(25)
    ]
    assert read(contents) == [get_expected_records(content) for content in contents]


def test_long_field_is_not_truncated(read):
    field = 'say "yes",\nthen ' * 50_000
    assert read(['uniq_id,price\n"' + field.replace('"', '""') + '",1']) == [
        [(field, "1")]
    ]


def test_reads_compressed_exports(spark, tmp_path, at_any_scale):
    (tmp_path / "0.csv.gz").write_bytes(gzip.compress(b'uniq_id,price\n"a\nb",1\n'))
    assert group_records_by_file(read_exports(spark, str(tmp_path)), 1) == [
        [("a\nb", "1")]
    ]


def test_malformed_records_retain_file_id_and_raw_text(spark):
    files_df = make_dataframe(
        spark, "file_id bigint, content string", [(7, 'price\n1\n1,2\n"3\n4')]
    )
    malformed = sorted(collect_tuples(get_malformed_records(parse_files(files_df))))
    assert malformed == [(7, 1, TOO_WIDE, "1,2", 0), (7, 2, CUT, '"3\n4', 0)]


def test_large_file_does_not_cause_partition_skew(spark):
    contents = ["price\n" + "1.5\n" * 8_000, "price\n2.5\n"]
    with configured(spark, {MAX_WHOLE_FILE_BYTES: "1000"}):
        records_df = parse_files(
            make_dataframe(spark, "file_id bigint, content string", enumerate(contents))
        )
        partition_sizes = [
            size
            for _, size in records_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8_001 and max(partition_sizes) < 1_500


@pytest.mark.parametrize(
    ("suffix", "pack"), [("csv", bytes), ("csv.gz", gzip.compress)]
)
def test_record_with_unclosed_quote_is_split_into_chunks(spark, tmp_path, suffix, pack):
    unclosed_text = '"open' + "\nsome line" * 50_000
    (tmp_path / f"0.{suffix}").write_bytes(
        pack(f"price\n1\n{unclosed_text}\n".encode())
    )
    with configured(spark, {MAX_WHOLE_FILE_BYTES: "100000"}):
        chunks = (
            get_malformed_records(read_exports(spark, str(tmp_path)))
            .orderBy("piece")
            .collect()
        )
    assert [row[1:3] + row[4:] for row in chunks] == [
        (1, CUT, n) for n in range(len(chunks))
    ]
    assert "\n".join(row.text for row in chunks) == unclosed_text
    assert max(len(row.text) for row in chunks) < len(unclosed_text) / 10
