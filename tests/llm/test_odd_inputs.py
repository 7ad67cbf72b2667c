"""Test every operator on nulls, duplicates, long texts, column name conflicts and empty tables."""

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    pseudonyms,
    secret_scan,
    sharding,
    token_files,
)
from shelfmark.sources.folders import new_temporary_folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_benchmark_table,
    make_documents_df,
    generate_text,
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = """row id group leaks more prediction values redacted signed row_key digest vertex total
piece bucket rank part order example notices tokens count _salt _slice""".split()


def _assign_shards(docs):
    return sharding.assign_shards(docs, 3, "text", ["n_chars"])


def _make_benchmark_df(docs):
    return docs.sparkSession.createDataFrame(
        make_benchmark_table([generate_text(20, "no id"), None, ""])
    )


def _round_trip_token_files(docs):
    folder = new_temporary_folder(docs.sparkSession)
    token_files.write_token_files(docs, folder)
    return token_files.read_token_files(docs.sparkSession, folder)


# Name -> (operator, expected row count for EDGE_CASE_ROWS, whether input columns are preserved).
OPERATORS = {
    "shards": (_assign_shards, 13, True),
    "leaks": (
        lambda docs: decontamination.find_leaks(docs, _make_benchmark_df(docs)),
        1,
        False,
    ),
    "clean": (
        lambda docs: decontamination.drop_contaminated(docs, _make_benchmark_df(docs)),
        12,
        True,
    ),
    "licenses": (licenses.find_licenses, 0, False),
    "batches": (
        lambda docs: packing.batch_documents(docs).filter("piece = 0"),
        13,
        False,
    ),
    "pseudonyms": (lambda docs: pseudonyms.pseudonymise(docs, "key"), 13, True),
    "secrets": (secret_scan.find_secrets, 13, True),
    "redacted": (secret_scan.redact_secrets, 13, True),
    "languages": (
        lambda docs: language.identify_language(
            docs, language.fit_language_model(docs)
        ),
        13,
        True,
    ),
    "token_files": (_round_trip_token_files, 13, False),
    "groups": (near_duplicates.near_duplicate_groups, 13, False),
    "one_of_each": (near_duplicates.drop_near_duplicates, 12, True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    operator, expected_count, preserves_columns = OPERATORS[name]
    extra_columns = {
        column: F.lit("mine") for column in [*CONFLICTING_COLUMNS, "with.dot"]
    }
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    result = operator(docs).toArrow()
    assert result.num_rows == expected_count
    if preserves_columns:
        assert result.column_names[: len(docs.columns)] == docs.columns
        input_rows = docs.toArrow().to_pylist()
        assert all(row in input_rows for row in result.select(docs.columns).to_pylist())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name][0](make_documents_df(spark, [])).collect() == []


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    stale_columns = {
        name: F.lit("stale")
        for name in ("shard", "SLOT", "secrets", "pseudonyms", "score")
    }
    docs = make_documents_df(spark, EDGE_CASE_ROWS[3:5]).withColumns(stale_columns)
    for name in ("shards", "secrets", "pseudonyms", "languages"):
        docs = OPERATORS[name][0](docs)
    assert len(docs.columns) == len({name.lower() for name in docs.columns})
    assert all("stale" not in list(row) for row in docs.collect())


def test_invalid_utf8_bytes_are_read_as_replacement_characters(spark):
    invalid_utf8 = F.lit(b"caf\xe9 \xff all rights reserved").cast("string")
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), invalid_utf8.alias("text")
    )
    assert [row.start for row in licenses.find_licenses(docs).collect()] == [7]
