"""Pipeline that turns raw documents into a training batch plan.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet on shared
storage and read back, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    secret_scan,
)
from shelfmark.session import build_session
from shelfmark.sources.folders import new_temporary_folder, temporary_scope
from shelfmark.sources.tables import read_untyped_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labels and drop documents that match no known language."""
    return language.drop_rejected(docs, language.fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping one document per group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_untyped_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the surrounding text."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a slot in a batch of similar-length chunks."""
    return packing.batch_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the batch plan.

    Each stage writes to ``<out_dir>/<stage>``; the training text is in ``secret_scan``.
    Without ``out_dir``, the outputs are deleted when the application exits.
    """
    output_root = out_dir or new_temporary_folder(spark)
    docs = read_untyped_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
