"""Corpus jobs that read ``documents``, ``benchmark`` and ``embeddings`` from a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    pseudonyms,
    secret_scan,
    sharding,
    token_files,
)
from shelfmark.llm.tokenization import token_count
from shelfmark.sources.folders import new_temporary_folder
from shelfmark.sources.tables import DataDir, read_untyped_table

_log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY = "spark.shelfmark.pseudonymSecret"
_DRY_RUN_KEY = "public key for trial runs"


def shard_documents(
    spark: SparkSession,
    data_dir: DataDir,
    n_shards: int = 40,
    tokenizer: str | None = None,
) -> DataFrame:
    """Assign each document a shard and a slot, balancing shards by bytes, tokens and rows.

    Identical texts go to the same shard. A document's size is its UTF-8 length plus 16 bytes of
    record overhead. The sharding guarantee (``law``) is equal bytes per shard, so ``grown_shard``,
    the reassignment target when a shard is added, is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = read_untyped_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
        token_count(tokenizer).alias("n_tokens"),
    )
    return sharding.assign_shards(doc_stats, n_shards, "text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find exact and approximate matches of benchmark items in the documents."""
    docs, benchmark = (
        read_untyped_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def scan_licenses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find license notices in all documents and report how each differs from its standard text."""
    return licenses.find_licenses(read_untyped_table(spark, data_dir, "documents"))


def batch_by_length(
    spark: SparkSession, data_dir: DataDir, tokenizer: str | None = None
) -> DataFrame:
    """Assign all documents to training batches, using length buckets that minimize padding."""
    return packing.batch_documents(
        read_untyped_table(spark, data_dir, "documents"), tokenizer
    )


def search_embeddings(
    spark: SparkSession, data_dir: DataDir, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for ids divisible by ``query_every``."""
    vectors = read_untyped_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(vectors, queries, k)


def pseudonymise_documents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replace personal data (PII) in all documents with pseudonyms.

    The key is read from ``spark.shelfmark.pseudonymSecret``. If it is unset, a publicly known key
    is used, which is suitable for dry runs but provides no protection.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY
        )
    docs = read_untyped_table(spark, data_dir, "documents").select("doc_id", "text")
    rewritten = pseudonyms.pseudonymise(docs, key or _DRY_RUN_KEY)
    kinds = F.array_join(F.array_sort(F.array_distinct("pseudonyms.kind")), ",")
    n_replaced = F.size("pseudonyms").cast("bigint")
    return rewritten.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), kinds.alias("kinds")
    )


def scan_secrets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. The counts and ``base_sha256`` cover only
    the fixed-pattern findings, which do not depend on the rest of the corpus.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(
        read_untyped_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def identify_languages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    docs = read_untyped_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids and return a manifest with checksums.

    Without ``out_dir`` this is a dry run, and the files are deleted when the application ends.
    """
    output_dir = out_dir or new_temporary_folder(spark)
    token_files.write_token_files(
        read_untyped_table(spark, data_dir, "documents"), output_dir, tokenizer
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: DataDir, n_words: int = 2
) -> DataFrame:
    """Group documents sharing at least 80% of their shingles and flag one document per group."""
    docs = read_untyped_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, near_duplicates.SimilarityConfig(n_words)
    )
