"""Read and write a corpus as a single stream of Simple-8b encoded token ids.

``frames/`` holds the stream, in files whose names sort in stream order. A frame stores consecutive
whole documents: their ids and lengths, the encoded words, the escapes, and each block's offsets.
Frames are uncompressed Parquet rows, so Spark can commit them on any storage and task retries do
not create duplicates. ``manifest/`` is written last and records each file's offset in the stream.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm import simple8b
from shelfmark.llm.columns import text_or_empty
from shelfmark.llm.tasks import (
    iter_chunk_slices,
    array_from_bytes,
    lengths_to_offsets,
    configure_workers,
)
from shelfmark.llm.tokenization import TEXT_BYTES, encoder, resolve_tokenizer_file
from shelfmark.plans.skew import shuffle_partitions

_FRAME_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset_in_part": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "words": pa.binary(),
        "word_offsets": pa.list_(pa.int32()),
        "escapes": pa.list_(pa.int64()),
        "escape_offsets": pa.list_(pa.int32()),
    }
)
# Frames are large rows, so keep row groups small and check their size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#words": "false",
    "parquet.column.statistics.enabled#words": "false",
}


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str | None = None, end_id: int = 0
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with duplicate
    ids are all written, ordered by text hash. Other columns are ignored, and empty input produces
    a readable, empty dataset. Fails if ``output_dir`` already contains token files.
    """
    spark = docs.sparkSession
    resolved_path = resolve_tokenizer_file(tokenizer_path)
    configure_workers(spark)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], TEXT_BYTES):
                token_ids, doc_offsets = encoder(resolved_path).encode(
                    batch["text"][chunk]
                )
                token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
                yield _build_frame(
                    partition_id,
                    offset,
                    batch["doc_id"][chunk],
                    np.diff(doc_offsets) + 1,
                    token_ids,
                )
                offset += len(token_ids)

    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", text_or_empty())
        .mapInArrow(encode_frames, from_arrow_schema(_FRAME_SCHEMA))
        .write.options(**_WRITER_OPTIONS)
        .parquet(f"{output_dir}/frames")
    )
    # The manifest has one row per file, so an unpartitioned window and a broadcast are both safe.
    partition_sizes = (
        _read_frames(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    start_offset = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    partition_sizes.withColumn("part_start", start_offset).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    configure_workers(spark)
    manifest = spark.read.schema("part int, part_start bigint").parquet(
        f"{input_dir}/manifest"
    )
    frames = _read_frames(spark, input_dir).join(F.broadcast(manifest), "part")
    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return frames.mapInArrow(_frames_to_documents, output_schema)


def _read_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_FRAME_SCHEMA)).parquet(
        f"{base_dir}/frames"
    )


def _build_frame(
    partition_id: int,
    offset: int,
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    words, *list_fields = simple8b.encode(token_ids)
    values = [
        partition_id,
        offset,
        len(token_ids),
        doc_ids.to_pylist(),
        doc_lengths,
        words.tobytes(),
        *list_fields,
    ]
    return pa.record_batch([[value] for value in values], schema=_FRAME_SCHEMA)


def _frames_to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            frame = {name: batch[name][row_idx] for name in batch.schema.names}
            list_fields = (
                frame[name].values.to_numpy() for name in simple8b.PackedIds._fields[1:]
            )
            words = np.frombuffer(frame["words"].as_buffer(), "<u8")
            token_ids = simple8b.decode(simple8b.PackedIds(words, *list_fields))
            doc_lengths = frame["doc_lengths"].values.to_numpy()
            doc_offsets = lengths_to_offsets(doc_lengths)
            frame_start = frame["part_start"].as_py() + frame["offset_in_part"].as_py()
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame_start + doc_offsets[:-1],
                    "n_tokens": doc_lengths,
                    "ids": array_from_bytes(token_ids, 4 * doc_offsets).cast(
                        pa.binary()
                    ),
                }
            )
