"""Helpers for processing text with NumPy inside Spark tasks, in size-bounded Arrow chunks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.llm.columns import text_or_empty
from shelfmark.plans.lineage import evaluate_once

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    result_type: str,
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column for ``select`` that applies ``func`` per chunk, with one result per text."""
    configure_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return evaluate_once(apply_in_chunks(text_or_empty(text_col)))


def configure_workers(spark: SparkSession) -> None:
    """Limit Python worker memory usage without overriding existing session settings.

    Defaults to small Arrow batches and the system allocator, so Arrow and NumPy share freed memory.
    Also adds this library to the workers' ``PYTHONPATH`` in case it is not installed.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices, each within ``chunk_bytes`` excluding its first text."""
    # Add a fixed per-row overhead, since a result uses memory even when its text is empty.
    end_offsets = np.cumsum(np.diff(utf8_bytes(texts)[1]) + 256)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's concatenated bytes, and the value offsets into it."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Build a large binary or large string array from bytes and offsets; inverts ``utf8_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        arrow_type or pa.large_binary(), len(offsets) - 1, buffers
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
