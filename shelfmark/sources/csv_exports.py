"""Read CSV exports with varying headers and multi-line quoted cells.

Spark's CSV source applies one header to all files, cannot detect a file truncated inside quotes,
and reads each multi-line file in a single task. Exports are therefore read as text and parsed with
regular expressions, which run in the JVM.

The readers return *records*: ``file_id``, ``record_no`` (zero-based position in the file), the raw
columns, and ``problem`` and ``text`` for malformed records. A record with an unterminated quote
extends to the end of its file. In a large file that record is returned as several rows, whose texts
are consecutive lines when ordered by ``piece``; for all other records ``piece`` is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmark.plans.lineage import evaluate_once, materialize
from shelfmark.plans.skew import (
    find_hot_keys,
    lookup_join,
    shuffle_partitions,
    ensure_parallelism,
)
from shelfmark.schemas import RAW_COLUMNS
from shelfmark.session import MAX_WHOLE_FILE_BYTES, get_setting

# Cell values that are parsed as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_UNTERMINATED_QUOTE_ERROR = "cut off inside quotes"
# A compressed file's size is a poor estimate of its uncompressed size.
_COMPRESSED = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_LINE_BITS_PER_BLOCK = 12

# A quote is special only at the start of a cell, and an escaped quote ("") is matched as a closing
# quote followed by an opening one. Groups use possessive quantifiers: Java matches those
# iteratively, while greedy ones recurse and overflow the stack on long cells.
_QUOTED = r'(?:"[^"]*"?)*+'
_CELL = rf"{_QUOTED}[^,\n]*"
_RECORD = rf"(?!\r?(?:\n|\z)){_CELL}(?:,{_CELL})*+"
_ENDS_IN_QUOTES = rf'\A(?:{_CELL},)*+(?:"[^"]*")*+"'


def parse_files(files: DataFrame) -> DataFrame:
    """Parse records from a table with one row per file: ``file_id`` and the full ``content``.

    A single task splits each file into records; Spark's 2 GB limit per value bounds that work.
    Records from large files are then repartitioned to parallelize the more expensive cell parsing.
    """
    spark = files.sparkSession
    is_large = F.octet_length("content") > get_setting(spark, MAX_WHOLE_FILE_BYTES)
    if files.filter(is_large).isEmpty():
        return _parse_records(_split_into_records(files))
    repartitioned = _split_into_records(files.filter(is_large)).repartition(
        shuffle_partitions(spark), "file_id", "line_no"
    )
    return _parse_records(
        _split_into_records(files.filter(~is_large)).unionByName(repartitioned)
    )


def read_exports(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read records from the UTF-8 CSV files at ``paths``, using each file's URI as its ``file_id``.

    Small files are parsed whole, without a shuffle. Large or compressed files are read line by
    line and parsed in parallel.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    file_id = F.col("_metadata.file_path").alias("file_id")
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED)
    is_small = is_uncompressed & (
        F.col("_metadata.file_size") <= get_setting(spark, MAX_WHOLE_FILE_BYTES)
    )

    small_files = spark.read.text(paths, wholetext=True).filter(is_small)
    records = _parse_records(
        _split_into_records(
            small_files.select(file_id, F.col("value").alias("content"))
        )
    )
    large_file_lines = spark.read.text(paths, lineSep="\n").filter(~is_small)
    if large_file_lines.isEmpty():
        return records
    lines = large_file_lines.select(
        file_id,
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    block = F.array("split", F.shiftright("place", _LINE_BITS_PER_BLOCK))
    return records.unionByName(
        _parse_blocks(lines.withColumn("block", block).drop("split"))
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the well-formed records as rows of the raw table."""
    return records.filter(F.col("problem").isNull()).select(
        "file_id", "record_no", *RAW_COLUMNS
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their original text and parse error."""
    malformed = records.filter(F.col("problem").isNotNull())
    return malformed.select("file_id", "record_no", "problem", "text", "piece")


def _split_into_records(files: DataFrame) -> DataFrame:
    """Split whole files into the unparsed records that ``_parse_records`` expects."""
    content = F.ltrim("content", F.lit(_BYTE_ORDER_MARK))
    record_texts = ensure_parallelism(files).select(
        "file_id", F.regexp_extract_all(content, F.lit(_RECORD), 0).alias("texts")
    )
    with_header = record_texts.withColumn("header", _cells(F.get("texts", 0)))
    records = with_header.withColumn(
        "layout", _parse_header_layout(F.col("header"))
    ).select("file_id", "layout", F.posexplode("texts").alias("line_no", "text"))
    # Only a truncated record can include the file's trailing newline.
    text = _strip_suffix(F.col("text"), "\n")
    return records.withColumns({"text": text, "piece": F.lit(None).cast("int")})


def _strip_suffix(text: Column, character: str) -> Column:
    return F.when(text.endswith(character), F.left(text, F.length(text) - 1)).otherwise(
        text
    )


def _cells(text: Column) -> Column:
    line = _strip_suffix(text, "\r")
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL})"), 1)


def _unquote(cell: Column) -> Column:
    def strip_and_unescape(quoted: Column) -> Column:
        stripped = F.substr(quoted, F.lit(2), F.length(quoted) - 2)
        return F.replace(stripped, F.lit('""'), F.lit('"'))

    # Preserve any text after the closing quote, as most CSV readers do.
    quoted, suffix = (
        F.regexp_extract(cell, f"(?s)({_QUOTED})(.*)", group) for group in (1, 2)
    )
    return (
        F.when(~cell.startswith('"'), cell)
        .when(cell.rlike(rf"\A{_QUOTED}\z"), strip_and_unescape(cell))
        .otherwise(F.concat(strip_and_unescape(quoted), suffix))
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the header's cell count and the first index of each raw column (-1 if missing)."""
    names = F.transform(header, _unquote)
    indexes = F.transform(
        F.lit(list(RAW_COLUMNS)), lambda name: F.array_position(names, name) - 1
    )
    return F.struct(
        F.size(header).alias("width"), indexes.cast("array<int>").alias("indexes")
    )


def _parse_records(record_texts: DataFrame) -> DataFrame:
    """Parse rows of ``file_id, line_no, text, layout, piece`` into records.

    The header has ``line_no`` 0. ``piece`` is set only for records already known to be truncated.
    """
    tokenized = record_texts.filter(F.col("line_no") > 0).withColumn(
        "cells", evaluate_once(_cells(F.when(F.isnull("piece"), F.col("text"))))
    )
    is_truncated = F.isnotnull("piece") | F.element_at("cells", -1).rlike(
        _ENDS_IN_QUOTES
    )
    has_extra_cells = F.size("cells") > F.col("layout.width")
    projected = tokenized.withColumns(
        {
            "problem": F.when(is_truncated, _UNTERMINATED_QUOTE_ERROR).when(
                has_extra_cells, "too many cells"
            ),
            "picked": F.transform(
                "layout.indexes", lambda index: F.get("cells", index)
            ),
        }
    )
    values = F.transform(
        F.transform("picked", _unquote),
        lambda value: F.when(~value.isin(*MISSING_MARKERS), value),
    )
    return projected.withColumn("values", evaluate_once(values)).select(
        "file_id",
        (F.col("line_no") - 1).cast("bigint").alias("record_no"),
        *(F.get("values", index).alias(name) for index, name in enumerate(RAW_COLUMNS)),
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("text")).alias("text"),
        F.zeroifnull("piece").alias("piece"),
    )


def _parse_blocks(lines: DataFrame) -> DataFrame:
    """Parse records from files that were read as blocks of lines."""
    # Whether a block starts inside quotes is not yet known, so evaluate both initial states.
    block_window = Window.partitionBy("file_id", "block").orderBy("place")
    line = F.col("line")
    lines = lines.withColumns(
        {
            "from_outside": line.rlike(_ENDS_IN_QUOTES),
            "from_inside": F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES),
        }
    )
    for state_col, starts_in_quotes in (("if_outside", False), ("if_inside", True)):
        lines = lines.withColumn(
            "inside", _starts_inside_quotes(block_window, starts_in_quotes)
        )
        starts_record = ~F.col("inside") & ~line.isin("", "\r")
        lines = lines.withColumn(
            state_col,
            F.struct(
                (F.col("inside") | starts_record).alias("in_record"),
                F.count_if(starts_record).over(block_window).alias("n_started"),
                _choose_column("inside", "from_inside", "from_outside").alias(
                    "ends_inside"
                ),
            ),
        )
    lines = materialize(lines.drop("inside", "from_outside", "from_inside"))

    record_lines = (
        lines.join(_compute_block_start_states(lines), ["file_id", "block"])
        .withColumn("known", _choose_column("inside", "if_inside", "if_outside"))
        .filter("known.in_record")
        .withColumn("line_no", F.col("n_before") + F.col("known.n_started") - 1)
        .withColumn(
            "piece", F.when(F.col("line_no") == F.col("cut_line_no"), F.col("piece"))
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line")))[
        "line"
    ]
    text = F.array_join(sorted_lines, "\n").alias("text")
    record_texts = record_lines.groupBy("file_id", "line_no", "piece").agg(text)
    is_header = (F.col("line_no") == 0) & F.isnull("piece")
    headers = record_texts.filter(is_header).withColumn("header", _cells(F.col("text")))
    layouts = materialize(
        headers.select("file_id", _parse_header_layout(F.col("header")).alias("layout"))
    )
    hot = find_hot_keys(lines, ["file_id"])
    return _parse_records(
        lookup_join(record_texts, layouts, ["file_id"], row_id="line_no", hot=hot)
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block starts ``inside`` quotes and how many records start before it.

    If the file ends inside quotes, also identify the truncated record and the block's ``piece``.
    """
    end_states = lines.groupBy("file_id", "block").agg(
        *(
            F.max_by(state_col, "place").alias(state_col)
            for state_col in ("if_outside", "if_inside")
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    blocks = (
        end_states.withColumn("from_outside", F.col("if_outside.ends_inside"))
        .withColumn("from_inside", F.col("if_inside.ends_inside"))
        .withColumn("inside", _starts_inside_quotes(file_window, False))
        .withColumn(
            "n_started",
            _choose_column("inside", "if_inside", "if_outside")["n_started"],
        )
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count, total_count = (
        F.sum("n_started").over(window) for window in (file_window, full_window)
    )
    is_truncated = F.last(_choose_column("inside", "from_inside", "from_outside")).over(
        full_window
    )
    start_states = blocks.select(
        "file_id",
        "block",
        "inside",
        (running_count - F.col("n_started")).alias("n_before"),
        F.when(is_truncated, total_count - 1).alias("cut_line_no"),
        (running_count == total_count).alias("holds_last"),
    )
    piece = (F.count_if("holds_last").over(file_window) - 1).cast("int")
    return start_states.withColumn("piece", piece).drop("holds_last")


def _starts_inside_quotes(window: WindowSpec, initial_state: bool) -> Column:
    """Return whether each text segment in a window starts inside quotes.

    ``from_outside`` and ``from_inside`` indicate whether a segment ends inside quotes for each
    possible start state. A segment therefore preserves, toggles or overwrites the state. The
    current state is the last one written, inverted once for every toggle since.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    is_toggled = F.count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside != is_toggled), True
    )
    return F.coalesce(base_state.over(preceding), F.lit(initial_state)) != is_toggled


def _choose_column(condition: str, if_true: str, if_false: str) -> Column:
    return F.when(F.col(condition), F.col(if_true)).otherwise(F.col(if_false))
