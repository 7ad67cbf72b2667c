"""Export tables as sparse JSON documents for a search index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import concat_matching_names

_JSON_OPTIONS = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}

# Line breaks that JSON allows unescaped, but that some JSON Lines readers treat as delimiters.
_UNICODE_LINE_BREAKS = "\x85\u2028\u2029"


def export_documents(
    table: DataFrame, index_name: str, key: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each row to a ``doc_id`` and a JSON ``document`` of its other non-null columns.

    ``passthrough_cols`` are kept as separate columns and excluded from the document.
    """
    fields = table.drop(key, *passthrough_cols).columns
    document = F.to_json(F.struct(*fields), _JSON_OPTIONS)
    for line_break in _UNICODE_LINE_BREAKS:
        document = F.replace(
            document, F.lit(line_break), F.lit(f"\\u{ord(line_break):04x}")
        )
    return table.select(
        *passthrough_cols,
        F.lit(index_name).alias("index_name"),
        F.col(key).alias("doc_id"),
        concat_matching_names(
            {name: F.isnotnull(name) for name in sorted(fields)}
        ).alias("field_names"),
        document.alias("document"),
    )


def export_changes(changes: DataFrame, index_name: str, key: str) -> DataFrame:
    """Export changes as documents with ``action`` and ``source_id``. Deletes have no document."""
    exported = export_documents(changes, index_name, key, ["action", "source_id"])
    has_document = F.col("action") != "delete"
    content_cols = ("field_names", "document")
    return exported.withColumns(
        {name: F.when(has_document, F.col(name)) for name in content_cols}
    )


def write_bulk_files(documents: DataFrame, path: str) -> None:
    """Write bulk-load JSON Lines to a new directory: an action line, then the document if any.

    The action comes from the ``action`` column and defaults to create if that column is absent.
    """
    action_type = F.col("action") if "action" in documents.columns else F.lit("create")
    metadata = F.struct(
        F.col("index_name").alias("_index"), F.col("doc_id").cast("string").alias("_id")
    )
    action_line = F.to_json(F.create_map(action_type, metadata))
    # Write both lines as one row so they cannot be split across files.
    documents.select(F.concat_ws("\n", action_line, "document")).write.text(path)
