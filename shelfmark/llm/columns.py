"""Column helpers for sanitizing text, building row keys and avoiding name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text_col: str = "text") -> Column:
    """Sanitize text for tasks: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def row_key() -> Column:
    """Finds a row again, even if its id is null or shared with another text."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
