"""Product deduplication and category definitions shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import trim_to_null
from shelfmark.plans.lineage import broadcast_if_small
from shelfmark.plans.ranking import latest_per_key
from shelfmark.plans.skew import lookup_join


def top_category() -> Column:
    """Return the trimmed top-level category as ``category``, or null if it is empty."""
    return trim_to_null("categorie_1").alias("category")


def current_products(
    df: DataFrame, *columns: Column | str, version_col: str = "id_prod"
) -> DataFrame:
    """Return the latest row for each non-null ``uniq_id``.

    Only ``uniq_id``, ``version_col`` and the given columns are selected.
    """
    keyed_df = df.filter(F.isnotnull("uniq_id")).select(
        "uniq_id", version_col, *columns
    )
    return latest_per_key(keyed_df, ["uniq_id"], version_col)


def find_duplicate_rows(df: DataFrame, version_col: str = "id_prod") -> DataFrame:
    """Return the version of each row with a duplicate ``uniq_id`` and that id's ``newest`` version.

    ``version_col`` must be unique per row. Only ``uniq_id`` and ``version_col`` are shuffled.
    Duplicates are rare, so the result can usually be broadcast.
    """
    keys = df.filter(F.isnotnull("uniq_id")).select("uniq_id", version_col)
    latest_versions = keys.groupBy("uniq_id").agg(
        F.when(F.count("*") > 1, F.max(version_col)).alias("newest")
    )
    duplicates = lookup_join(
        keys, latest_versions.dropna(), ["uniq_id"], row_id=version_col
    )
    return broadcast_if_small(duplicates.select(version_col, "newest"))


def current_products_all_columns(
    df: DataFrame, version_col: str = "id_prod"
) -> DataFrame:
    """Deduplicate like ``current_products`` but keep all columns, for rows too wide to shuffle."""
    superseded = find_duplicate_rows(df, version_col).filter(
        F.col(version_col) != F.col("newest")
    )
    return df.filter(F.isnotnull("uniq_id")).join(superseded, version_col, "left_anti")


def product_categories(products: DataFrame) -> DataFrame:
    """Return the ``uniq_id`` and ``category`` of every current product."""
    return current_products(products, top_category()).drop("id_prod")


def with_category(
    child_df: DataFrame, products: DataFrame, *, row_id: str
) -> DataFrame:
    """Add the product's ``category`` to each row of a child table, or null for unknown products."""
    return lookup_join(
        child_df, product_categories(products), ["uniq_id"], "left", row_id=row_id
    )
