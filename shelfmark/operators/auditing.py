"""Uniqueness, referential integrity and range checks that loads and edits do not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.summaries import union_by_name
from shelfmark.plans.lineage import materialize
from shelfmark.plans.skew import HotKeys, find_hot_keys, lookup_join, shuffle_partitions
from shelfmark.schemas import LIST_POSITIONS, TABLE_IDS


def find_failures(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``table_name, rule, row_id`` row per rule violation."""

    def audit_table(name: str) -> DataFrame:
        # Evaluate range checks first so that shuffles carry boolean flags instead of raw values.
        df = store[name].withColumns(_range_failure_conditions(name))
        row_id = TABLE_IDS[name]
        if name in LIST_POSITIONS:
            key = ["uniq_id", LIST_POSITIONS[name]]
            entries = df.select(row_id, *key, *_range_failure_conditions(name))
            flagged = _flag_list_entries(entries, store["produits"], key, row_id)
        else:
            duplicate_keys = _find_duplicate_keys(df, ["uniq_id"])
            flagged = lookup_join(
                df, duplicate_keys, ["uniq_id"], "left", row_id=row_id
            )
        failed_rules = F.array(
            *(
                F.when(condition, rule)
                for rule, condition in _failure_conditions(name).items()
            )
        )
        return flagged.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array_compact(failed_rules)).alias("rule"),
            F.col(row_id).alias("row_id"),
        )

    return union_by_name(map(audit_table, store))


def summarise_failures(
    store: Mapping[str, DataFrame], failures: DataFrame
) -> DataFrame:
    """Report row count, failure count and lowest failing id per rule, including passing rules."""
    rules = union_by_name(
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.explode(F.lit(list(_failure_conditions(name)))).alias("rule"),
            "n_rows",
        )
        for name, df in store.items()
    )
    return (
        union_by_name([rules, failures])
        .groupBy("table_name", "rule")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.count("row_id").alias("n_failed"),
            F.min("row_id").alias("first_id"),
        )
    )


def _flag_list_entries(
    df: DataFrame, products: DataFrame, key: Sequence[str], row_id: str
) -> DataFrame:
    """Flag duplicate list entries (``is_repeated``) and those whose product exists (``is_known``).

    Both checks share one shuffle and sort by product. Hot keys would overload a single task, so
    their entries are checked separately.
    """
    hot_keys = find_hot_keys(df, ["uniq_id"])
    no_hot_keys = HotKeys(["uniq_id"], {})
    regular_rows, hot_rows = hot_keys.separate(df) if hot_keys else (df, None)
    flagged = _flag_duplicates(regular_rows, key, shuffle_by=["uniq_id"])
    flagged = lookup_join(
        flagged,
        _known_product_ids(products),
        ["uniq_id"],
        "left",
        row_id=row_id,
        hot=no_hot_keys,
    )
    if not hot_keys:
        return flagged
    _, hot_products = hot_keys.separate(products)
    return flagged.unionByName(
        _flag_hot_entries(materialize(hot_rows), hot_products, key)
    )


def _flag_hot_entries(
    df: DataFrame, hot_products: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag the entries of hot products, partitioning by product and position to reduce skew.

    Only hot keys are broadcast, and their number is bounded.
    """
    hot_keys = find_hot_keys(df, key)
    regular_rows, hot_rows = hot_keys.separate(df) if hot_keys else (df, df.limit(0))
    hot_rows = hot_rows.join(
        F.broadcast(_find_duplicate_keys(hot_rows, key)), list(key), "left"
    )
    flagged = _flag_duplicates(regular_rows, key, shuffle_by=key).unionByName(hot_rows)
    return flagged.join(
        F.broadcast(_known_product_ids(hot_products)), "uniq_id", "left"
    )


def _flag_duplicates(
    df: DataFrame, key: Sequence[str], shuffle_by: Sequence[str]
) -> DataFrame:
    # Pin the partition count: these rows compress well, so AQE coalescing would overload a task.
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), *shuffle_by)
    product_col, position_col = key
    key_count = F.count_if(F.isnotnull(product_col) & F.isnotnull(position_col))
    return partitioned.withColumn(
        "is_repeated", key_count.over(Window.partitionBy(*key)) > 1
    )


def _known_product_ids(products: DataFrame) -> DataFrame:
    """Return distinct product ids, aggregated as in ``_find_duplicate_keys`` to share a shuffle."""
    return products.groupBy("uniq_id").agg((F.count("*") > 0).alias("is_known"))


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*key)
        .agg((F.count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )


def _failure_conditions(table: str) -> dict[str, Column]:
    """Map each of the table's rules to its failure condition, evaluated on flagged rows."""
    flags = {rule: F.col(rule) for rule in _range_failure_conditions(table)}
    if table == "produits":
        missing_id = F.coalesce("uniq_id", F.lit("")) == ""
        return {"missing_id": missing_id, "repeated_id": F.col("is_repeated"), **flags}
    return {
        "orphan": F.isnull("is_known"),
        "repeated_position": F.col("is_repeated"),
        **flags,
    }


def _range_failure_conditions(table: str) -> dict[str, Column]:
    """Map each of the table's range checks to its failure condition."""
    if table == "produits":
        return {
            "bad_price": F.col("price") <= 0,
            "bad_count": F.least(
                "stock", "number_of_reviews", "number_of_answered_questions"
            )
            < 0,
            "bad_rating": ~F.col("average_review_rating").between(0, 5),
        }
    return {"bad_price": F.col("prix") <= 0} if table == "vendeurs" else {}
