"""Price spreads updated incrementally from a stream of offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.lookups import price_spreads
from shelfmark.sources.increments import IncrementalTable, make_upsert_merge
from shelfmark.streaming.running import for_each_batch


def track_price_spreads(
    offers: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the min price, max price and spread of each product whose offer prices differ."""
    # A spread never decreases, so rows already written never need to be retracted.
    spreads = price_spreads(offers).filter(F.col("ecart") > 0)
    table = _spread_table(offers.sparkSession, out_dir)
    return for_each_batch(spreads, table.write, table.path, every)


def read_price_spreads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by ``track_price_spreads``."""
    return _spread_table(spark, out_dir).read()


def _spread_table(spark: SparkSession, out_dir: str) -> IncrementalTable:
    schema = "uniq_id string, n_priced bigint, mini double, maxi double, ecart double"
    return IncrementalTable(
        spark, f"{out_dir}/price_spreads", schema, make_upsert_merge("uniq_id")
    )
