"""Jobs that run a single cleaning or unnesting step over a full export to show its effect."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import cleaning, unnesting
from shelfmark.schemas import CATEGORY_LEVELS
from shelfmark.sources.tables import DataDir, read_table

_RECORD_KEY_COLUMNS = ("record_no", "uniq_id")
_REVIEW_KEY_COLUMNS = (*_RECORD_KEY_COLUMNS, "num_review")


def clean_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each record's listed price as a number."""
    return cleaning.clean_prices(_read_raw_catalog(spark, data_dir)).select(
        *_RECORD_KEY_COLUMNS, "price"
    )


def split_stock(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split each record's stock field into a quantity and an item condition."""
    return cleaning.split_stock(_read_raw_catalog(spark, data_dir)).select(
        *_RECORD_KEY_COLUMNS, "stock", "type_stock"
    )


def extract_ratings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each record's average rating as a number."""
    ratings_df = cleaning.extract_ratings(_read_raw_catalog(spark, data_dir))
    return ratings_df.select(*_RECORD_KEY_COLUMNS, "average_review_rating")


def clean_review_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each record's review count and answered question count as numbers."""
    counts_df = cleaning.clean_review_counts(_read_raw_catalog(spark, data_dir))
    return counts_df.select(*_RECORD_KEY_COLUMNS, *cleaning.COUNT_COLUMNS)


def split_categories(
    spark: SparkSession, data_dir: DataDir, *, trim: bool = False
) -> DataFrame:
    """Split each record's category path into five levels."""
    categories_df = cleaning.split_categories(_read_raw_catalog(spark, data_dir), trim)
    return categories_df.select(*_RECORD_KEY_COLUMNS, *CATEGORY_LEVELS)


def clean_catalog(
    spark: SparkSession, data_dir: DataDir, *, trim: bool = False
) -> DataFrame:
    """Clean every record, keeping its delimited list columns alongside the typed columns."""
    return cleaning.clean_catalog(_read_raw_catalog(spark, data_dir), trim)


def explode_reviews(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Explode the delimited reviews into one row per unparsed review."""
    return unnesting.explode_reviews(_read_raw_catalog(spark, data_dir))


def split_review_fields(
    spark: SparkSession, data_dir: DataDir, *, trim: bool = False
) -> DataFrame:
    """Split each raw review into string columns."""
    return unnesting.split_review_fields(explode_reviews(spark, data_dir), trim)


def validate_review_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each review's score, returning null unless it is one of the five valid values."""
    reviews_df = unnesting.validate_review_scores(split_review_fields(spark, data_dir))
    return reviews_df.select(*_REVIEW_KEY_COLUMNS, "note")


def parse_review_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each review's date."""
    reviews_df = unnesting.parse_review_dates(split_review_fields(spark, data_dir))
    return reviews_df.select(*_REVIEW_KEY_COLUMNS, "date_clean")


def explode_offers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Explode the delimited seller offers into one row per unparsed offer."""
    return unnesting.explode_offers(_read_raw_catalog(spark, data_dir))


def _read_raw_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "catalog_raw")
