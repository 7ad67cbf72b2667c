"""Reports on reviews and questions.

Time series reports pre-aggregate reviews to one row per product and day or month. Downstream joins
and windows are then bounded by the number of periods, regardless of a product's review count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import distinct_words, trim_to_null
from shelfmark.operators.products import product_categories, with_category
from shelfmark.operators.unnesting import FIELD_SEPARATOR, split_on_literal
from shelfmark.plans.ranking import top_n_per_group, latest_per_key
from shelfmark.plans.skew import find_hot_keys, lookup_join

LOW_SCORES = (1.0, 2.0)
HIGH_SCORES = (4.0, 5.0)
TOP_SCORE = 5.0


def reviews_with_author(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have an author, adding the trimmed name as ``reviewer``."""
    return reviews.withColumn("reviewer", trim_to_null("qui")).filter(
        F.isnotnull("reviewer")
    )


def deduplicate_reloads(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per ``uniq_id`` and ``num_review``, with the given columns."""
    dedup_keys = ["uniq_id", "num_review"]
    return latest_per_key(
        reviews.select(*dedup_keys, "review_id", *columns), dedup_keys, "review_id"
    )


def score_totals() -> list[Column]:
    """Return partial aggregates of review counts and scores that can be merged later."""
    return [
        F.count("*").alias("n_reviews"),
        F.count("note").alias("n_scored"),
        F.sum("note").alias("sum_note"),
    ]


def merge_score_totals() -> list[Column]:
    """Return expressions that merge the partial aggregates from ``score_totals``."""
    return [F.sum(name).alias(name) for name in ("n_reviews", "n_scored", "sum_note")]


def mean_note() -> Column:
    """Compute the mean score from ``score_totals``, or null if there are no scores."""
    return F.try_divide("sum_note", "n_scored").alias("mean_note")


def scores_per_category(
    reviews: DataFrame, categories: DataFrame, period: str
) -> DataFrame:
    """Aggregate ``score_totals`` by category and the ``period`` column, excluding null dates."""
    per_product = (
        reviews.filter(F.isnotnull(period))
        .groupBy("uniq_id", period)
        .agg(*score_totals())
    )
    categorised = per_product.join(categories, "uniq_id", "left")
    return categorised.groupBy("category", period).agg(*merge_score_totals())


def monthly_review_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compare monthly review count and mean score per category with the previous calendar month."""
    with_month = reviews.withColumn("month", F.trunc("date_clean", "month"))
    monthly_stats = scores_per_category(
        with_month, product_categories(products), "month"
    ).select("category", "month", "n_reviews", mean_note())
    month_index = F.year("month") * 12 + F.month("month")
    prev_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_stats.select(
        "*",
        F.coalesce(F.first("n_reviews").over(prev_month_window), F.lit(0)).alias(
            "prev_reviews"
        ),
        F.first("mean_note").over(prev_month_window).alias("prev_mean_note"),
    )


def rolling_product_rating(reviews: DataFrame) -> DataFrame:
    """Compute 30-day rolling and cumulative mean ratings for each day a product was scored."""
    daily_stats = (
        reviews.filter(F.isnotnull("note") & F.isnotnull("date_clean"))
        .groupBy("uniq_id", "date_clean")
        .agg(F.count("*").alias("n_day"), F.sum("note").alias("sum_note"))
    )
    cumulative = Window.partitionBy("uniq_id").orderBy(F.unix_date("date_clean"))
    rolling_30d = cumulative.rangeBetween(-29, 0)
    return daily_stats.select(
        "uniq_id",
        "date_clean",
        "n_day",
        F.sum("n_day").over(rolling_30d).alias("n_30d"),
        (F.sum("sum_note").over(rolling_30d) / F.sum("n_day").over(rolling_30d)).alias(
            "mean_30d"
        ),
        (F.sum("sum_note").over(cumulative) / F.sum("n_day").over(cumulative)).alias(
            "mean_to_date"
        ),
    )


def latest_reviews(reviews: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most recent reviews for each product. Null dates sort last."""
    order = [F.desc_nulls_last("date_clean"), "num_review"]
    deduplicated = deduplicate_reloads(reviews, "date_clean", "note", "resume")
    return top_n_per_group(deduplicated, ["uniq_id"], order, limit).select(
        "uniq_id", "position", "review_id", "date_clean", "note", "resume"
    )


def review_bursts(
    reviews: DataFrame,
    min_per_day: int = 2,
    min_reviews: int = 5,
    lookback_days: int = 30,
) -> DataFrame:
    """Find runs of high-volume days with more top scores for a product than the lookback period."""
    window = Window.partitionBy("uniq_id").orderBy("day_number")
    n_lookback = F.coalesce(
        F.sum("n_day").over(window.rangeBetween(-lookback_days, -1)), F.lit(0)
    )
    high_volume_days = (
        reviews.filter((F.col("note") == TOP_SCORE) & F.isnotnull("date_clean"))
        .groupBy("uniq_id", "date_clean")
        .agg(F.count("*").alias("n_day"))
        .withColumn("day_number", F.unix_date("date_clean"))
        .withColumn("n_earlier", n_lookback)
        .filter(F.col("n_day") >= min_per_day)
    )
    # Gaps and islands: day number minus row number is constant across consecutive days.
    runs = (
        high_volume_days.withColumn(
            "run", F.col("day_number") - F.row_number().over(window)
        )
        .groupBy("uniq_id", "run")
        .agg(
            F.min("date_clean").alias("first_day"),
            F.max("date_clean").alias("last_day"),
            F.sum("n_day").alias("n_reviews"),
            F.min_by("n_earlier", "date_clean").alias("n_before"),
        )
    )
    n_reviews = F.col("n_reviews")
    return runs.filter(
        (n_reviews >= min_reviews) & (n_reviews > F.col("n_before"))
    ).drop("run")


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's activity, mean score and peer mean score on the same products."""
    authored_reviews = reviews_with_author(reviews)
    reviewer_totals = authored_reviews.groupBy("reviewer", "uniq_id").agg(
        *score_totals(),
        F.min("date_clean").alias("first_day"),
        F.max("date_clean").alias("last_day"),
    )
    product_totals = authored_reviews.groupBy("uniq_id").agg(
        F.count("note").alias("all_scored"), F.sum("note").alias("all_sum")
    )
    hot_keys = find_hot_keys(authored_reviews, ["uniq_id"])
    # Subtract the reviewer's totals from the product's to avoid a pairwise self-join of reviewers.
    n_peer_scores = F.col("all_scored") - F.col("n_scored")
    peer_mean = F.try_divide(F.col("all_sum") - F.col("sum_note"), n_peer_scores)
    weight = F.when(peer_mean.isNotNull(), F.col("n_scored"))
    profiles = (
        lookup_join(
            reviewer_totals,
            product_totals,
            ["uniq_id"],
            row_id="reviewer",
            hot=hot_keys,
        )
        .groupBy("reviewer")
        .agg(
            *merge_score_totals(),
            F.count("*").alias("n_products"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.try_divide(F.sum(peer_mean * weight), F.sum(weight)).alias("peer_note"),
        )
    )
    return profiles.select(
        "reviewer",
        "n_reviews",
        "n_products",
        "first_day",
        "last_day",
        mean_note(),
        "peer_note",
    )


def complaint_terms(
    reviews: DataFrame, products: DataFrame, limit: int = 10, min_low_reviews: int = 3
) -> DataFrame:
    """Return the top words per category by smoothed ratio of low-score to high-score reviews."""
    score = F.col("note")
    polarized_reviews = reviews.filter(score.isin(*LOW_SCORES, *HIGH_SCORES))
    word_counts = (
        with_category(polarized_reviews, products, row_id="review_id")
        .withColumn("word", F.explode(distinct_words("resume", "commentaire")))
        .groupBy("category", "word")
        .agg(
            F.count_if(score.isin(*LOW_SCORES)).alias("n_low"),
            F.count_if(score.isin(*HIGH_SCORES)).alias("n_high"),
        )
        .filter(F.col("n_low") >= min_low_reviews)
        .withColumn("ratio", (F.col("n_low") + 1) / (F.col("n_high") + 1))
    )
    order = [F.desc("ratio"), F.desc("n_low"), "word"]
    return top_n_per_group(word_counts, ["category"], order, limit).select(
        "category", "position", "word", "n_low", "n_high", "ratio"
    )


def split_exchanges(questions: DataFrame) -> DataFrame:
    """Split each exchange into a trimmed ``question`` and ``answer``; null if missing or empty."""
    parts = split_on_literal("conversation", FIELD_SEPARATOR, limit=2)
    return questions.withColumns(
        {
            "question": trim_to_null(F.get(parts, 0)),
            "answer": trim_to_null(F.get(parts, 1)),
        }
    )


def unanswered_questions(questions: DataFrame) -> DataFrame:
    """Return the products with unanswered questions, and the first such question for each."""
    is_unanswered = F.isnull("answer")
    unanswered_order = F.when(is_unanswered, F.struct("num_echange", "question_id"))
    per_product = (
        split_exchanges(questions)
        .filter(F.isnotnull("question"))
        .groupBy("uniq_id")
        .agg(
            F.count("*").alias("n_questions"),
            F.count_if(is_unanswered).alias("n_unanswered"),
            F.min_by("question", unanswered_order).alias("first_question"),
        )
    )
    return per_product.filter(F.col("n_unanswered") > 0)
