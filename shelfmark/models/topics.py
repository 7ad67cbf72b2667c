"""Topic clustering for customer questions.

Questions are single-subject sentences, too short for a mixed-membership topic model. They are
clustered on bag-of-words features, and each cluster is labelled with its most distinctive words.

Feature hashing bounds the size of the centroids. The clusters are then materialized as per-topic
word counts, and questions are tagged by joining on the unhashed words, so that even the rarest word
contributes only to the topics in which it occurred.
"""

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import distinct_words
from shelfmark.models.common import HASHED_FEATURES, fit_k_means
from shelfmark.operators.reviews import split_exchanges
from shelfmark.plans.lineage import materialize, materialize_and_measure
from shelfmark.plans.ranking import top_n_per_group
from shelfmark.plans.skew import lookup_join

WORDS_PER_LABEL = 3


def question_topics(questions: DataFrame, n_topics: int = 8) -> DataFrame:
    """Tag each exchange with a ``topic`` and ``label``; null if its question has no terms."""
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    has_terms = F.size("terms") > 0
    exchanges, stats = materialize_and_measure(
        split_exchanges(questions).select(
            "question_id",
            "uniq_id",
            F.isnotnull("answer").alias("answered"),
            F.array_except(distinct_words("question"), stop_words).alias("terms"),
        ),
        n_asking=F.count_if(has_terms),
    )
    null_topic = {"topic": F.lit(None).cast("int"), "label": F.lit(None).cast("string")}
    untagged = exchanges.filter(~has_terms).drop("terms").withColumns(null_topic)
    if not (n_questions := stats["n_asking"]):
        return untagged

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES
    )
    features = hashing_tf.transform(exchanges.filter(has_terms))
    model = fit_k_means(
        features, n_topics, "question_id", n_questions, starts=3, distance="cosine"
    )
    clustered = model.setPredictionCol("topic").transform(features)
    # Append an empty-string sentinel to every question; its count is the topic's question count.
    word = F.explode(F.array_append("terms", "")).alias("word")
    word_counts = materialize(
        clustered.select("topic", word).groupBy("topic", "word").count()
    )

    exchange_cols = exchanges.drop("terms").columns
    tokens = exchanges.select(*exchange_cols, F.explode("terms").alias("word"))
    similarity = F.col("overlap") / F.col("length")
    tagged = (
        lookup_join(tokens, word_counts, ["word"], row_id="question_id")
        .groupBy(*exchange_cols, "topic")
        .agg(F.sum("count").alias("overlap"))
        .join(F.broadcast(_describe_topics(word_counts, n_questions)), "topic")
        .groupBy(*exchange_cols)
        .agg(F.max(F.struct(similarity, "topic", "label")).alias("best"))
    )
    return tagged.select(*exchange_cols, "best.topic", "best.label").unionByName(
        untagged
    )


def summarise_topics(tagged: DataFrame) -> DataFrame:
    """Compute the exchange count and answer rate for each topic."""
    return tagged.groupBy("topic", "label").agg(
        F.count("*").alias("n_exchanges"),
        F.avg(F.col("answered").cast("double")).alias("share_answered"),
    )


def _describe_topics(word_counts: DataFrame, n_questions: int) -> DataFrame:
    """Return each topic's ``label`` and the L2 norm (``length``) of its word-count vector.

    The label lists the words whose share of the topic's questions most exceeds their overall share.
    """
    count = F.col("count")
    is_word = F.col("word") != ""
    topic_stats = word_counts.groupBy("topic").agg(
        F.max(count).alias("size"),
        F.sqrt(F.sum(F.when(is_word, count.cast("decimal(18,0)") * count))).alias(
            "length"
        ),
    )
    word_totals = (
        word_counts.filter(is_word).groupBy("word").agg(F.sum(count).alias("total"))
    )
    share = count / F.col("size")
    order = [(share - F.col("total") / n_questions).desc(), share.desc(), "word"]
    word_stats = word_counts.join(word_totals, "word").join(
        F.broadcast(topic_stats), "topic"
    )
    top_words = top_n_per_group(word_stats, ["topic"], order, WORDS_PER_LABEL)
    words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return top_words.groupBy("topic", "length").agg(
        F.array_join(words, ", ").alias("label")
    )
