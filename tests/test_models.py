"""Test that models outperform their baselines on held-out data without label leakage."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfmark.jobs import learning
from shelfmark.jobs.shared_sql import CURRENT_PRODUCTS, trimmed_or_null, words
from shelfmark.models import categories, prices, review_scores, segments, topics
from shelfmark.sources.snapshots import read_snapshot
from shelfmark.sources.tables import read_table
from tests.helpers import (
    arrow_to_tuples,
    assert_matches_sql,
    run_duckdb,
    table,
    collect_tuples,
)


def read_evaluation_metrics(spark, out_dir, name):
    return collect_tuples(
        read_snapshot(spark, f"{out_dir}/{name}_evaluation"), "model", "baseline"
    )[0]


def test_review_score_model_beats_mean_baseline(spark, sample_dir, tmp_path):
    predictions = learning.predict_review_scores(
        spark, sample_dir, out_dir=str(tmp_path)
    ).toPandas()
    assert predictions.predicted_note.between(1, 5).all()
    holdout = predictions[predictions.held_out].dropna()
    rmse, baseline_rmse = (
        math.sqrt(((predicted - holdout.note) ** 2).mean())
        for predicted in (
            holdout.predicted_note,
            predictions[~predictions.held_out].note.mean(),
        )
    )
    assert rmse < 0.6 * baseline_rmse
    assert read_evaluation_metrics(
        spark, tmp_path, "predicted_scores"
    ) == pytest.approx((rmse, baseline_rmse))


def test_price_model_beats_median_baseline(spark, sample_dir, tmp_path):
    predictions = learning.estimate_missing_prices(
        spark, sample_dir, out_dir=str(tmp_path)
    ).toPandas()
    assert (predictions.estimated_price > 0).all()
    priced = predictions[predictions.price > 0]
    holdout = priced[priced.held_out]
    log_mae, baseline_log_mae = (
        np.log(predicted / holdout.price).abs().mean()
        for predicted in (
            holdout.estimated_price,
            priced[~priced.held_out].price.median(),
        )
    )
    assert log_mae < 0.6 * baseline_log_mae
    assert read_evaluation_metrics(
        spark, tmp_path, "estimated_prices"
    ) == pytest.approx((log_mae, baseline_log_mae), 0.01)


def test_category_model_meets_accuracy_threshold(spark, sample_dir, tmp_path):
    predictions = learning.predict_categories(
        spark, sample_dir, out_dir=str(tmp_path)
    ).toPandas()
    assert predictions.predicted_category.isin(
        predictions[~predictions.held_out].category.dropna()
    ).all()
    holdout = predictions[predictions.held_out].dropna()
    accuracy = (holdout.predicted_category == holdout.category).mean()
    assert accuracy > 0.85
    assert read_evaluation_metrics(spark, tmp_path, "predicted_categories")[
        0
    ] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("predict", "name", "label", "other_value"),
    [
        (review_scores.predict_review_scores, "reviews", "note", 1.0),
        (prices.estimate_missing_prices, "produits", "price", 999.0),
        (categories.predict_categories, "produits", "categorie_1", "Unseen"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, predict, name, label, other_value
):
    original_df = read_table(spark, sample_dir, name)
    is_held_out = F.col(original_df.columns[0]) % 5 == 0
    relabelled_df = original_df.withColumn(
        label, F.when(is_held_out, other_value).otherwise(F.col(label))
    )
    before, after = (
        {row[0]: row[-1] for row in collect_tuples(predict(df))}
        for df in (original_df, relabelled_df)
    )
    assert before == after


def test_predictions_with_zero_or_one_training_label(spark):
    held_out_row = {"id_prod": 5, "uniq_id": "a", "price": 3.0, "categorie_1": "Games"}
    training_row = {"id_prod": 6, "uniq_id": "b", "price": 0.001, "categorie_1": "Toys"}
    for rows, price, category in (
        ([held_out_row], None, None),
        ([held_out_row, training_row], 0.01, "Toys"),
    ):
        products_df = table(spark, "produits", rows)
        assert {
            row[-1]
            for row in collect_tuples(prices.estimate_missing_prices(products_df))
        } == {price}
        assert {
            row[-1]
            for row in collect_tuples(categories.predict_categories(products_df))
        } == {category}
    reviews_df = table(
        spark, "reviews", [{"resume": "Fine", "note": 5.0}, {"resume": ""}]
    )
    assert {
        row[-1]
        for row in collect_tuples(review_scores.predict_review_scores(reviews_df))
    } == {3.0}


def test_review_scores_fall_back_to_mean_without_text(spark):
    rows = [
        {"review_id": review_id, "resume": "", "note": score}
        for review_id, score in ((1, 1.0), (2, 4.0))
    ]
    predictions_df = review_scores.predict_review_scores(table(spark, "reviews", rows))
    assert collect_tuples(predictions_df, "predicted_note") == [(2.5,), (2.5,)]


def check_recommendations(recommendations_df, data_dir):
    """Assert that each author's list is complete and excludes their training products.

    Return the hit rates of the model and the popularity baseline.
    """
    sql = f"""
        SELECT {trimmed_or_null("qui")} AS author, uniq_id
        FROM reviews WHERE author IS NOT NULL ORDER BY review_id"""
    history = defaultdict(list)
    for author, product in arrow_to_tuples(run_duckdb(data_dir, sql)):
        history[author].append(product)
    held_out = {
        author: reviewed[-1]
        for author, reviewed in history.items()
        if len(set(reviewed)) >= 3
    }
    training = {
        author: set(reviewed) - {held_out.get(author)}
        for author, reviewed in history.items()
    }
    reviewer_counts = Counter(
        product for products in training.values() for product in products
    )
    popular_products = sorted(
        reviewer_counts, key=lambda product: (-reviewer_counts[product], product)
    )

    rankings = defaultdict(dict)
    for author, position, product in collect_tuples(recommendations_df):
        rankings[author][product] = position
    hits = baseline_hits = 0
    for author, products in training.items():
        candidates = [
            product for product in popular_products if product not in products
        ]
        assert sorted(rankings[author].values()) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert rankings[author].keys() <= set(candidates)
        hits += held_out.get(author) in rankings[author]
        baseline_hits += held_out.get(author) in candidates[:10]
    assert rankings.keys() == training.keys()
    return hits / len(held_out), baseline_hits / len(held_out)


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    recommendations_df = learning.recommend_products(
        spark, sample_dir, out_dir=str(tmp_path)
    )
    hit_rate, baseline = check_recommendations(recommendations_df, sample_dir)
    assert hit_rate > 3 * baseline
    assert read_evaluation_metrics(spark, tmp_path, "recommendations") == pytest.approx(
        (hit_rate, baseline)
    )


def test_recommendation_lists_are_short_only_when_candidates_run_out(
    spark, awkward_dir, as_if_huge
):
    check_recommendations(learning.recommend_products(spark, awkward_dir), awkward_dir)


def test_segments_have_low_variance_and_do_not_depend_on_partitioning(
    spark, sample_dir
):
    sellers_df = learning.segment_sellers(spark, sample_dir)
    sql = """
        SELECT revendeur, count(DISTINCT uniq_id) AS n_products, avg(prix) AS mean_prix,
               avg(level) AS price_level
        FROM (SELECT *, prix / avg(prix) OVER (PARTITION BY uniq_id) AS level FROM vendeurs
              WHERE uniq_id IS NOT NULL AND prix > 0 AND revendeur <> '')
        GROUP BY revendeur"""
    assert_matches_sql(sellers_df.drop("segment"), sample_dir, sql)

    sellers_pdf = sellers_df.toPandas()
    log_features = np.log(sellers_pdf[list(segments.FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        sellers_pdf.segment
    ).transform("mean")
    assert set(sellers_pdf.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() < 0.5 * (scaled_features**2).to_numpy().sum()

    repartitioned_df = segments.segment_sellers(
        read_table(spark, sample_dir, "vendeurs").repartition(7)
    )
    columns = ("revendeur", "segment")
    assert dict(collect_tuples(repartitioned_df, *columns)) == dict(
        collect_tuples(sellers_df, *columns)
    )


def test_identical_sellers_share_a_segment(spark):
    offers = [{"uniq_id": "a", "revendeur": name, "prix": 0.1} for name in "xyz"]
    sellers_df = segments.segment_sellers(table(spark, "vendeurs", offers))
    assert len(set(collect_tuples(sellers_df, "segment"))) == 1


def test_topics_separate_question_types(spark, sample_dir, tmp_path):
    questions_df = read_table(spark, sample_dir, "questions")
    assignments_df = learning.question_topics(spark, sample_dir, out_dir=str(tmp_path))
    type_counts_by_topic = defaultdict(Counter)
    joined_df = assignments_df.join(questions_df, "question_id")
    for topic, conversation in collect_tuples(joined_df, "topic", "conversation"):
        question_type = re.search(
            "need|right for|Will it|like|included|$", conversation.split("//")[0]
        )[0]
        type_counts_by_topic[topic][question_type] += 1
    assert (
        sum(max(counts.values()) for counts in type_counts_by_topic.values())
        > 0.9 * questions_df.count()
    )
    summary = read_snapshot(spark, f"{tmp_path}/topics").collect()
    assert sum(row.n_exchanges for row in summary) == questions_df.count()
    assert any("battery" in (row.label or "") for row in summary)


def test_rare_words_determine_topic_with_large_vocabulary(spark):
    prefix_by_subject = {"battery charger": "b", "saddle pony": "s"}
    rare_phrases = {
        subject: [
            " ".join(f"{prefix}{n + offset}" for offset in range(4))
            for n in range(0, 8_000, 4)
        ]
        for subject, prefix in prefix_by_subject.items()
    }
    training_questions = [
        (subject, f"{subject} {phrase}?")
        for subject in rare_phrases
        for phrase in 2 * (rare_phrases[subject] + rare_phrases[subject][:-50])
    ]
    rare_questions = [
        (f"rare {subject}", f"{phrase}?")
        for subject in rare_phrases
        for phrase in rare_phrases[subject][-50:]
    ]
    rows = [
        {"uniq_id": subject, "conversation": text}
        for subject, text in training_questions + rare_questions
    ]
    assignments_df = topics.question_topics(table(spark, "questions", rows), n_topics=2)
    labelled_rows = collect_tuples(
        assignments_df.where("uniq_id LIKE 'rare%'"), "uniq_id", "label"
    )
    assert sum(subject.split()[1] in label for subject, label in labelled_rows) >= 98


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_similar_products_are_near_optimal_with_exact_cosine_scores(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tokens_sql = words("concat_ws(' ', product_name, description)")
    sql = f"SELECT uniq_id, {tokens_sql} FROM {CURRENT_PRODUCTS}"
    terms = dict(arrow_to_tuples(run_duckdb(data_dir, sql)))
    term_counts = pd.DataFrame(map(Counter, terms.values()), index=list(terms)).fillna(
        0
    )
    tfidf = term_counts * np.log(len(term_counts) / (term_counts > 0).sum())
    unit_vectors = tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0).fillna(0)
    similarities = unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors)))

    matches = (
        learning.similar_products(spark, data_dir).toPandas().sort_values("position")
    )
    exact_scores = [
        similarities.at[pair]
        for pair in zip(matches.uniq_id, matches.similar_id, strict=True)
    ]
    assert (
        matches.similarity.tolist() == pytest.approx(exact_scores)
        and min(exact_scores) > 0
    )
    assert sum(exact_scores) > 0.95 * np.sort(similarities)[:, -5:].sum()
    for _, group in matches.groupby("uniq_id"):
        assert (
            group.position.tolist() == [1, 2, 3, 4, 5][: len(group)]
            and group.similar_id.is_unique
        )
        assert group.similarity.is_monotonic_decreasing


def test_similar_products_are_near_optimal_on_larger_catalog(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    tokens_sql = words("concat_ws(' ', product_name, description)")
    sql = f"""
        WITH texts AS (SELECT uniq_id, {tokens_sql} AS terms FROM {CURRENT_PRODUCTS}),
        counts AS (
            SELECT uniq_id, word, count(*) AS n
            FROM (SELECT uniq_id, unnest(terms) AS word FROM texts) GROUP BY ALL),
        weights AS (
            SELECT *, n * ln((SELECT count(*) FROM texts) / count(*) OVER (PARTITION BY word)) AS w
            FROM counts),
        units AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY uniq_id)) AS u FROM weights)
        SELECT a.uniq_id, sum(a.u * b.u) AS cosine
        FROM units a JOIN units b ON a.word = b.word AND a.uniq_id != b.uniq_id
        WHERE a.uniq_id IN (SELECT uniq_id FROM texts ORDER BY md5(uniq_id) LIMIT 300)
        GROUP BY a.uniq_id, b.uniq_id
        QUALIFY row_number() OVER (PARTITION BY a.uniq_id ORDER BY cosine DESC) <= 5"""
    sampled_ids, top_scores = zip(
        *arrow_to_tuples(run_duckdb(data_dir, sql)), strict=True
    )
    matches = learning.similar_products(spark, data_dir).toPandas()
    assert (
        matches[matches.uniq_id.isin(sampled_ids)].similarity.sum() / sum(top_scores)
        > 0.98
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.predict_review_scores,
        learning.predict_categories,
        learning.estimate_missing_prices,
        learning.recommend_products,
        learning.similar_products,
        learning.segment_sellers,
        learning.question_topics,
    ],
)
def test_models_handle_empty_and_edge_case_tables(spark, empty_dir, awkward_dir, job):
    assert collect_tuples(job(spark, empty_dir)) == []
    assert collect_tuples(job(spark, awkward_dir))
