"""Test language identification on held-out texts and rejection of unknown languages."""

import random

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jobs, language
from tests.helpers import collect_tuples
from tests.llm.corpus import SYLLABLES, make_documents_df, generate_text, write_corpus


def make_labelled_rows(languages, seeds, n_words=60):
    texts = [
        (generate_text(n_words, seed, lang), lang)
        for lang in languages
        for seed in seeds
    ]
    return [(index, *row) for index, row in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        make_documents_df(spark, make_labelled_rows(["aa", "bb"], range(40)))
    )


@pytest.mark.parametrize("n_words", [2, 60, 5_000])
def test_identifies_and_accepts_unseen_texts_of_any_length(spark, model, n_words):
    docs_df = make_documents_df(
        spark, make_labelled_rows(["aa", "bb"], range(100, 120), n_words)
    )
    for row in language.identify_language(docs_df, model).collect():
        assert row.lang_pred == row.lang and 0 < row.score <= 1 and not row.rejected


def test_unknown_languages_and_noise_are_rejected(spark, model):
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz   ", k=3_000))
    docs_df = make_documents_df(
        spark, [generate_text(200, 0, "cc"), noise, None, "", "12 + 34 = 46 🙂"]
    )
    rows = collect_tuples(
        language.identify_language(docs_df, model), "lang_pred", "score", "rejected"
    )
    assert all(lang in ("aa", "bb") and rejected for lang, _, rejected in rows[:2])
    assert rows[2:] == [("und", 0.0, True)] * 3
    assert language.drop_rejected(docs_df, model).count() == 0


def test_prediction_uses_full_text(spark, model):
    docs_df = make_documents_df(
        spark, [f"{generate_text(3_000, 0, 'aa')} {generate_text(20_000, 0, 'bb')}"]
    )
    assert language.identify_language(docs_df, model).first().lang_pred == "bb"


def test_multiple_centroids_improve_score_for_language_with_two_scripts(spark):
    rows = [
        (*row[:2], row[2].replace("cc", "aa"))
        for row in make_labelled_rows(SYLLABLES, range(30))
    ]
    docs_df = make_documents_df(spark, rows)
    scores = {}
    for n_centroids in (1, 4):
        model = language.fit_language_model(docs_df, n_centroids=n_centroids)
        predictions_df = language.identify_language(docs_df, model).where("lang = 'aa'")
        scores[n_centroids] = predictions_df.agg(F.avg("score")).first()[0]
    assert scores[4] > 1.3 * scores[1]


def test_duplicates_and_row_order_do_not_change_the_model(spark):
    rows = make_labelled_rows(["aa", "bb"], range(60))
    baseline_model, model_with_duplicates = (
        language.fit_language_model(
            make_documents_df(spark, training_rows), texts_per_language=20
        )
        for training_rows in (rows, rows[::-1] + rows[:3] * 100)
    )
    assert baseline_model.centroids == pytest.approx(model_with_duplicates.centroids)


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs_df = make_documents_df(spark, ["some words", "123"])
    predictions_df = language.identify_language(
        docs_df, language.fit_language_model(docs_df)
    )
    assert collect_tuples(predictions_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs_df = make_documents_df(spark, make_labelled_rows(["aa", "bb"], range(30)))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "secret").otherwise(F.col("lang"))
    )
    predictions_df = jobs.identify_languages(
        spark, write_corpus(tmp_path, collect_tuples(masked_df))
    )
    assert sorted(
        collect_tuples(predictions_df, "doc_id", "lang_pred")
    ) == collect_tuples(docs_df, "doc_id", "lang")


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        jobs.identify_languages(spark, sample_dir).join(docs_df, "doc_id").toPandas()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.rejected.mean() < 0.01
