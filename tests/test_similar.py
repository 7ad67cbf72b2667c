"""Test that similarity search bounds intermediate rows and expands to meet its quality target."""

import random

import numpy as np
import pytest

from shelfmark.models.similar import similar_products
from tests.helpers import LARGE_SCALE_CONF, configured, table, collect_tuples


def make_synthetic_catalog(spark, n_products):
    """Return products with random eight-word names and their cosine similarity matrix.

    The diagonal is zeroed to exclude self-matches.
    """
    rng = random.Random(0)
    frequencies = [1 / rank for rank in range(1, 101)]
    documents = [rng.choices(range(100), frequencies, k=8) for _ in range(n_products)]
    term_counts = np.array(
        [np.bincount(document, minlength=100) for document in documents]
    )
    tfidf = term_counts * np.log(
        n_products / np.maximum((term_counts > 0).sum(axis=0), 1)
    )
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    rows = [
        {
            "uniq_id": f"{n:04}",
            "product_name": " ".join(f"w{word}" for word in document),
        }
        for n, document in enumerate(documents)
    ]
    return table(spark, "produits", rows), unit_vectors @ unit_vectors.T * (
        1 - np.eye(n_products)
    )


def test_common_words_do_not_inflate_materialized_row_counts(spark, stored_sizes):
    products_df, similarities = make_synthetic_catalog(spark, 600)
    scores = collect_tuples(similar_products(products_df), "similarity")
    assert np.sum(scores) > 0.98 * np.sort(similarities)[:, -5:].sum()
    assert max(stored_sizes) <= 8 * 600


def test_search_expands_to_exact_result_with_small_tiles(spark):
    products_df, similarities = make_synthetic_catalog(spark, 120)
    with configured(spark, LARGE_SCALE_CONF):
        matches = collect_tuples(
            similar_products(products_df, 2, n_words=2, depth=30, target_share=1.0)
        )
    ranked_scores = np.sort(similarities)[:, ::-1]
    assert (
        len({(product_id, similar_id) for product_id, _, similar_id, _ in matches})
        == len(matches)
        == 2 * 120
    )
    for product_id, position, similar_id, similarity in matches:
        assert similarity == pytest.approx(
            similarities[int(product_id), int(similar_id)]
        )
        assert similarity == pytest.approx(ranked_scores[int(product_id), position - 1])
