"""Tests that search and pair matching return the same results as a brute-force comparison."""

import itertools
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfmark.operators import requests
from shelfmark.operators.relisting import match_relisted_products
from shelfmark.operators.sellers import seller_rivals
from shelfmark.operators.substring_search import match_searches
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    make_dataframe,
    count_plan_output_rows,
    count_shuffled_rows,
    table,
    collect_tuples,
)


def test_search_results_match_regex_reference(spark, at_any_scale):
    rng = random.Random(0)
    alphabet = [*"aab \n\\.[%_", "é", "\U0001f388"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(80)]
    search_terms = {"", "%", "__", "_" * 30, "%a" * 12 + "%z"}
    for text in texts:
        start = rng.randint(0, 20)
        search_terms.add(text[start : start + rng.randint(1, 14)])

    def search_with_regex(term, text):
        pattern = "".join(
            {"%": ".*", "_": "."}.get(char) or re.escape(char) for char in term
        )
        return re.search(pattern, text, re.DOTALL)

    matches_df = match_searches(
        make_dataframe(spark, "id int, body string", enumerate(texts)),
        make_dataframe(spark, "mot string", [(term,) for term in search_terms]),
        text="body",
        row_id="id",
    )
    expected = [
        (row_id, term)
        for row_id, text in enumerate(texts)
        for term in search_terms
        if search_with_regex(term, text)
    ]
    assert_same_rows(collect_tuples(matches_df, "id", "mot"), expected)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_finds_all_relisted_products_for_any_name_length(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(60)]
    token_sets = []
    for size in (1, 2, 3, 4, 5, 9, 10, 15, 20, 24, 35):
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(20):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 4))
            token_sets.append(
                {*sampled_tokens, *rng.sample(vocabulary, rng.choice([0, 0, 1, 2]))}
            )
    products = [
        {
            "uniq_id": f"{i:03d}",
            "manufacturer": "Acme",
            "product_name": " ".join(tokens),
        }
        for i, tokens in enumerate(token_sets)
    ]
    expected = [
        (f"{a:03d}", f"{b:03d}", jaccard)
        for a, b in itertools.combinations(range(len(token_sets)), 2)
        if (
            jaccard := len(token_sets[a] & token_sets[b])
            / len(token_sets[a] | token_sets[b])
        )
        >= threshold
    ]
    matches_df = match_relisted_products(table(spark, "produits", products), threshold)
    assert_same_rows(collect_tuples(matches_df), expected)


def test_hot_product_is_counted_without_generating_all_seller_pairs(spark):
    hot_offers = [("hit", f"s{i:06d}", 1.0 + i) for i in range(200_000)]
    offers = [
        *hot_offers,
        ("niche", "s000007", 9.0),
        ("niche", "s123456", 2.0),
        ("niche", "x", 1.0),
    ]
    rivals_df = seller_rivals(
        make_dataframe(spark, "uniq_id string, revendeur string, prix double", offers)
    )
    assert collect_tuples(rivals_df) == [("s000007", "s123456", 2, 1, 1)]


def test_grid_of_non_rival_sellers_does_not_cause_join_explosion(spark, stored_sizes):
    cells = list(itertools.product(range(120), repeat=2))
    offers = [
        (product, f"s{row} {col}", 1.0)
        for row, col in cells
        for product in (f"r{row}", f"c{col}")
    ]
    offers += [("r3", "twin", 0.5), ("c4", "twin", 2.0)]
    rivals_df = seller_rivals(
        make_dataframe(spark, "uniq_id string, revendeur string, prix double", offers)
    )
    assert collect_tuples(rivals_df) == [("s3 4", "twin", 2, 1, 1)]
    assert max(*stored_sizes, count_plan_output_rows(rivals_df, "Join")) <= len(offers)


def test_finds_all_rivals_for_small_and_large_sellers(spark, at_any_scale):
    rng = random.Random(0)
    prices = {
        f"s{i:03d}": {
            f"p{product}": float(rng.randint(1, 3))
            for product in rng.sample(range(max(8, n_products + 5)), n_products)
        }
        for i, n_products in enumerate(rng.choices([1, 2, 3, 5, 17, 30], k=90))
    }
    expected = []
    for (a, prices_a), (b, prices_b) in itertools.combinations(prices.items(), 2):
        diffs = [
            prices_b[product] - prices_a[product]
            for product in prices_a.keys() & prices_b.keys()
        ]
        if len(diffs) >= 2:
            expected.append(
                (a, b, len(diffs), sum(d > 0 for d in diffs), sum(d < 0 for d in diffs))
            )
    offers = [
        (product, seller, price)
        for seller in prices
        for product, price in prices[seller].items()
    ]
    rivals_df = seller_rivals(
        make_dataframe(spark, "uniq_id string, revendeur string, prix double", offers)
    )
    assert_same_rows(collect_tuples(rivals_df), expected)


def test_seller_pairs_sharing_one_low_fanout_product_are_shuffled_once(spark):
    cells = list(map("".join, itertools.product("abc", repeat=5)))
    offers = [
        (f"{cell[:n]}*{cell[n + 1 :]}", cell, 1.0) for cell in cells for n in range(5)
    ]
    offers += [("*aaaa", "twin", 0.5), ("a*aaa", "twin", 2.0)]
    offers_df = make_dataframe(
        spark, "uniq_id string, revendeur string, prix double", offers
    )
    with configured(spark, NO_BROADCAST_CONF):
        rivals_df = seller_rivals(offers_df)
        assert collect_tuples(rivals_df) == [("aaaaa", "twin", 2, 1, 1)]
    # There are as many pairs as offers, and each offer is shuffled on both sides of the join.
    assert count_shuffled_rows(rivals_df) < 3.1 * len(offers)


def test_stored_prices_are_partitioned_by_product(spark, own_shared_dir):
    offers = [
        (f"p{product}", f"s{seller}", 1.0)
        for product in range(40)
        for seller in range(5)
    ]
    offers_df = make_dataframe(
        spark, "uniq_id string, revendeur string, prix double", offers
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert seller_rivals(offers_df).count() == 10
    files = map(pq.read_table, own_shared_dir.rglob("part-*.parquet"))
    products_per_file = [
        file["uniq_id"].unique() for file in files if "uniq_id" in file.column_names
    ]
    assert len(products_per_file) > 1 and sum(map(len, products_per_file)) == 40


def test_rival_pair_counts_combine_low_fanout_and_hot_products(spark):
    small_seller_offers = [
        (product, seller, 2.0)
        for seller in "ace"
        for product in ("quiet", "hit", "other hit")
    ]
    large_seller_offers = [
        (product, seller, 1.0)
        for seller in "bd"
        for product in ("quiet", "hit", "other hit")
    ]
    large_seller_offers += [
        (f"p{n}", seller, 1.0) for seller in "bd" for n in range(20)
    ]
    hot_offers = [
        (product, f"{product} {n}", 1.0)
        for product in ("hit", "other hit")
        for n in range(20)
    ]
    offers_df = make_dataframe(
        spark,
        "uniq_id string, revendeur string, prix double",
        small_seller_offers + large_seller_offers + hot_offers,
    )
    expected = [(a, b, 3, 0, 3) for a, b in ("ab", "ad", "cd")]
    expected += [(a, b, 3, 3, 0) for a, b in ("bc", "be", "de")]
    expected += [(a, b, 3, 0, 0) for a, b in ("ac", "ae", "ce")]
    assert_same_rows(
        collect_tuples(seller_rivals(offers_df)), [*expected, ("b", "d", 23, 0, 0)]
    )


def test_rivals_are_exact_with_skewed_duplicate_and_invalid_offers(spark, at_any_scale):
    rng = random.Random(0)
    sellers = [f"{prefix}{i}" for prefix in "aZ é\uffff\U0001f388" for i in range(20)]
    seller_counts = {
        "hit": 70,
        "": 40,
        "seller": 17,
        "steady": 16,
        **{f"p{n}": 3 for n in range(90)},
    }
    offers = [
        (product, seller, float(rng.randint(1, 3)))
        for product, n_sellers in seller_counts.items()
        for seller in rng.sample(sellers, n_sellers)
        for _ in range(rng.randint(1, 3))
    ]
    prices = {seller: {} for seller in sorted(sellers)}
    for product, seller, price in offers:
        prices[seller][product] = min(price, prices[seller].get(product, price))
    expected = []
    for (a, prices_a), (b, prices_b) in itertools.combinations(prices.items(), 2):
        diffs = [
            prices_b[product] - prices_a[product]
            for product in prices_a.keys() & prices_b.keys()
        ]
        if len(diffs) >= 2:
            expected.append(
                (a, b, len(diffs), sum(d > 0 for d in diffs), sum(d < 0 for d in diffs))
            )
    offers += [(None, seller, 1.0) for seller in sellers]
    offers += [
        (product, seller, 1.0) for product in seller_counts for seller in (None, "")
    ]
    offers += [
        ("hit", seller, price) for seller in sellers for price in (None, 0.0, -1.0)
    ]
    rivals_df = seller_rivals(
        make_dataframe(spark, "uniq_id string, revendeur string, prix double", offers)
    )
    assert_same_rows(collect_tuples(rivals_df), expected)


def test_search_stops_early_once_limit_is_reached(spark, monkeypatch):
    match_counts = Counter()
    original_match = requests.match_searches

    def count_matches(*args, **kwargs):
        match_counts.update(
            dict(collect_tuples(original_match(*args, **kwargs).groupBy("mot").count()))
        )
        return original_match(*args, **kwargs)

    monkeypatch.setattr(requests, "match_searches", count_matches)
    questions = [
        {"uniq_id": f"{n:05d}", "conversation": f"is it {n}?"} for n in range(30_000)
    ]
    request_params = [
        ("", "3"),
        ("__", "3"),
        ("it", "3"),
        ("29999", "3"),
        ("77", "999999999"),
    ]
    reads_df = table(
        spark,
        "api_reads",
        [
            {"route": "search", "mot": term, "nb": limit}
            for term, limit in request_params
        ],
    )
    results_df = requests.answer_search_requests(
        reads_df, table(spark, "questions", questions)
    )
    expected = [[0, 1, 2]] * 3 + [
        [29_999],
        [n for n in range(30_000) if "77" in str(n)],
    ]
    assert sorted(
        collect_tuples(results_df, "request_id", "position", "question_id")
    ) == [
        (request_id, *result)
        for request_id, ids in enumerate(expected)
        for result in enumerate(ids, 1)
    ]
    assert max(match_counts.values()) < 4_000


def test_large_limit_does_not_inflate_intermediate_results_of_other_requests(
    spark, stored_sizes
):
    offers = [
        {"uniq_id": f"{n:04d}", "prix": price}
        for n in range(2_000)
        for price in (0.0, n)
    ]
    request_params = [
        *((str(n), "5") for n in range(0, 2_000, 4)),
        ("1000", "999999999"),
    ]
    read_requests = [
        {"route": "spread", "ecart": threshold, "nb": limit}
        for threshold, limit in request_params
    ]
    reads_df = table(spark, "api_reads", read_requests)
    results_df = requests.answer_spread_requests(
        reads_df, table(spark, "vendeurs", offers)
    )
    assert results_df.count() == 499 * 5 + 3 + 999
    assert max(stored_sizes) <= 2_500
