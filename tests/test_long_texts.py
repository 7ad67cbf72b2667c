"""Tests that very long text fields are processed without truncation. The text is synthetic."""

import json
import time

import pytest

from shelfmark.jobs import editing, loading, network, quality, querying, reports
from shelfmark.sources.snapshots import read_snapshot
from tests.helpers import assert_matches_sql, at, collect_tuples, write_tables
from tests.stated_results import REFERENCE_SQL_BY_JOB

N_WORDS = 150_000
LONG_TEXT = " ".join(f"é{i % 50_000}" for i in range(N_WORDS)) + ' "wooden" truck'
LONG_NAME = " ".join(f"w{i}" for i in range(2_000))
LOG_TIMESTAMPS = {"sent_at": at(0), "logged_at": at(0)}


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    product = {"manufacturer": "Acme", "description": LONG_TEXT}
    links = {
        "customers_who_bought_this_item_also_bought": LONG_TEXT.replace(" ", "|")
        + "|/b"
    }
    return write_tables(
        tmp_path_factory.mktemp("long"),
        catalog_raw=[
            {"uniq_id": "a", "customer_reviews": "T // 5.0 // 6 May 2020 |" * 50_000}
        ],
        produits=[
            {"uniq_id": "a", "product_name": LONG_NAME, **product, **links},
            {"uniq_id": "b", "product_name": LONG_NAME + " new", **product},
        ],
        reviews=[
            {"uniq_id": uniq_id, "note": 1.0, "commentaire": LONG_TEXT}
            for uniq_id in "abc"
        ],
        questions=[{"uniq_id": "a", "num_echange": 0, "conversation": LONG_TEXT}],
        product_edits=[
            {
                "route": "add",
                "body": json.dumps({"description": LONG_TEXT}),
                **LOG_TIMESTAMPS,
            }
        ],
        api_reads=[
            {"route": "search", "mot": term, **LOG_TIMESTAMPS}
            for term in ("truck", "é7%tr_ck")
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.build_reviews,
        editing.conform_products,
        querying.answer_search_requests,
        quality.copied_reviews,
        quality.match_relisted_products,
        reports.score_products_by_text,
        reports.complaint_terms,
        network.related_product_links,
    ],
)
def test_long_text_is_not_truncated(spark, long_dir, job):
    assert (
        assert_matches_sql(job(spark, long_dir), long_dir, REFERENCE_SQL_BY_JOB[job])
        > 0
    )


def test_phrase_counts_cover_entire_long_text(spark, tmp_path):
    review_text = LONG_TEXT + " well made" * 1_000
    data_dir = write_tables(tmp_path, reviews=[{"commentaire": review_text}])
    phrases = collect_tuples(
        reports.approx_frequent_review_phrases(spark, data_dir), "phrase", "n_total"
    )
    assert sorted(phrases) == [
        ("made well", N_WORDS + 2_001),
        ("well made", N_WORDS + 2_001),
    ]


@pytest.mark.parametrize(
    "body",
    ['{"description":"' + '6\\" toy ' * 250_000, "{" + "7" * 2_000_000 + ": 1}"],
    ids=["cut off among escaped quotes", "digits for a key"],
)
def test_long_malformed_body_is_quarantined_in_linear_time(spark, tmp_path, body):
    data_dir = write_tables(
        tmp_path, product_edits=[{"route": "add", "body": body, **LOG_TIMESTAMPS}]
    )
    start_time = time.monotonic()
    editing.conform_products(spark, data_dir, out_dir=data_dir)
    assert time.monotonic() - start_time < 60
    assert collect_tuples(read_snapshot(spark, f"{data_dir}/rejected_records")) == [
        (0, body, "body")
    ]
