"""Bucket boundaries are optimal, and batches cover each token once within the token budget."""

import itertools
import random

import numpy as np
import pytest

from shelfmark.llm import jobs, packing
from tests.helpers import make_dataframe, collect_tuples

SCHEMA = "doc_id bigint, n_tokens bigint"


def count_padded_tokens(lengths, counts, bounds):
    return int((np.array(bounds)[np.searchsorted(bounds, lengths)] * counts).sum())


@pytest.mark.parametrize("seed", range(20))
def test_optimal_boundaries_minimise_padding(seed):
    rng = np.random.default_rng(seed)
    lengths = np.unique(rng.integers(1, 60, rng.integers(1, 12)))
    counts = rng.integers(1, 30, len(lengths))
    n_buckets = int(rng.integers(1, 6))
    bounds = packing.optimal_boundaries(lengths, counts, n_buckets)
    candidates = itertools.combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    min_padded_tokens = min(
        count_padded_tokens(lengths, counts, [*inner_bounds, lengths[-1]])
        for inner_bounds in candidates
    )
    assert (
        len(bounds) <= n_buckets
        and count_padded_tokens(lengths, counts, bounds) == min_padded_tokens
    )


def test_batches_are_full_and_cover_each_token_once(spark, at_any_scale):
    rng = random.Random(2)
    lengths = {index: rng.choice([17, rng.randint(1, 250)]) for index in range(600)}
    docs = make_dataframe(spark, SCHEMA, lengths.items())
    plan = packing.bucket_batches(
        docs, n_buckets=4, max_length=100, token_budget=350
    ).toPandas()

    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == lengths
    assert (plan.token_start == 100 * plan.piece).all()
    assert (plan.n_tokens <= plan.padded_length).all()
    sizes, counts = np.unique(plan.n_tokens, return_counts=True)
    optimal_bounds = packing.optimal_boundaries(sizes, counts, 4)
    assert plan.padded_length.sum() == count_padded_tokens(
        sizes, counts, optimal_bounds
    )
    assert sorted(plan.batch_id.unique()) == list(range(plan.batch_id.nunique()))
    last_batch_ids = set(plan.groupby("bucket").batch_id.max())
    for batch_id, batch in plan.groupby("batch_id"):
        (padded_length,) = batch.padded_length.unique()
        assert (
            sorted(batch.slot) == list(range(len(batch)))
            and len(batch) * padded_length <= 350
        )
        assert len(batch) == 350 // padded_length or batch_id in last_batch_ids


def test_assigns_slots_to_rows_without_tokens_or_id(spark):
    docs = make_dataframe(
        spark, SCHEMA, [(1, None), (2, 0), (3, -4), (None, 5), (None, 5)]
    )
    plan = packing.bucket_batches(docs)
    assert sorted(
        collect_tuples(plan, "n_tokens", "padded_length", "batch_id", "slot")
    ) == [
        *((0, 1, 0, slot) for slot in range(3)),
        *((5, 5, 1, slot) for slot in range(2)),
    ]


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="token_budget"):
        packing.bucket_batches(
            make_dataframe(spark, SCHEMA, []), max_length=10, token_budget=9
        )


def test_sample_documents_have_low_padding_overhead(spark, sample_dir):
    plan = jobs.batch_by_length(spark, sample_dir).toPandas()
    assert (
        plan.doc_id.nunique()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert plan.n_tokens.sum() / plan.padded_length.sum() > 0.9
