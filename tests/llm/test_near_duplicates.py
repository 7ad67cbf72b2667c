"""Test near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.llm import grouping, jobs, superminhash
from shelfmark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfmark.llm.tasks import mix64
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, generate_text, make_near_duplicate


def make_shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def find_groups_brute_force(texts, n_words):
    shingle_sets = {
        doc_id: make_shingles(text, n_words) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2):
        if 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b), 1):
            n_shared = len(set_a & set_b)
            if 5 * n_shared >= 4 * (len(set_a) + len(set_b) - n_shared):
                groups.update(
                    dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
                )
    return [
        (a, len(shingle_sets[a]), min(groups[a]), a == min(groups[a]))
        for a in sorted(texts)
    ]


def compute_reference_signature(elements, n_slots):
    signature = [2**64] * n_slots
    for element in elements.tolist():
        slots = list(range(n_slots))
        states = [(element + (rank + 1) * 0x9E3779B97F4A7C15) % 2**64 for rank in slots]
        for rank, hash_value in enumerate(mix64(np.array(states, np.uint64)).tolist()):
            swap_index = rank + ((hash_value >> 32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | hash_value % 2**32
            )
    return signature


@pytest.mark.parametrize("n_words", [1, 2, 5])
def test_shingle_sets(n_words):
    texts = [
        "",
        " \n",
        "One",
        "a b",
        "A\x0bb\x0c a  B\r",
        "É é É",
        "a\xa0b\x1ca",
        generate_text(99, 1),
    ]
    shingle_sets = superminhash.shingle_sets(pa.array(texts), n_words)
    for (a, set_a), (b, set_b) in itertools.product(
        zip(texts, shingle_sets, strict=True), repeat=2
    ):
        assert len(np.intersect1d(set_a, set_b)) == len(
            make_shingles(a, n_words) & make_shingles(b, n_words)
        )


def test_early_termination_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 100)
    rng = np.random.default_rng(0)
    shingle_sets = [
        rng.integers(0, 2**64, size, np.uint64) for size in (1, 2, 30, 400, 3)
    ]
    expected = [compute_reference_signature(shingles, 24) for shingles in shingle_sets]
    assert superminhash.compute_signatures(shingle_sets, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**64, (2_000, 60), np.uint64)
    overlapping_sets = list(unions[:, :45]), list(unions[:, 15:])
    signatures_a, signatures_b = (
        superminhash.compute_signatures(sets, 128) for sets in overlapping_sets
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_union_find_merges_long_shuffled_chain():
    chain = np.random.default_rng(0).permutation(5_000)
    roots = grouping.union_find(5_002, chain[:-1], chain[1:])
    assert roots.tolist() == [0] * 5_000 + [5_000, 5_001]


def test_groups_dense_clusters_chains_and_borderline_pairs(spark, at_any_scale):
    base_text = generate_text(120, "crowd")
    rng = random.Random(3)
    cluster = [
        make_near_duplicate(base_text, rng.choice([0, 1, 2, 6, 7, 8, 9]), n)
        for n in range(90)
    ]
    words = generate_text(400, "chain").split()
    passage = generate_text(60, "passage")
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    overlapping = [
        f"{passage} {generate_text(rng.randint(4, 25), seed)}" for seed in range(60)
    ]
    borderline = [" ".join(map(str, range(n))) for n in (81, 101, 127)]
    texts = [
        *cluster,
        *chain,
        *overlapping,
        *borderline,
        None,
        "",
        "",
        "Word",
        "word",
        "a b a b",
        "b a b",
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts).repartition(3), SimilarityConfig(n_words=2)
    )
    assert sorted(collect_tuples(groups_df)) == find_groups_brute_force(
        dict(enumerate(texts)), 2
    )


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = find_groups_brute_force({doc["doc_id"]: doc["text"] for doc in docs}, 2)
    assert (
        sorted(collect_tuples(jobs.group_near_duplicates(spark, sample_dir)))
        == expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    rows = [
        *[
            (4, first, None, "a"),
            (4, first, None, "a"),
            (9, first.upper()),
            (None, first),
        ],
        *[(7, second), (5, make_near_duplicate(second, 1, 0)), (4, third)],
        *[(None, "same"), (None, "same"), (1, ""), (1, ""), (2, None)],
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    expected = [rows[index][:2] for index in (0, 5, 6, 7, 9, 10, 11)]
    assert sorted(
        collect_tuples(deduplicated_df, "doc_id", "text"), key=repr
    ) == sorted(expected, key=repr)
