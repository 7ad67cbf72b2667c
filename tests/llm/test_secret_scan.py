"""Secrets are detected by pattern matching and randomness tests. All credentials here are fake."""

import random
import string
import tracemalloc
from hashlib import sha256
from itertools import product, starmap

import numpy as np
import pytest

from shelfmark.llm import jobs, jobs_sql, randomness, secret_scan
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, generate_text, write_corpus
from tests.llm.stated import assert_matches_corpus_sql

HEX = "9f86d081884c7d659a2feaa0c55ad015"
LONG_NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/lib/python3/site-packages",
    "this_is_a_rather_long_function_name",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0" * 30 + "A",
    "-" * 80,
]


def random_token(encoding, length, seed):
    return "".join(
        random.Random(seed).choices("".join(randomness.ENCODINGS[encoding]), k=length)
    )


@pytest.mark.parametrize(
    ("statistic", "freedom", "tail"),
    [
        (3.841, 1, 0.05),
        (9.210, 2, 0.01),
        (24.996, 15, 0.05),
        (92.010, 63, 0.01),
        (1e6, 61, 0),
    ],
)
def test_chi_squared_tail_matches_reference_values(statistic, freedom, tail):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        tail, abs=1e-4
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_infers_encoding_and_rarely_rejects_random_tokens(encoding):
    assert randomness.infer_encoding(random_token(encoding, 500, 0)) == encoding
    p_values = np.array(
        [
            randomness.assess_randomness(random_token(encoding, 40, n)).p_value
            for n in range(2_000)
        ]
    )
    assert (p_values <= 0.01).mean() < 0.025 and (p_values <= 0.1).mean() < 0.13


def test_randomness_tests_detect_complementary_patterns():
    ascending = list(range(16)) * 2
    assert randomness.serial_correlation_p_value(sorted(ascending), 16) < 1e-6
    assert (
        randomness.runs_p_value(
            [value for low in range(8) for value in (low, low + 8)] * 2, 16
        )
        < 1e-6
    )
    assert randomness.assess_randomness(string.hexdigits[:16] * 4).p_value < 1e-6
    assert (
        randomness.assess_randomness(
            "".join(random.Random(0).choices("1c", k=40))
        ).p_value
        < 1e-6
    )


def test_peak_memory_is_bounded_for_large_base64_token():
    token = random_token("base64", 500_000, 0)
    tracemalloc.start()
    result, (_, peak_bytes) = (
        randomness.assess_randomness(token),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert result.p_value > 0.01 and peak_bytes < 8 * len(token)


def test_cutoffs_equal_benjamini_hochberg_over_distinct_tokens(spark):
    words = [generate_text(20, seed).replace(" ", "")[:24] for seed in range(300)]
    tokens = words + [random_token("base62", 24, seed) for seed in range(100)]
    p_values = np.sort(
        [randomness.assess_randomness(token).p_value for token in tokens]
    )
    n_rejected = np.flatnonzero(p_values <= 0.05 * np.arange(1, 401) / 400).max() + 1
    docs = make_documents_df(
        spark, [" ".join(tokens), *[tokens[-1]] * 500, random_token("base62", 99, 0)]
    )
    [cutoff] = secret_scan.fit_cutoffs(docs, 0.05).values()
    assert cutoff == pytest.approx(0.05 * n_rejected / 400, rel=0.01)


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    encodings = ["hex_upper", "base32", "base36", "base62", "base64", "base64url"]
    keys = list(starmap(random_token, product(encodings, (26, 64), range(25))))
    docs = make_documents_df(
        spark, [f"see {token}, then" for token in keys + LONG_NON_SECRETS]
    )
    detected_spans = [row.secrets for row in secret_scan.find_secrets(docs).collect()]
    assert not any(detected_spans[len(keys) :])
    expected_spans = [[("random", 4, 4 + len(key), 4)] for key in keys]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    detected_spans, expected_spans, strict=False
                )
            ]
        )
        > 0.97
    )


def test_detects_keys_after_prefix_or_inside_path(spark):
    templates = [
        "shop-live-{}",
        "https://hooks.example/services/orders/{}/status",
        "build_key_{}_old",
    ]
    keys = [
        random_token(*args) for args in product(["base36", "base32"], [32], range(20))
    ]
    secret_cases = [
        (template.format(key), key) for template, key in product(templates, keys)
    ]
    benign_texts = [
        template.format(word)
        for template, word in product(templates, LONG_NON_SECRETS[:2])
    ]
    redacted = secret_scan.redact_secrets(
        make_documents_df(spark, [text for text, _ in secret_cases] + benign_texts)
    )
    texts = [row.text for row in redacted.orderBy("doc_id").collect()]
    assert texts[len(secret_cases) :] == benign_texts
    assert (
        np.mean(
            [
                key not in text
                for text, (_, key) in zip(texts, secret_cases, strict=False)
            ]
        )
        > 0.97
    )


def test_patterns_are_reported_with_code_point_offsets(spark, tmp_path):
    cases = {
        f"🙂 Api_Key\": '{HEX}'": "assign:2:45,hex:13:45",
        "password=1234567 passwd = 12345678": "assign:17:34",
        "token=secret:abcdefgh": "",
        "\N{LATIN SMALL LETTER LONG S}ecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh": "",
        "token\t=abcdefgh": "",
        "xAKIA12345678901 AKIA123456789012": "access:17:33",
        f"{'a' * 31} {'a' * 32}": "hex:32:64",
        None: "",
    }
    scan_df = jobs.scan_secrets(spark, write_corpus(tmp_path, list(cases))).orderBy(
        "doc_id"
    )
    assert collect_tuples(scan_df.drop("doc_id")) == [
        (
            *map(spans.count, secret_scan.PATTERN_KINDS),
            sha256(spans.encode()).hexdigest(),
            spans,
        )
        for spans in cases.values()
    ]


def test_redacts_only_secret_values(spark):
    texts = [
        f'é token = "{HEX}" and {random_token("base62", 40, 1)}.',
        "nothing here",
        None,
    ]
    assert collect_tuples(
        secret_scan.redact_secrets(make_documents_df(spark, texts)), "text"
    ) == [
        ('é token = "[REDACTED]" and [REDACTED].',),
        ("nothing here",),
        (None,),
    ]


def test_sample_secret_counts_match_reference_sql(spark, sample_dir):
    scan_df = jobs.scan_secrets(spark, sample_dir)
    counts = scan_df.drop("base_sha256", "spans")
    assert_matches_corpus_sql(counts, sample_dir, jobs_sql.SECRET_COUNTS)
    assert scan_df.filter("spans LIKE '%random%'").count() == 0
