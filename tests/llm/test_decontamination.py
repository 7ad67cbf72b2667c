"""Test that edited benchmark items are detected at the target recall and verified exactly."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.llm import decontamination, jobs
from shelfmark.llm.cgk import HashTable, Walk
from shelfmark.llm.decontamination import (
    CROWDING_THRESHOLD,
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
)
from shelfmark.llm.edit_distance import closest_part, find_approximate_matches
from tests.helpers import collect_tuples
from tests.llm.corpus import make_benchmark_table, make_documents_df, generate_text


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for a in source:
        prev_row, row = row, [row[0] + 1]
        for index, b in enumerate(target):
            row.append(
                min(prev_row[index] + (a != b), prev_row[index + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def add_typos(text, rng, n_typos=None):
    for _ in range(n_typos or len(text) // 10):
        pos = rng.randrange(len(text))
        letter = rng.choice("qxz")
        text = (
            text[:pos] + rng.choice(["", letter, letter + text[pos]]) + text[pos + 1 :]
        )
    return text


def collect_leaks(spark, texts, items, **options):
    benchmark_df = spark.createDataFrame(make_benchmark_table(items))
    return sorted(
        collect_tuples(
            find_leaks(
                make_documents_df(spark, texts), benchmark_df, MatchConfig(**options)
            )
        )
    )


def find_leaked_item_ids(texts, items):
    leaks_per_text = BenchmarkIndex(make_benchmark_table(items), MatchConfig()).search(
        pa.array(texts)
    )
    return [[leak[0] for leak in text_leaks] for text_leaks in leaks_per_text]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=7), st.text("abc", max_size=10))
def test_closest_substring_matches_brute_force(pattern, text):
    spans = [
        (start, end) for end in range(len(text) + 1) for start in range(end, -1, -1)
    ]
    start, end = min(spans, key=lambda span: edit_distance(pattern, text[slice(*span)]))
    assert closest_part(pattern, text) == (
        edit_distance(pattern, text[start:end]),
        start,
        end,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("a é", min_size=1, max_size=20), st.integers(0, 5)),
        min_size=1,
    ),
    st.text("a é", min_size=1, max_size=150),
)
def test_multi_pattern_search_matches_single_pattern_search(cases, text):
    patterns, max_edits = zip(*cases, strict=True)
    sections = find_approximate_matches(patterns, np.array(max_edits), text)
    is_match = [closest_part(pattern, text)[0] <= edits for pattern, edits in cases]
    assert {index for _, matches in sections for index in matches} == set(
        np.flatnonzero(is_match)
    )


@pytest.mark.parametrize("width", [16, 64, 300])
def test_lookup_table_walk_matches_stepwise_walk(width):
    rng = np.random.default_rng(width)
    walk = Walk.random(width, 10, rng)
    data = rng.integers(0, 256, 2_000, np.uint8)
    bits = walk.symbol_bits(data)
    positions = np.arange(0, 900, 7)
    _, ends, _ = walk.keys(data, positions)
    for step_bit in walk.step_bits:
        positions = positions + (bits[positions] ^ bool(step_bit))
    assert ends.tolist() == positions.tolist()


@pytest.mark.parametrize("n_words", [6, 12, 40])
def test_recall_at_max_edit_distance(spark, n_words):
    items = [generate_text(n_words, seed) for seed in range(50)]
    rng = random.Random(0)
    expected_leaks = {
        index: index % 50 for index in range(400) if len(items[index % 50]) >= 24
    }
    contaminated_rows = [
        (
            doc_id,
            f"{generate_text(30, -doc_id - 1)} {add_typos(items[item_id], rng)} end",
        )
        for doc_id, item_id in expected_leaks.items()
    ]
    clean_rows = [
        (1_000 + seed, generate_text(300, f"clean {seed}")) for seed in range(100)
    ]
    detected_leaks = {
        row[:2] for row in collect_leaks(spark, contaminated_rows + clean_rows, items)
    }
    assert detected_leaks <= expected_leaks.items()
    assert len(detected_leaks) >= 0.93 * len(expected_leaks)


@pytest.mark.parametrize("space", [" ", ""])
def test_recall_for_short_items_among_many_long_items(space):
    # The items and their corrupted copies are synthetic test data.
    short_items = [
        generate_text(40, f"short {seed}").replace(" ", space)[:100].strip()
        for seed in range(8)
    ]
    items = short_items + [generate_text(190, seed) for seed in range(300)]
    rng = random.Random(0)
    leaked_ids = find_leaked_item_ids(
        [add_typos(item, rng) for item in short_items * 100], items
    )
    assert (
        np.mean([index % 8 in item_ids for index, item_ids in enumerate(leaked_ids)])
        >= 0.95
    )


def test_candidate_count_is_bounded_when_items_share_an_instruction(monkeypatch):
    verified_items = []

    def closest_part_spy(item, segment):
        verified_items.append(item)
        return closest_part(item, segment)

    monkeypatch.setattr(decontamination, "closest_part", closest_part_spy)
    texts = [
        f"{generate_text(20, 'instruction')} {generate_text(25, seed)}"
        for seed in range(520)
    ]
    assert find_leaked_item_ids(texts[500:], texts[:500]) == [[]] * 20
    assert len(verified_items) <= 20 * CROWDING_THRESHOLD


@pytest.mark.parametrize("n_words", [6, 12, 40])
def test_recall_for_items_with_shared_prefix_and_suffix(n_words):
    prefix = generate_text(15, "instruction")
    suffix = generate_text(8, "answer")
    rng = random.Random(0)
    items = [f"{prefix} {generate_text(n_words, seed)} {suffix}" for seed in range(150)]
    leaked_ids = find_leaked_item_ids(
        items + [add_typos(item, rng) for item in items], items
    )
    is_detected = [index % 150 in item_ids for index, item_ids in enumerate(leaked_ids)]
    assert all(is_detected[:150]) and np.mean(is_detected[150:]) >= 0.93


@pytest.mark.parametrize("lang", ["aa", "cc"])
def test_detects_leaks_with_all_edits_outside_shared_instruction(lang):
    # The items and their corrupted copies are synthetic test data.
    instruction = generate_text(32, "instruction", lang)
    rng = random.Random(0)
    questions = [generate_text(16, seed, lang) for seed in range(100)]
    items = [f"{instruction} {question}" for question in questions]
    copies = [
        f"{instruction} {add_typos(question, rng, len(item) // 10)}"
        for question, item in zip(questions, items, strict=True)
    ]
    assert all(
        index in item_ids
        for index, item_ids in enumerate(find_leaked_item_ids(copies, items))
    )


def test_shared_passage_matches_all_near_identical_items():
    passage = generate_text(40, "passage")
    items = [f"{passage} {number}" for number in range(3 * CROWDING_THRESHOLD)]
    assert find_leaked_item_ids([passage], items) == [list(range(len(items)))]


def test_repetitive_item_is_indexed_twice_and_still_detected():
    data = np.frombuffer(b"0 " * 500, np.uint8)
    starts = np.arange(0, 400, 2)
    walk = Walk.random(16, 10, np.random.default_rng(0))
    table = HashTable(walk, data, starts, np.full(200, 400))
    assert [len(indexed) for _, indexed in table.collisions(data, starts[:1])] == [2]
    assert find_leaked_item_ids(
        ["0 " * 200_000, "0 " * 95, "0 " * 80], ["0 " * 100]
    ) == [[0], [0], []]


def test_reports_every_span_when_text_contains_entire_benchmark(spark):
    items = [generate_text(15, seed, "bb") for seed in range(1_000)]
    text = " -- 🙂 \n".join(items)
    assert [
        text[start:end] for *_, start, end in collect_leaks(spark, [text], items)
    ] == items


def test_distance_and_span_refer_to_the_original_text(spark):
    item = "Wie groß ist die Fläche eines Kreises, dessen Radius genau sieben Meter beträgt?"
    copy = "WIE  GROß ist -- die Fläche eines\nKreises; dessen Radius genau siben Meter beträgt"
    text = f"İ 🙂 ... {copy}!! And again: {item.replace('Meter', 'Feet')}"
    [(_, _, distance, start, end)] = collect_leaks(spark, [text], [item])
    assert (distance, text[start:end]) == (1, copy)


def test_texts_without_spaces_are_searched_at_every_character_offset(spark):
    item = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x9000), k=60)))
    assert collect_leaks(spark, [f"前面{item[:30]}{item[31:]}后面"], [item]) == [
        (0, 0, 1, 2, 61)
    ]


def test_ignores_partial_matches_and_very_short_items(spark):
    item = generate_text(40, "item")
    midpoint = len(item) // 2
    assert (
        collect_leaks(
            spark, [item[:midpoint], item[midpoint:], "yes or no"], [item, "yes or no"]
        )
        == []
    )


def test_detects_distinctive_short_items_and_logs_skipped_count(spark, caplog):
    # The questions and their copies are synthetic test data.
    chinese = "一个半径正好为七米的圆的面积是多少平方米"
    english = "Who built Fort Quazzle"
    texts = [
        f"前面{chinese.replace('七', '八')}后面",
        f"🙂 {english.upper()}?",
        english[:-1],
        "yes or no",
    ]
    leaks = collect_leaks(spark, texts, [chinese, english, "yes or no"])
    assert leaks == [(0, 0, 1, 2, 22), (1, 1, 0, 2, 24)]
    assert "1 of 3 benchmark items" in caplog.text


def test_block_size_does_not_change_results_for_edge_case_benchmark(spark):
    items = [
        *enumerate(generate_text(20, seed) for seed in range(6)),
        (7, None),
        (8, ""),
    ]
    items += [items[0], (9, items[0][1])]
    text = " ".join(text for _, text in items[:6])
    single_block, multi_block = (
        collect_leaks(spark, [text], items, block_bytes=size) for size in (1 << 20, 400)
    )
    assert single_block == multi_block and [row[1] for row in single_block] == [
        0,
        1,
        2,
        3,
        4,
        5,
        9,
    ]


def test_multi_block_search_materializes_only_matches(
    spark, stored_sizes, at_any_scale
):
    items = [generate_text(20, seed) for seed in range(6)]
    clean_rows = [
        (doc_id, generate_text(30, f"clean {doc_id}")) for doc_id in [None, *range(50)]
    ]
    contaminated_rows = list(zip([None, 0, 0, 1, 2, 3], items, strict=True))
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows).withColumn(
        "leaks", F.lit("mine")
    )
    benchmark_df = spark.createDataFrame(make_benchmark_table(items))
    decontaminated_df = drop_contaminated(
        docs_df, benchmark_df, MatchConfig(block_bytes=400)
    )
    assert decontaminated_df.columns == docs_df.columns
    assert Counter(collect_tuples(decontaminated_df, "doc_id", "text")) == Counter(
        clean_rows
    )
    assert len(stored_sizes) > 2 and max(stored_sizes) <= len(items)


def test_empty_benchmark_keeps_all_documents(spark):
    benchmark_df = spark.createDataFrame(make_benchmark_table([]))
    assert (
        drop_contaminated(
            make_documents_df(spark, ["text", None]), benchmark_df
        ).count()
        == 2
    )


def test_detects_exact_leaks_in_sample_documents(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"].lower() in doc["text"].lower()
    }
    leaks_df = jobs.find_benchmark_leaks(spark, sample_dir)
    assert (
        expected
        and set(collect_tuples(leaks_df.filter("distance = 0"), "doc_id", "item_id"))
        == expected
    )


def test_detects_item_at_end_of_very_long_text(spark):
    item = generate_text(15, "item")
    filler = generate_text(200_000, "filler", "bb")
    end = len(filler) + 1 + len(item)
    assert collect_leaks(spark, [f"{filler} {item}"], [item]) == [
        (0, 0, 0, len(filler) + 1, end)
    ]
