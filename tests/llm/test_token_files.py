"""Token ids match the reference tokenizer and round-trip through Simple-8b files."""

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.random import default_rng
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfmark.llm import jobs, simple8b, token_files, tokenization
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

TEXT_FRAGMENTS = [
    *"ab Z é×ß 漢 🙂 7 's 'll . , ! <|endoftext|> < | ٣ ж".split(),
    *"漢字 。 ， 々 Ａ か".split(),
    *" \n\t\r\x1c\x00\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    "  ",
    " word",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)
IDS = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 300), st.integers(0, 99)), max_size=8
).map(
    lambda runs: np.array(
        [
            token_id
            for bits, n, seed in runs
            for token_id in default_rng(seed).integers(0, 1 << bits, n)
        ],
        np.uint32,
    )
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenization.resolve_tokenizer_file())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = tokenization.encoder(tokenization.resolve_tokenizer_file())
    assert encode(encoder, texts) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_text_without_spaces_is_tokenized_by_clause(tokenizer):
    encoder = tokenization.Encoder(tokenization.resolve_tokenizer_file())
    text = "漢字，时间。很好\n" * 2_000
    assert encode(encoder, [text]) == [encode_token_ids(tokenizer, text)]
    assert max(map(len, encoder._words.to_pylist())) < 10


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 20_000)
    encoder = tokenization.Encoder(tokenization.resolve_tokenizer_file())
    for text in (generate_text(900, seed) for seed in range(5)):
        assert encode(encoder, [text]) == [encode_token_ids(tokenizer, text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  Words,\nand more", "", " "]
    reference_tokenizer = Tokenizer.from_file(path)
    assert encode(tokenization.Encoder(path), texts) == [
        encode_token_ids(reference_tokenizer, text) for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(IDS)
def test_ids_round_trip_and_blocks_decode_independently(ids):
    packed = simple8b.encode(ids)
    assert simple8b.decode(packed).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        decoded_block = simple8b.decode(packed, block, block + 1)
        assert (
            decoded_block.tolist() == ids[start : start + simple8b.BLOCK_IDS].tolist()
        )


@pytest.mark.parametrize(
    ("ids", "words"),
    [
        ([0] * 240, [0]),
        ([1] * 60, [2 << 60 | (1 << 60) - 1]),
        ([1, 2, 3, 32767], [12 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1]),
        ([1, 2, 32768, 3], [13 << 60 | 32768 << 40 | 2 << 20 | 1, 15 << 60 | 3]),
        ([1, 2**32 - 1, 2], [13 << 60 | 2 << 40 | simple8b.ESCAPE << 20 | 1]),
    ],
)
def test_simple8b_packs_maximum_ids_per_word(ids, words):
    assert simple8b.encode(np.array(ids, np.uint32)).words.tolist() == words


def test_export_matches_tokenizer_output_in_doc_id_order(spark, sample_dir, tokenizer):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected, start = [], 0
    for doc in docs:
        ids = np.array([*encode_token_ids(tokenizer, doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_tuples(jobs.export_token_ids(spark, sample_dir))) == expected


def test_edge_case_rows_form_contiguous_token_stream(spark, tmp_path, tokenizer):
    end_id = 2**32 - 1
    token_files.write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path), end_id=end_id
    )
    rows = token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        8,
        2**63 - 1,
    ]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    stored_ids = sorted(np.frombuffer(row.ids, "<u4").tolist() for row in rows)
    assert stored_ids == sorted(
        [*encode_token_ids(tokenizer, text), end_id] for _, text, _ in EDGE_CASE_ROWS
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(make_documents_df(spark, []), str(tmp_path))
