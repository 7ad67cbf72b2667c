"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ta ri mo ne sul ven dor pi la kem".split(),
    "bb": "üch berg ßen gel öff wir zan heit pfe stru".split(),
    "cc": "жа ло ми ст ру ве ка зы по ню".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(n_words, seed, lang="aa"):
    """Generate ``n_words`` words of text in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_near_duplicate(text, n_words, seed):
    """Create a near duplicate by replacing ``n_words`` randomly chosen words."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_words):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def make_document_table(rows):
    """Build an Arrow table of documents from texts or ``(doc_id, text, ...)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark, rows):
    """Build documents with ``make_document_table`` and return them as a DataFrame."""
    return spark.createDataFrame(make_document_table(rows))


def make_benchmark_table(rows):
    """Build an Arrow table of benchmark items from texts or ``(item_id, text)`` tuples."""
    return (
        make_document_table(rows)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )


def write_corpus(data_dir, documents, benchmark_items=()):
    """Write documents and benchmark items as Parquet and return the directory."""
    pq.write_table(make_document_table(documents), data_dir / "documents.parquet")
    pq.write_table(
        make_benchmark_table(benchmark_items), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


EDGE_CASE_ROWS = [
    (1, None, "aa"),
    (2, "", None),
    (3, " \t\n", "aa"),
    (4, "one", "aa"),
    (5, generate_text(40, "repeated"), "aa"),
    (5, generate_text(40, "repeated"), "aa"),
    (6, generate_text(40, "shares an id"), "aa"),
    (6, generate_text(40, "with another text", "bb"), "bb"),
    (None, generate_text(40, "no id"), "aa"),
    (None, None, None),
    (-7, "Ünïcödé \N{NO-BREAK SPACE} 漢字かな 🙂 İ \x00 end", "bb"),
    (2**63 - 1, generate_text(60_000, "very long"), "aa"),
    (8, "x" * 200_000, None),
]
