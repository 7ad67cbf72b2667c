"""Test that each stage's output propagates downstream and clean documents are preserved."""

import corpus_pipeline
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    make_near_duplicate,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    item = generate_text(30, "item")
    clean_rows = [
        (n, generate_text(150, n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    dirty_rows = [
        (100, generate_text(150, 0, "cc"), None),
        (101, "1234 5678", "aa"),
        (102, clean_rows[0][1], "aa"),
        (103, make_near_duplicate(clean_rows[1][1], 1, 0), "bb"),
        (104, f"{generate_text(80, 'leaky')} {item}", "aa"),
        # This is a dummy password for the test.
        (105, f"{generate_text(80, 'careless')} password: hunter2hunter2", "aa"),
    ]
    data_dir = write_corpus(tmp_path, clean_rows + dirty_rows, [item])
    output_dir = tmp_path / "out"
    plan_df = corpus_pipeline.run(spark, data_dir, str(output_dir))

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == DOCUMENT_SCHEMA.names for df in stage_dfs)
    assert [
        sorted(row.doc_id for row in df.collect()) for df in (*stage_dfs, plan_df)
    ] == [[*range(40), *range(first_id, 106)] for first_id in (102, 104, 105, 105, 105)]
    *unchanged, redacted = collect_tuples(
        stage_dfs[-1].orderBy("doc_id"), "text", "n_chars"
    )
    assert unchanged == [(text, len(text)) for _, text, _ in clean_rows]
    assert redacted[0].endswith("password: [REDACTED]") and redacted[1] == len(
        redacted[0]
    )


def test_handles_edge_case_rows(spark, tmp_path):
    plan_df = corpus_pipeline.run(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    retained_ids = [row.doc_id for row in plan_df.filter("piece = 0").collect()]
    assert (
        retained_ids.count(5) == 1
        and retained_ids.count(6) == 2
        and not {1, 2, 3} & {*retained_ids}
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, [], [generate_text(20, 0)])
        ).collect()
        == []
    )
