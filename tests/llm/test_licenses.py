"""Test license notice detection in prose and rejection of near misses."""

import pytest

from shelfmark.llm import jobs
from shelfmark.llm.license_templates import TEMPLATES, Template
from shelfmark.llm.licenses import find_licenses
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, generate_text


def collect_licenses(spark, texts, *columns, **options):
    licenses_df = find_licenses(make_documents_df(spark, texts), **options).orderBy(
        "doc_id", "start"
    )
    return collect_tuples(licenses_df, "doc_id", "license", *columns)


@pytest.mark.parametrize("n_words", [0, 1, 3, 200])
def test_each_template_matches_its_own_license(spark, n_words):
    texts = [
        f"{generate_text(n_words, index)}\n{template.text}\n{generate_text(n_words, -index, 'bb')}"
        for index, template in enumerate(TEMPLATES)
    ]
    expected = [
        (index, template.license, 0) for index, template in enumerate(TEMPLATES)
    ]
    assert collect_licenses(spark, texts, "n_differences") == expected


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ("All rights reserved.", "All-Rights-Reserved"),
        ("Released under the MIT License.", "MIT"),
    ],
)
def test_detects_short_notices_without_compression_gain(spark, data_root, line, name):
    docs_df = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    base_docs = collect_tuples(
        docs_df.filter("doc_id IN (159, 177, 240, 728)"), "doc_id", "text"
    )
    texts = [(doc_id, f"{text}\n{line}") for doc_id, text in base_docs]
    assert collect_licenses(spark, texts) == [
        (doc_id, name) for doc_id in (159, 177, 240, 728)
    ]


def test_ignores_formatting_and_reports_changed_words(spark):
    modified_text = (
        TEMPLATES[0].text.replace("sell", "rent").replace("free of charge, ", "")
    )
    notice = "\n * ".join(modified_text.upper().splitlines())[:-1]
    text = f"/* 🙂 İ\n * {notice}. */"
    [row] = find_licenses(make_documents_df(spark, [text])).collect()
    assert (row.license, row.rank, row.n_differences) == ("MIT", 1, 4)
    assert row.differences == ["free of charge ->", "sell -> rent"]
    assert text[row.start : row.end] == notice and row.saved_bytes > 150


def test_detects_spdx_tags_in_source_files(spark):
    texts = [
        "// SPDX-License-Identifier: GPL-2.0-only\n#include <stdio.h>",
        "/* SPDX-License-Identifier: LGPL-3.0-or-later */",
        "#!/bin/sh\n# SPDX-License-Identifier: MIT\necho hello",
    ]
    assert collect_licenses(spark, texts) == [
        (0, "GPL-2.0"),
        (1, "LGPL-3.0"),
        (2, "MIT"),
    ]


def test_rejects_near_miss_notices(spark):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "This work is licensed under the GNU General Public License, version 4.",
        "This is not released under the MIT License.",
        "Licensed under CC BY-NC 2.5.",
        *(
            f"// SPDX-License-Identifier: {name}"
            for name in ("EPL-2.0", "OFL-1.0", "LGPL-2.0")
        ),
        TEMPLATES[0].text.replace("hereby granted", "not granted"),
        "Her driving licence and all her rights were in the public eye.",
    ]
    assert collect_licenses(spark, texts) == []


def test_detects_each_consecutive_notice_exactly_once(spark):
    notices = [TEMPLATES[index % len(TEMPLATES)] for index in range(0, 700, 7)]
    text = "\n".join(notice.text for notice in notices)
    assert collect_licenses(spark, [text]) == [
        (0, notice.license) for notice in notices
    ]


def test_custom_templates_require_a_cue_keyword(spark):
    templates = [
        Template(
            "House",
            "restricted",
            "For use within the company only, on pain of a frown.",
        )
    ]
    assert collect_licenses(
        spark, [templates[0].text], templates=templates, cues=["frown"]
    ) == [(0, "House")]
    with pytest.raises(ValueError, match="none of the cues"):
        collect_licenses(spark, [], templates=templates)


def test_detects_licenses_in_sample_documents(spark, data_root):
    phrases = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    docs = collect_tuples(
        spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, name)
        for doc_id, text in docs
        for name in phrases
        if phrases[name] in text
    ]
    licenses_df = jobs.scan_licenses(spark, data_root / "sf0.1")
    assert sorted(collect_tuples(licenses_df, "doc_id", "license")) == sorted(expected)
