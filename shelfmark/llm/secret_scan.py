"""Secret detection using known credential patterns and randomness tests.

A long token is treated as a secret unless the tests in ``randomness`` reject the null hypothesis
that it is random. Each rejection is a discovery, so a false discovery is a secret left in the
corpus. To control that rate, p-value cutoffs come from the Benjamini-Hochberg procedure over all
distinct tokens in the corpus. Cutoffs are stratified by encoding and length, because test power
grows with length, and because the many short words would otherwise loosen the cutoff for long keys.
"""

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.randomness import assess_randomness
from shelfmark.llm.tasks import map_text_chunks

PATTERN_KINDS = ("assign", "access", "hex")
REDACTED = "[REDACTED]"

# Maps (encoding, length class) to the p-value at or below which a token is considered non-random.
Cutoffs = Mapping[tuple[str, int], float]

# Patterns for secret assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = r"[0-9a-f]{32,}"
_MIN_ASSIGNED_VALUE_LENGTH = 8

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# A prefix or a path can make a token look non-random even though one of its parts is a key.
_TOKEN_PART_PATTERN = re.compile(r"[A-Za-z0-9]{20,}")
_MIN_BITS = 96
# Log-scale p-value histogram: bins per decade, and number of decades covered.
_STEPS_PER_DECADE, _DECADES = 50, 20


class Finding(NamedTuple):
    """A match in code point offsets (``end`` exclusive). The secret starts at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def fit_cutoffs(docs: DataFrame, false_discovery_rate: float = 0.01) -> Cutoffs:
    """Fit Benjamini-Hochberg p-value cutoffs for each encoding and length class.

    Of the tokens classified as non-random, the expected fraction that is actually random is at
    most ``false_discovery_rate``. Tokens are scored map-side and deduplicated by digest, so that
    neither secrets nor embedded files are written to a shuffle.
    """
    schema = (
        "array<struct<digest: binary, encoding: string, length_class: int, p: double>>"
    )
    doc_scores = docs.select(map_text_chunks(_score_tokens, schema).alias("tests"))
    token_scores = doc_scores.select(F.inline("tests")).distinct()
    # Rounding p-values up preserves the FDR guarantee and bounds the histogram size for any corpus.
    p_bin = F.ceil(F.log10(F.greatest("p", F.lit(10.0**-_DECADES))) * _STEPS_PER_DECADE)
    stratum_cols = ["encoding", "length_class"]
    histogram = token_scores.groupBy(
        *stratum_cols, F.pow(10, p_bin / _STEPS_PER_DECADE).alias("p")
    ).count()
    window = Window.partitionBy(*stratum_cols)
    cumulative_fraction = F.sum("count").over(window.orderBy("p")) / F.sum(
        "count"
    ).over(window)
    critical_value = F.col("level")
    cutoffs = (
        histogram.withColumn("level", false_discovery_rate * cumulative_fraction)
        .filter(F.col("p") <= critical_value)
        .groupBy(*stratum_cols)
        .agg(F.max(critical_value))
    )
    return {
        (encoding, length_class): cutoff
        for encoding, length_class, cutoff in cutoffs.collect()
    }


def find_secrets(docs: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full ``text``, sorted by start, then kind.

    Findings have a kind from ``PATTERN_KINDS``, which may overlap each other, or ``random`` for a
    random-looking token not already covered by those patterns. Non-random tokens are split on
    ``-``, ``_``, ``/`` and ``+``, and their parts are tested separately. Cutoffs are fitted on
    ``docs`` if not provided.

    Null and empty texts have no findings. Rows are scanned independently, regardless of id. An
    existing ``secrets`` column is overwritten and all other columns are preserved; empty input
    returns no rows.
    """
    cutoffs = fit_cutoffs(docs) if cutoffs is None else cutoffs

    def scan_chunk(texts: pa.Array) -> list[list[Finding]]:
        findings_by_row = dict(_scan(texts, cutoffs))
        return [findings_by_row.get(row, []) for row in range(len(texts))]

    schema = (
        "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
    )
    return docs.withColumn("secrets", map_text_chunks(scan_chunk, schema))


def redact_secrets(docs: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTED``, merging overlapping secrets.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """
    cutoffs = fit_cutoffs(docs) if cutoffs is None else cutoffs

    def redact_chunk(texts: pa.Array) -> list[str | None]:
        redacted = {
            row: _redact(texts[row].as_py(), findings)
            for row, findings in _scan(texts, cutoffs)
        }
        return [redacted.get(row) for row in range(len(texts))]

    with_redacted = docs.select(F.struct("*").alias("row"), "text").select(
        "row", map_text_chunks(redact_chunk, "string").alias("redacted")
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    return with_redacted.select(row.alias("row")).select("row.*")


def _scan(texts: pa.Array, cutoffs: Cutoffs) -> Iterator[tuple[int, list[Finding]]]:
    for row, text in _matching(
        texts, f"{_ASSIGNMENT_PATTERN}|{_ACCESS_KEY_PATTERN}|{_TOKEN_PATTERN}"
    ):
        findings = [
            Finding("assign", *match.span(), match.start(2))
            for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
            findings += [
                Finding(kind, *match.span(), match.start())
                for match in re.finditer(pattern, text)
            ]
        matched_mask = bytearray(len(text))
        for _, start, end, _ in findings:
            matched_mask[start:end] = b"\x01" * (end - start)
        for match in _find_random_tokens(text, matched_mask, cutoffs):
            findings.append(Finding("random", *match.span(), match.start()))
        if findings:
            yield row, sorted(findings, key=lambda finding: finding.start)


def _find_random_tokens(
    text: str, matched_mask: bytearray, cutoffs: Cutoffs
) -> Iterator[re.Match]:
    """Yield random-looking tokens, and any random-looking parts of the remaining tokens."""

    def is_suspect(match: re.Match) -> bool:
        score = (
            None
            if all(matched_mask[match.start() : match.end()])
            else _score_token(match[0])
        )
        return score is not None and score[2] > cutoffs.get(score[:2], 0)

    for token in re.finditer(_TOKEN_PATTERN, text):
        yield from (
            [token] if is_suspect(token) else filter(is_suspect, _split_token(token))
        )


def _split_token(token: re.Match) -> list[re.Match]:
    return (
        []
        if token[0].isalnum()
        else list(_TOKEN_PART_PATTERN.finditer(token.string, *token.span()))
    )


def _matching(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each matching row, converting only those to Python strings."""
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        yield row, texts[row].as_py()


def _score_tokens(texts: pa.Array) -> list[list[tuple[bytes, str, int, float]]]:
    """Hash and score each distinct token and part, listing it under the first text it occurs in."""
    scores = [[] for _ in range(len(texts))]
    seen = set()
    for row, text in _matching(texts, _TOKEN_PATTERN):
        tokens = {
            match[0]
            for token in re.finditer(_TOKEN_PATTERN, text)
            for match in (token, *_split_token(token))
        }
        for token in tokens - seen:
            if score := _score_token(token):
                scores[row].append((xxhash.xxh3_64_digest(token.encode()), *score))
        seen |= tokens
    return scores


def _score_token(token: str) -> tuple[str, int, float] | None:
    """Return the token's encoding, length class and p-value, or None if it cannot be a key."""
    result = assess_randomness(token)
    if result is None or result.bits < _MIN_BITS:
        return None
    return result.encoding, int(2 * math.log2(len(token))), result.p_value


def _redact(text: str, findings: list[Finding]) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            segments += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
