"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised vector of hashed character n-grams with sublinear
TF-IDF weights. The vectors of each language are clustered by spherical k-means, so that a language
with several scripts or styles gets a centroid for each.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.columns import unique_column_name
from shelfmark.llm.tasks import lengths_to_offsets, map_text_chunks
from shelfmark.plans.lineage import materialize
from shelfmark.sources.folders import temporary_scope

UNDETERMINED = "und"

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
# Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Keep chunks small because scoring uses dense vectors.
_CHUNK_BYTES = 128 << 10
_CODE_POINT_BATCH_SIZE = 1 << 16
_MAX_LANGUAGES = 1_000
_MIN_RELATIVE_SIMILARITY = 0.35
# Short texts score low against every centroid, so the median cosine is calibrated at each length.
_CALIBRATION_LENGTHS = (4, 16, 64, 256, 1_024, 4_096)

_SPARSE_COUNTS_SCHEMA = "features array<smallint>, counts array<float>"
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "rejected": "boolean"}


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, labelled unit centroids, and each language's median cosine by text length."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    usual_cosines: Mapping[str, Sequence[float]]

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest-centroid language, cosine similarity and letter count."""
        counts, n_letters = _count_ngrams(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(self.languages):
            cosines = np.einsum(
                "tf,cf->tc", _to_unit_tfidf(counts, self.idf), self.centroids
            )
            scores[:] = cosines.max(axis=1).clip(0, 1)
            languages[n_letters > 0] = self.languages[
                cosines.argmax(axis=1)[n_letters > 0]
            ]
        return languages, scores, n_letters

    def predict(self, texts: pa.Array, min_relative_similarity: float) -> pa.Array:
        """Return each text's predicted language, cosine similarity and rejection flag."""
        languages, scores, n_letters = self.nearest(texts)
        rejected = n_letters == 0
        for language in self.usual_cosines.keys() & set(languages):
            mask = languages == language
            baseline = np.interp(
                n_letters[mask],
                [0, *_CALIBRATION_LENGTHS],
                [0, *self.usual_cosines[language]],
            )
            rejected[mask] |= scores[mask] < min_relative_similarity * baseline
        fields = [pa.array(languages, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(fields, list(_PREDICTION_FIELDS))


@temporary_scope()
def fit_language_model(
    labelled: DataFrame, *, texts_per_language: int = 1_000, n_centroids: int = 4
) -> LanguageModel:
    """Fit a model on about ``texts_per_language`` distinct ``text`` values per ``lang``.

    Texts are sampled by hash, so duplicates count once and row order does not matter. Rows with a
    null label, or a text that is null or has no letters, are ignored.
    """
    sample_df = materialize(
        _sample_per_language(labelled, texts_per_language)
        .withColumn(
            "ngrams",
            map_text_chunks(
                _sparse_counts, _SPARSE_COUNTS_SCHEMA, "text", _CHUNK_BYTES
            ),
        )
        .filter(F.size("ngrams.features") > 0)
    )
    idf = _inverse_document_frequencies(sample_df)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        features, counts = (
            examples.sort_by("order")["ngrams"].combine_chunks().flatten()
        )
        dense = np.zeros((len(features), _N_FEATURES), np.float32)
        dense[features.value_parent_indices(), features.flatten()] = counts.flatten()
        centroids = _spherical_k_means(_to_unit_tfidf(dense, idf), n_centroids)
        return pa.table(
            {"lang": examples["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    examples_df = sample_df.select("lang", "ngrams", F.xxhash64("text").alias("order"))
    centroids_df = examples_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    )
    languages, centroids = (
        column.to_pylist() for column in centroids_df.toArrow().sort_by("lang").columns
    )
    model = LanguageModel(
        idf, np.array(languages, object), np.array(centroids, np.float32), {}
    )
    return replace(model, usual_cosines=_median_cosines_by_length(sample_df, model))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = _MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, ``score`` (cosine) and ``rejected``.

    A text is rejected if its score is below ``min_relative_similarity`` times the median for that
    language and length. A text that is null or has no letters is labelled ``und`` with score 0 and
    rejected. An empty model labels every text ``und`` but rejects only null and letterless texts.
    Ties are broken by language name. Rows are classified independently, regardless of id. Existing
    columns with these three names are overwritten and all others are preserved. Empty input
    produces empty output.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predicted_df = docs.withColumn(
        prediction_col, _prediction_column(model, min_relative_similarity)
    )
    return predicted_df.withColumns(
        {field: F.col(prediction_col)[field] for field in _PREDICTION_FIELDS}
    ).drop(prediction_col)


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = _MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, preserving all columns."""
    prediction_col = unique_column_name(docs, "prediction")
    predicted_df = docs.withColumn(
        prediction_col, _prediction_column(model, min_relative_similarity)
    )
    return predicted_df.filter(~F.col(prediction_col)["rejected"]).drop(prediction_col)


def _prediction_column(model: LanguageModel, min_relative_similarity: float) -> Column:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
    )
    return map_text_chunks(
        lambda texts: model.predict(texts, min_relative_similarity),
        schema,
        "text",
        _CHUNK_BYTES,
    )


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    valid_df = labelled.select(F.col("lang").cast("string"), "text").dropna()
    n_texts = F.approx_count_distinct(F.xxhash64("text"))
    text_counts = valid_df.groupBy("lang").agg(n_texts).take(_MAX_LANGUAGES + 1)
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    count_by_language = F.create_map(
        *(F.lit(value) for row in text_counts for value in row)
    )
    text_count = count_by_language.cast("map<string, bigint>")[F.col("lang")]
    sample_df = valid_df.filter(
        F.pmod(F.xxhash64("text"), text_count) < texts_per_language
    ).distinct()
    return sample_df.repartition(
        valid_df.sparkSession.sparkContext.defaultParallelism, "text"
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of hashed n-gram counts (one row per text) and each text's letter count.

    N-grams never span words but may include word boundaries. Any non-letter is a boundary.
    """
    lowered = pc.utf8_lower(texts).to_pylist()
    padded_lengths = [len(text) + 1 for text in lowered]
    joined = " ".join(["", *lowered, " " * _MAX_NGRAM_LENGTH])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * _N_FEATURES, padded_lengths
    )
    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    for start in range(0, len(row_offsets), _CODE_POINT_BATCH_SIZE):
        batch = slice(start, start + _CODE_POINT_BATCH_SIZE + _MAX_NGRAM_LENGTH)
        batch_offsets = row_offsets[start : start + _CODE_POINT_BATCH_SIZE]
        indices = _ngram_feature_indices(
            code_points[batch], is_letter[batch], batch_offsets
        )
        np.add.at(counts, indices, np.float32(1))
    n_letters = np.add.reduceat(
        is_letter, lengths_to_offsets(padded_lengths)[:-1], dtype=np.int32
    )
    return counts.reshape(len(texts), _N_FEATURES), n_letters


def _ngram_feature_indices(
    code_points: np.ndarray, is_letter: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Return flat count indices of n-grams starting in the first ``len(row_offsets)`` positions."""
    symbols = np.maximum(code_points * is_letter, np.uint32(ord(" ")))
    n_starts = len(row_offsets)
    shift = np.uint32(32 - _FEATURE_BITS)
    hashes = np.zeros(n_starts, np.uint32)
    is_ngram = is_letter[:n_starts]
    indices = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> shift)) + symbols[offset : offset + n_starts]
        ) * _HASH_MULTIPLIER
        if offset == 1:
            is_ngram = is_ngram | is_letter[1 : 1 + n_starts]
        elif offset > 1:
            is_ngram = is_ngram & is_letter[offset - 1 : offset - 1 + n_starts]
        indices.append((row_offsets + (hashes >> shift)).compress(is_ngram))
    return np.concatenate(indices, dtype=np.int64)


def _to_unit_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to L2-normalised sublinear TF-IDF vectors in place."""
    weights = np.sqrt(counts, out=counts)
    weights *= idf
    return _normalise(weights)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-30)[:, None]
    return vectors


def _sparse_counts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    counts = _count_ngrams(texts)[0]
    return [(np.flatnonzero(row > 0).astype(np.int16), row[row > 0]) for row in counts]


def _inverse_document_frequencies(sample_df: DataFrame) -> np.ndarray:
    # Append a sentinel feature to every text, so its frequency is the total document count.
    features = F.array_append(F.col("ngrams.features").cast("array<int>"), _N_FEATURES)
    features_df = sample_df.select(F.explode(features).alias("feature"))
    feature_counts = features_df.groupBy("feature").count().toArrow()
    frequencies = np.zeros(_N_FEATURES + 1)
    frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _median_cosines_by_length(
    sample_df: DataFrame, model: LanguageModel
) -> dict[str, list[float]]:
    """Return each language's median cosine for texts truncated to each calibration length."""

    def score_prefixes(texts: pa.Array) -> list[np.ndarray]:
        prefixes = (
            pc.utf8_slice_codeunits(texts, 0, length) for length in _CALIBRATION_LENGTHS
        )
        return list(np.column_stack([model.nearest(prefix)[1] for prefix in prefixes]))

    cosines = map_text_chunks(score_prefixes, "array<double>", "text", _CHUNK_BYTES)
    medians = (
        F.median(F.col("cosines")[index]) for index in range(len(_CALIBRATION_LENGTHS))
    )
    per_language = sample_df.select("lang", cosines.alias("cosines")).groupBy("lang")
    medians_df = per_language.agg(F.array(*medians))
    return dict(medians_df.collect())


def _spherical_k_means(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run spherical k-means to convergence, seeded with the first (randomly ordered) vectors."""
    centroids = vectors[:n_centroids]
    best_objective = 0.0
    while True:
        cosines = vectors @ centroids.T
        if (objective := cosines.max(axis=1).sum(dtype=float)) <= best_objective:
            return centroids
        assignments = cosines.argmax(axis=1)
        best_objective = objective
        membership = np.unique(assignments)[:, None] == assignments
        centroids = _normalise(membership.astype(np.float32) @ vectors)
