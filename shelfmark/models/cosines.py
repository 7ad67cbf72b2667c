"""Cosine similarity search over sparse unit vectors inside a Spark task, in size-bounded blocks.

Each vector is a row with a numeric ``product`` id, ascending word ids in ``words``, and their
``weights``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MATCHES_SCHEMA = "product bigint, other bigint, similarity double"

# Similarities that are equal after scaling by this and rounding are ties, broken by lowest id.
TIE_SCALE = 1e10

_BLOCK_ROWS = 256
_SCHEMA = pa.schema(
    {"product": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)

# Product ids, followed by their vectors in COO format: row indices, word ids and weights.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def nearest_in_tiles(rows: pa.Table, tile: list[str], limit: int) -> pa.Table:
    """Run ``nearest`` within each tile; ``asks`` is true for queries and false for candidates."""
    rows = rows.sort_by([(name, "ascending") for name in (*tile, "asks", "product")])
    tile_keys = np.column_stack([rows[name] for name in tile])
    is_query = rows["asks"].to_numpy()
    offsets = [
        0,
        *np.flatnonzero(np.diff(tile_keys, axis=0).any(axis=1)) + 1,
        len(rows),
    ]
    matches = []
    for start, end in zip(offsets, offsets[1:]):
        query_start = end - is_query[start:end].sum()
        matches.extend(nearest(rows[query_start:end], rows[start:query_start], limit))
    return pa.Table.from_batches(matches, _SCHEMA).combine_chunks()


def nearest(
    queries: pa.Table, candidates: pa.Table, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``limit`` nearest ``candidates``, which must be sorted by ``product``."""
    blocks = list(_blocks(candidates))
    for query_block in _blocks(queries) if blocks else ():
        neighbors, cosines = map(
            np.hstack,
            zip(*(_top_k_in_block(query_block, block, limit) for block in blocks)),
        )
        top_idx = np.lexsort((neighbors, -np.rint(cosines * TIE_SCALE), cosines == 0))[
            :, :limit
        ]
        neighbors, cosines = (
            np.take_along_axis(arr, top_idx, 1) for arr in (neighbors, cosines)
        )
        nonzero = np.nonzero(cosines)
        yield pa.record_batch(
            [query_block[0][nonzero[0]], neighbors[nonzero], cosines[nonzero]], _SCHEMA
        )


def _blocks(vectors: pa.Table) -> Iterator[_Block]:
    for batch in vectors.to_batches(_BLOCK_ROWS) if len(vectors) else ():
        row_idx = np.repeat(np.arange(len(batch)), np.diff(batch["words"].offsets))
        words, weights = (
            batch[name].flatten().to_numpy() for name in ("words", "weights")
        )
        yield batch["product"].to_numpy(), row_idx, words, weights


def _top_k_in_block(
    one: _Block, other: _Block, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top matches in ``other`` and their zero-padded cosines per product in ``one``."""
    shared_words = np.intersect1d(one[2], other[2])
    left = _to_dense_matrix(one, shared_words)
    right = _to_dense_matrix(other, shared_words)
    cosines = left @ right.T
    cosines[one[0][:, None] == other[0]] = 0
    scores = np.where(cosines > 0, np.rint(cosines * TIE_SCALE), -1)
    query_idx, (rows, cols) = np.arange(len(left)), np.nonzero(left > 0)
    weights = left[rows, cols]
    neighbors = []
    top_cosines = []
    for _ in range(min(limit, len(right))):
        best_idx = scores.argmax(axis=1)
        # Sum in word order so that each cosine is bitwise identical regardless of block layout.
        dot_products = np.bincount(
            rows, weights * right[best_idx[rows], cols], len(left)
        )
        top_cosines.append(
            np.where(
                scores[query_idx, best_idx] >= 0, np.minimum(dot_products, 1.0), 0.0
            )
        )
        neighbors.append(other[0][best_idx])
        scores[query_idx, best_idx] = -1
    return np.column_stack(neighbors), np.column_stack(top_cosines)


def _to_dense_matrix(block: _Block, shared_words: np.ndarray) -> np.ndarray:
    products, row_idx, words, weights = block
    matrix = np.zeros((len(products), len(shared_words)))
    is_shared = np.isin(words, shared_words)
    matrix[row_idx[is_shared], np.searchsorted(shared_words, words[is_shared])] = (
        weights[is_shared]
    )
    return matrix
