"""Tiled cosine similarity between two bounded blocks of vectors within a task.

Dot products are accumulated over the leading dimensions first. By the Cauchy-Schwarz inequality,
the remaining dimensions add at most the product of the two vectors' suffix norms. After each stage,
tile rows and columns in which no pair can reach the threshold are pruned, and the tile is skipped
once it is empty. Bounds use single precision with a safety margin. The remaining candidates are
verified by computing their cosine in double precision from the original vectors.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

import numpy as np

from ledgerloom.scaling.graphs import union_roots
from ledgerloom.scaling.staging import register_module_by_value

_TILE_SIZE = 512
# Fractions of the dimensions after which the upper bound is checked.
_STAGE_FRACTIONS = (0.25, 0.5, 0.75)

register_module_by_value(__name__)


def normalize_and_rotate(vectors: np.ndarray, axes: np.ndarray | None) -> np.ndarray:
    """L2-normalize rows and rotate their leading dimensions onto `axes`, if they have enough."""
    scaled = _rescale(vectors)
    normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    if axes is not None and len(axes) <= normalized.shape[1]:
        normalized[:, : len(axes)] = normalized[:, : len(axes)] @ axes
    return normalized


def link_blocks(
    vectors: np.ndarray,
    weights: np.ndarray,
    split: int,
    axes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's weighted neighbour count and the first row of its connected component.

    `weights` is the number of copies of each vector. Rows before `split` are compared with the
    remaining rows, or with each other if there are none.
    """
    scaled = _rescale(vectors)
    norms = np.linalg.norm(scaled, axis=1)
    stages = _build_pruning_stages(normalize_and_rotate(vectors, axes))
    prune_threshold = threshold - 4 * (vectors.shape[1] + 8) * np.finfo(np.float32).eps
    degrees = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    for row_start in range(0, split, _TILE_SIZE):
        for col_start in range(
            split if split < len(vectors) else row_start, len(vectors), _TILE_SIZE
        ):
            rows = np.arange(row_start, min(row_start + _TILE_SIZE, split))
            columns = np.arange(col_start, min(col_start + _TILE_SIZE, len(vectors)))
            rows, columns = _prune_tile(stages, rows, columns, prune_threshold)
            if not len(rows):
                continue
            cosines = (
                scaled[rows] @ scaled[columns].T / np.outer(norms[rows], norms[columns])
            )
            adjacency = (cosines >= threshold) & (rows[:, None] < columns)
            degrees[rows] += adjacency @ weights[columns]
            degrees[columns] += weights[rows] @ adjacency
            row_idx, col_idx = np.nonzero(
                adjacency & (roots[rows][:, None] != roots[columns])
            )
            roots = union_roots(roots, rows[row_idx], columns[col_idx])
    return degrees, roots


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to doubles near 1 so squares cannot overflow. Powers of two preserve precision."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _build_pruning_stages(normalized: np.ndarray) -> list[np.ndarray]:
    """Split the dimensions into stages, appending the suffix norm to each as its last column."""
    boundaries = sorted(
        {0, *(ceil(normalized.shape[1] * fraction) for fraction in _STAGE_FRACTIONS)}
    )
    return [
        np.column_stack(
            [normalized[:, start:end], np.linalg.norm(normalized[:, end:], axis=1)]
        ).astype("f4")
        for start, end in pairwise(boundaries)
    ]


def _prune_tile(
    stages: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the tile rows and columns with a pair whose bound reaches `threshold` at every stage."""
    partial_dot = None
    for stage in stages:
        # The last column adds the product of the suffix norms, making the sum an upper bound.
        bound = stage[rows] @ stage[columns].T
        if partial_dot is not None:
            bound += partial_dot
        keep_mask = bound.max(axis=1) >= threshold
        rows, bound = rows[keep_mask], bound[keep_mask]
        if not len(rows):
            break
        keep_mask = bound.max(axis=0) >= threshold
        columns = columns[keep_mask]
        bound = bound[:, keep_mask]
        partial_dot = bound - np.outer(stage[rows, -1], stage[columns, -1])
    return rows, columns
