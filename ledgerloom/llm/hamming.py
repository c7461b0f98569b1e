"""Exact self-join of 64-bit values by Hamming distance, using a binary trie.

The join starts at the pair (root, root) and descends into pairs of child nodes, accumulating the
Hamming distance between their prefixes. A pair that exceeds the distance budget is pruned along
with its descendants. Spark joins traverse the top of the trie until a pair's two subtries fit in
one task, regardless of data skew. That task then continues the traversal level by level.

Most of the work is near the root, where the trie is almost complete. Two values that use over half
the budget in their upper 32 bits must use under half in the lower 32. So two tries are traversed,
the second with the halves swapped, and each allows only its half of the budget for the first 32
levels (Mihov and Schulz, Computational Linguistics 30(4), 2004). With a budget of 2, a node at
depth d is then paired with about d others instead of d * d / 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate
from ledgerloom.scaling.graphs import union_roots
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.staging import (
    materialize,
    materialize_step,
    register_module_by_value,
    get_shuffle_partitions,
)

FINGERPRINTS_PER_TASK = 200_000

_BITS, _HALF = 64, 32
_LEVELS_PER_JOIN = 4
_PAIRS_PER_CHUNK = 2**16

register_module_by_value(__name__)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_bits: int,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_bits`.

    `fingerprints` must be a materialized DataFrame of distinct `bits`. Each task reduces its
    matching pairs to a spanning forest, so the edge count of a dense cluster is linear in its size
    rather than quadratic. `task_fingerprints` limits how many fingerprints a task holds in memory
    at once, and does not affect the components.
    """
    if not 0 <= max_bits <= _BITS or task_fingerprints < 2:
        raise ValueError(
            "max_bits must be from 0 to 64, and task_fingerprints at least 2"
        )
    leaves = fingerprints.selectExpr(
        f"explode(sequence(0, {min(max_bits, 1)})) AS trie", "bits"
    )
    leaves = leaves.selectExpr(
        "trie", f"if(trie = 0, bits, (bits << {_HALF}) | (bits >>> {_HALF})) AS path"
    )
    pairs = aggregate(leaves, ["trie"], "count(*) AS size").selectExpr(
        "trie", "0L AS a", "0L AS b", "0 AS spent", "size"
    )
    subtrie_dfs = []
    for step, depth in enumerate(range(0, _BITS + 1, _LEVELS_PER_JOIN)):
        pairs = materialize_step(pairs, step)
        fits_in_task = f"size <= {task_fingerprints}"
        n_small, n_large = pairs.selectExpr(
            f"count_if({fits_in_task})", f"count_if(NOT {fits_in_task})"
        ).first()
        if n_small or not n_large:
            subtrie_dfs.append(_with_leaves(pairs.where(fits_in_task), leaves, depth))
        if not n_large:
            break
        pairs = _expand_child_pairs(
            pairs.where(f"NOT {fits_in_task}"), leaves, depth, max_bits
        )
    subtries = reduce(DataFrame.unionByName, subtrie_dfs)
    return subtries.mapInArrow(partial(_link_subtries, max_bits), "a long, b long")


def _distance_budget(max_bits: int, trie: int, depth: int) -> int:
    """Return the maximum Hamming distance allowed between two prefixes of length `depth`."""
    return (max_bits - trie) // 2 if depth <= _HALF else max_bits


def _path_prefix_expr(depth: int) -> str:
    return f"(path >>> {_BITS - depth})" if depth else "0L"


def _expand_child_pairs(
    pairs: DataFrame, leaves: DataFrame, depth: int, max_bits: int
) -> DataFrame:
    """Expand `pairs` by `_LEVELS_PER_JOIN` levels, pruning pairs over the distance budget."""
    child_depth = depth + _LEVELS_PER_JOIN
    prefixes = leaves.selectExpr(
        "trie",
        f"{_path_prefix_expr(depth)} AS parent",
        f"{_path_prefix_expr(child_depth)} AS child",
    )
    children = materialize(aggregate(prefixes, prefixes.columns, "count(*) AS size"))
    for side in "ab":
        side_children = children.toDF("trie", side, f"child_{side}", f"size_{side}")
        pairs = pairs.join(side_children, ["trie", side])
    return (
        pairs.where("a != b OR child_a <= child_b")
        .selectExpr(
            "trie",
            "child_a AS a",
            "child_b AS b",
            f"spent + bit_count((child_a ^ child_b) & {2**_LEVELS_PER_JOIN - 1}) AS spent",
            "if(child_a = child_b, size_a, size_a + size_b) AS size",
        )
        .where(
            f"spent <= if(trie = 0, {_distance_budget(max_bits, 0, child_depth)}, {_distance_budget(max_bits, 1, child_depth)})"
        )
    )


def _with_leaves(pairs: DataFrame, leaves: DataFrame, depth: int) -> DataFrame:
    """Attach the leaf paths under both nodes of each small pair. Its `size` bounds both arrays."""
    paired_nodes = pairs.selectExpr("trie", "explode(array(a, b)) AS node").distinct()
    members = leaves.selectExpr("trie", f"{_path_prefix_expr(depth)} AS node", "path")
    members = lookup_join(members, paired_nodes, ["trie", "node"], "left_semi")
    subtries = aggregate(members, ["trie", "node"], "collect_list(path) AS paths")
    # Rows are few but compute-heavy, so set a partition count that AQE won't coalesce.
    return (
        pairs.join(subtries.toDF("trie", "a", "paths_a").hint("merge"), ["trie", "a"])
        .repartition(get_shuffle_partitions(pairs.sparkSession), "trie", "b")
        .join(subtries.toDF("trie", "b", "paths_b").hint("merge"), ["trie", "b"])
        .withColumn("paths_b", F.expr("if(a = b, array(), paths_b)"))
        .selectExpr("trie", f"{depth} AS depth", "spent", "paths_a", "paths_b")
    )


def _link_subtries(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for trie, depth, distance, *sides in zip(*batch.columns):
            paths_a, paths_b = (
                np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
            )
            paths = np.concatenate([paths_a, paths_b])
            initial_pair = (
                0,
                len(paths_a),
                len(paths_a) if len(paths_b) else 0,
                len(paths),
                distance.as_py(),
            )
            budgets = [
                _distance_budget(max_bits, trie.as_py(), level)
                for level in range(_BITS + 1)
            ]
            roots = np.arange(len(paths))
            for a, b in _walk(paths, initial_pair, depth.as_py(), budgets):
                roots = union_roots(roots, a, b)
            bits = (paths << _HALF | paths >> _HALF if trie.as_py() else paths).view(
                np.int64
            )
            has_edge = bits != bits[roots]
            yield pa.record_batch({"a": bits[has_edge], "b": bits[roots[has_edge]]})


def _walk(
    paths: np.ndarray, initial_pair: tuple[int, ...], depth: int, budgets: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the leaf pairs under `initial_pair` that are within the budgets.

    A node is a range of the sorted `paths`, and a pair is an array column of (start_a, end_a,
    start_b, end_b, distance). Pairs are traversed depth-first, in batches of bounded size.
    """
    stack = [(depth, np.array(initial_pair, np.int32)[:, None])]
    while stack:
        depth, (start_a, end_a, start_b, end_b, distance) = stack.pop()
        if depth == _BITS:
            yield start_a, start_b
            continue
        cumulative_ones = np.zeros(len(paths) + 1, np.int32)
        np.cumsum((paths >> (_BITS - 1 - depth)) & 1, out=cumulative_ones[1:])
        split_a = end_a - cumulative_ones[end_a] + cumulative_ones[start_a]
        split_b = end_b - cumulative_ones[end_b] + cumulative_ones[start_b]
        has_budget = distance < budgets[depth + 1]
        nodes_differ = start_a != start_b
        has_leaf_pair = nodes_differ | (end_a - start_a > 1)
        children = []
        for *child, mask in (
            (start_a, split_a, start_b, split_b, distance, has_leaf_pair),
            (split_a, end_a, split_b, end_b, distance, has_leaf_pair),
            (start_a, split_a, split_b, end_b, distance + 1, has_budget),
            (split_a, end_a, start_b, split_b, distance + 1, has_budget & nodes_differ),
        ):
            valid_indices = np.flatnonzero(
                mask & (child[0] < child[1]) & (child[2] < child[3])
            )
            children.append(np.stack([field[valid_indices] for field in child]))
        pairs = np.concatenate(children, axis=1)
        for offset in range(0, pairs.shape[1], _PAIRS_PER_CHUNK):
            stack.append((depth + 1, pairs[:, offset : offset + _PAIRS_PER_CHUNK]))
