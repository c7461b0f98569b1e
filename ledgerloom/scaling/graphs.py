"""Connected components and root finding for graphs with long paths and high-degree nodes.

Both algorithms use graph contraction. Each task solves its partition in bounded chunks, the edges
that cross chunks form a smaller graph, and that graph is solved the same way. Rows are randomly
repartitioned between iterations, so a path shrinks by a constant factor each time and the number
of iterations is logarithmic in its length. A high-degree node is contracted in every chunk that
contains it, so its edges never have to be shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.staging import (
    materialize,
    materialize_step,
    register_module_by_value,
)

# Repartitioning targets chunks within both limits. A task starts a new chunk at twice either limit.
CHUNK_ROWS = 500_000
CHUNK_BYTES = 8 * 2**20

_RESULT_ROWS = 10_000

register_module_by_value(__name__)


def connected_components(
    edges_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the minimum node ID in it.

    `edges_df` has the columns `a` and `b`, both strings or both integers. Self-loops and edges
    with a null endpoint are ignored.
    """
    edges_df = edges_df.select("a", "b").where("a != b")
    node_type = edges_df.schema["a"].dataType.simpleString()
    levels = []
    for step in count():
        # Sort so a retried task builds the same chunks, or labels could differ between attempts.
        local_roots_df = edges_df.sortWithinPartitions("a", "b").mapInArrow(
            partial(_label_chunks, chunk_rows), f"node {node_type}, root {node_type}"
        )
        # A node has at most one row per chunk here.
        node_window = "OVER (PARTITION BY node ORDER BY root)"
        merged_df = local_roots_df.selectExpr(
            "*",
            f"first(root) {node_window} AS component",
            f"lag(root) {node_window} AS before",
        )
        labelled_df = materialize(
            merged_df.where("NOT (root <=> before)").drop("before")
        )
        levels.append(labelled_df.where("root = component").drop("root"))
        cross_edges_df = labelled_df.where("root != component").selectExpr(
            "root AS a", "component AS b"
        )
        num_partitions = _count_chunks(cross_edges_df, chunk_rows)
        if not num_partitions:
            break
        edges_df = _repartition_edges(
            cross_edges_df.distinct(), "a", "b", step, num_partitions
        )

    labels_df = levels.pop()
    while levels:
        coarse_labels_df = labels_df.selectExpr(
            "node AS component", "component AS merged"
        )
        labels_df = salted_join(
            levels.pop(), coarse_labels_df, ["component"], "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return labels_df


def trace_roots(forest_df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Follow parent pointers to find the `root` and `depth` of each `node`.

    `forest_df` has one row per `node`, whose `parent` is null or another row's node. Root and depth
    are null for nodes that are on a cycle or lead into one.
    """
    pointers_df = forest_df.selectExpr(
        "node",
        "coalesce(parent, node) AS target",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS done",
    )
    levels = []
    for step in count():
        advanced_df = pointers_df.mapInArrow(
            partial(_jump_pointers_in_chunks, chunk_rows),
            "node string, target string, steps long, done boolean",
        ).transform(materialize_step, step)
        levels.append(advanced_df)
        targets_df = (
            advanced_df.where("NOT done").selectExpr("target AS node").distinct()
        )
        # On a path or cycle, each ID appears once as a node and once as a target.
        num_partitions = _count_chunks(
            targets_df.selectExpr("node", "node AS target"), chunk_rows
        )
        if not num_partitions:
            break
        referenced_df = advanced_df.join(targets_df, "node", "left_semi")
        pointers_df = _repartition_edges(
            referenced_df, "node", "target", step, num_partitions
        )

    resolved_df = levels.pop()
    while levels:
        root_lookup_df = resolved_df.selectExpr(
            "node AS via", "target AS root", "steps AS further"
        )
        level_df = levels.pop().selectExpr("*", "if(done, NULL, target) AS via")
        resolved_df = salted_join(level_df, root_lookup_df, ["via"], "left").selectExpr(
            "node",
            "if(done, target, root) AS target",
            "steps + coalesce(further, 0) AS steps",
        )
    return resolved_df.selectExpr(
        "node", "target AS root", "if(target IS NULL, NULL, steps) AS depth"
    )


def union_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on edges (a, b) in a task, returning each node's minimum connected index."""
    while (needs_union := root[a] != root[b]).any():
        a, b = root[a[needs_union]], root[b[needs_union]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    return root


def _count_chunks(links: DataFrame, chunk_rows: int) -> int:
    """Return the number of chunks needed for `links`, given its row count and Arrow size."""
    row_bytes_expr = " + ".join(
        f"4 + octet_length({name})" if dtype == "string" else "8"
        for name, dtype in links.dtypes
    )
    num_rows, num_bytes = links.selectExpr(
        "count(*)", f"zeroifnull(sum({row_bytes_expr}))"
    ).first()
    return ceil(max(num_rows / chunk_rows, num_bytes / CHUNK_BYTES))


def _repartition_edges(
    links: DataFrame, src_col: str, dst_col: str, step: int, num_partitions: int
) -> DataFrame:
    """Range-partition edges by one endpoint, chosen by a hash that changes every iteration."""
    partition_key = f"if(xxhash64({src_col}, {step}) < xxhash64({dst_col}, {step}), {src_col}, {dst_col})"
    return links.repartitionByRange(
        num_partitions, F.expr(partition_key), src_col, dst_col
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        num_bytes += batch.nbytes
        if num_rows >= 2 * chunk_rows or num_bytes >= 2 * CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _iter_result_slices(num_rows: int) -> Iterator[slice]:
    """Slice the output into batches, as repeated root IDs can make it far larger than its chunk."""
    return (
        slice(start, start + _RESULT_ROWS) for start in range(0, num_rows, _RESULT_ROWS)
    )


def _label_chunks(
    chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _iter_chunks(batches, chunk_rows):
        yield from _label_components(edges)


def _label_components(edges: pa.Table) -> Iterator[pa.RecordBatch]:
    """Label each node in a chunk of edges with the minimum node ID of its local component."""
    endpoints = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    # Encoding node IDs by dense rank takes a fraction of the memory of a hash table.
    ranks = pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    rank_to_index = np.empty(ranks.max() + 1, np.int32)
    rank_to_index[ranks] = np.arange(len(endpoints), dtype=np.int32)
    root = union_roots(
        np.arange(len(rank_to_index), dtype=np.int32), *np.split(ranks, 2)
    )
    for batch_slice in _iter_result_slices(len(rank_to_index)):
        nodes = endpoints.take(rank_to_index[batch_slice])
        roots = endpoints.take(rank_to_index[root[batch_slice]])
        yield pa.record_batch({"node": nodes, "root": roots})


def _jump_pointers_in_chunks(
    chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pointers in _iter_chunks(batches, chunk_rows):
        yield from _jump_pointers(pointers)


def _jump_pointers(pointers: pa.Table) -> Iterator[pa.RecordBatch]:
    """Advance each pointer by pointer doubling until it is resolved or points outside the chunk."""
    nodes = pointers["node"].combine_chunks()
    targets = pointers["target"].combine_chunks()
    steps = pointers["steps"].to_numpy().copy()
    done = pointers["done"].to_numpy()
    next_idx = np.where(done, -1, pc.index_in(targets, nodes).fill_null(-1).to_numpy())
    last_idx = np.arange(len(nodes))
    for _ in range(len(nodes).bit_length()):
        active_idx = np.flatnonzero(next_idx >= 0)
        target_idx = next_idx[active_idx]
        steps[active_idx] += steps[target_idx]
        last_idx[active_idx], next_idx[active_idx] = (
            last_idx[target_idx],
            next_idx[target_idx],
        )
    # A pointer still active after more steps than the chunk has rows has entered a cycle.
    in_cycle = next_idx >= 0
    for batch_slice in _iter_result_slices(len(nodes)):
        yield pa.record_batch(
            {
                "node": nodes[batch_slice],
                "target": targets.take(
                    pa.array(last_idx[batch_slice], mask=in_cycle[batch_slice])
                ),
                "steps": np.where(in_cycle[batch_slice], 0, steps[batch_slice]),
                "done": done[last_idx[batch_slice]] | in_cycle[batch_slice],
            }
        )
