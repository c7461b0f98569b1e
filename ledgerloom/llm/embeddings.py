"""Exact near-duplicate detection by cosine similarity, using tiled comparison in PCA order.

Vectors are rotated onto their principal axes, which preserves cosine similarity but concentrates
their energy in the leading dimensions. They are sorted along the leading axes and split into
equal-sized blocks, so dense clusters cause no task skew. Block pairs whose bounding boxes are too
far apart are pruned. Tasks compare the remaining pairs tile by tile (see `cosine_tiles`), and
return a count and one edge per vector rather than every matching pair.

Identical vectors are deduplicated first, so they cost the same as a single vector. Beyond that,
the more the energy is concentrated in a few axes, the more block pairs are pruned. For isotropic
data nothing is pruned, and the cost is quadratic in the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate, column
from ledgerloom.llm.cosine_tiles import link_blocks, normalize_and_rotate
from ledgerloom.llm.records import find_component_minimums
from ledgerloom.scaling.graphs import CHUNK_ROWS
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.running import row_number, with_running_aggregates
from ledgerloom.scaling.staging import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

# Approximate number of values per block: 16,384 vectors of 64 dimensions.
BLOCK_VALUES = 2**20

# Only this many dimensions are rotated, which caps the rotation matrix at 8 MB.
MAX_ROTATED_DIMENSIONS = 1024

_NUM_SORT_AXES = 8
# Block pairs are compared in waves, so each shuffle holds only about this many copies of a block.
_PARTNERS_PER_WAVE = 8

register_module_by_value(__name__)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    block_values: int = BLOCK_VALUES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, `n_links`, `component_id`, `kept`.

    Two rows are linked if their cosine similarity, in double precision, is at least `threshold`.
    `n_links` counts a row's direct links, `component_id` is the minimum id in its connected
    component, and `kept` is true for the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different lengths. Duplicate rows link to each other and get the same
    result. A row with a null id can link other rows, but never supplies a component id and is never
    kept. Other columns are ignored, and empty input gives empty output. Vectors may have any
    length: dimensions beyond `MAX_ROTATED_DIMENSIONS` are compared unrotated, which does not affect
    the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashed_df = _add_vector_digests(vectors, id_col, vector_col)
    members = materialize(
        hashed_df.select("id", "node", F.size("vector").alias("dims"))
    )
    valid_df = hashed_df.where("node IS NOT NULL")
    axes = _compute_principal_axes(valid_df, _most_common_dimension(members))

    nodes = aggregate(
        members.where("node IS NOT NULL"),
        ["node"],
        "min(id) AS first",
        "count(*) AS copies",
    ).transform(materialize)
    assignments = _assign_blocks(valid_df, nodes, axes, threshold, block_values)
    edges = _compare_blocks(
        _collect_blocks(valid_df, assignments),
        _find_candidate_block_pairs(assignments, threshold),
        axes,
        threshold,
    )

    link_counts = aggregate(edges, ["node"], "sum(links) AS links")
    # Coalesce into full chunks, since a cluster's root repeats in every chunk that has its edges.
    chunks = edges.coalesce(edges.count() // CHUNK_ROWS + 1)
    component_min_ids = find_component_minimums(
        nodes, chunks.selectExpr("node AS a", "root AS b")
    )
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .join(component_min_ids, "node", "left")
        .selectExpr(
            "node",
            "zeroifnull(links) + copies - 1 AS links",
            "coalesce(least, first) AS least",
        )
        .where("links > 0")
    )
    return lookup_join(members, materialize(linked_nodes), ["node"], "left").select(
        F.col("id").alias(id_col),
        F.zeroifnull("links").alias("n_links"),
        F.coalesce("least", "id").alias("component_id"),
        F.expr("id = coalesce(least, id) IS TRUE AS kept"),
    )


def _add_vector_digests(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return `id`, `vector` and `node`, a 128-bit digest that is null for invalid vectors."""
    vector = column(vector_col)
    if dict(vectors.dtypes)[vector_col] != "array<float>":
        vector = vector.cast("array<double>")
    # Spark orders NaN above all other numbers, so the min and max show whether all are finite.
    max_abs = "greatest(abs(array_min(vector)), abs(array_max(vector)))"
    is_valid = f"""{max_abs} > 0 AND {max_abs} < double('infinity')
        AND size(array_compact(vector)) = size(vector)"""
    digest = "lpad(hex(xxhash64(vector)), 16, '0') || hex(xxhash64(1, vector))"
    return vectors.select(
        column(id_col).alias("id"), vector.alias("vector")
    ).selectExpr("*", f"if({is_valid}, {digest}, NULL) AS node")


def _most_common_dimension(members: DataFrame) -> int:
    dimension_counts = members.where("node IS NOT NULL").groupBy("dims").count()
    return dimension_counts.selectExpr("max(struct(count, dims)).dims").first()[0] or 1


def _compute_principal_axes(valid_df: DataFrame, dims: int) -> np.ndarray:
    """Return the principal axes of the normalized `dims`-length vectors, as columns by energy."""
    rotated_dims = min(dims, MAX_ROTATED_DIMENSIONS)
    moments = valid_df.where(F.size("vector") == dims).select("vector")
    moments = moments.mapInArrow(
        partial(_compute_second_moments, rotated_dims), "row long, sums array<double>"
    )
    entries = aggregate(
        moments.selectExpr("row", "posexplode(sums) AS (col, value)"),
        ["row", "col"],
        "sum(value) AS value",
    ).toArrow()
    matrix = np.zeros((rotated_dims, rotated_dims))
    matrix[entries["row"].to_numpy(), entries["col"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(matrix).eigenvectors[:, ::-1])


def _max_link_distance(threshold: float) -> float:
    """Return the maximum Euclidean distance between linked unit vectors, plus a rounding margin."""
    return sqrt(2 - 2 * threshold) + 1e-6


def _assign_blocks(
    valid_df: DataFrame,
    nodes: DataFrame,
    axes: np.ndarray,
    threshold: float,
    block_values: int,
) -> DataFrame:
    """Assign each distinct vector a `block`, ordered by grid cell of its `leading` coordinates."""
    projected_df = valid_df.select("node", "vector").mapInArrow(
        partial(_project_leading_coordinates, axes),
        "node string, dims int, leading array<double>",
    )
    distinct_df = materialize(
        projected_df.dropDuplicates(["node"]).join(nodes.drop("first"), "node")
    )
    grid_cells = [
        F.floor(F.col("leading")[i] / _max_link_distance(threshold) * 2)
        for i in range(_NUM_SORT_AXES)
    ]
    numbered_df = with_running_aggregates(
        distinct_df, ["dims"], [*grid_cells, "node"], number=row_number()
    )
    block_expr = (
        f"struct(dims, (number - 1) div greatest({block_values} div dims, 1) AS number)"
    )
    return numbered_df.selectExpr("node", "copies", "leading", f"{block_expr} AS block")


def _collect_blocks(valid_df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per `block`, with its vectors collected into `members`."""
    members = (
        valid_df.drop("id")
        .dropDuplicates(["node"])
        .join(assignments.hint("merge"), "node")
    )
    members_expr = "collect_list(struct(node, copies, vector)) AS members"
    return materialize(aggregate(members.repartition("block"), ["block"], members_expr))


def _find_candidate_block_pairs(assignments: DataFrame, threshold: float) -> DataFrame:
    """Find block pairs `a` <= `b` with bounding boxes in link range, via a band join on axis 0."""
    axes = range(_NUM_SORT_AXES)
    max_distance = _max_link_distance(threshold)
    bounding_boxes = aggregate(
        assignments,
        ["block"],
        f"array({', '.join(f'min(leading[{i}])' for i in axes)}) AS low",
        f"array({', '.join(f'max(leading[{i}])' for i in axes)}) AS high",
    ).transform(materialize)

    def explode_bands(margin: float) -> DataFrame:
        bounds = f"floor((low[0] - {margin}D) / {max_distance}D), floor((high[0] + {margin}D) / {max_distance}D)"
        return bounding_boxes.selectExpr(
            "*", "block.dims", f"explode(sequence({bounds})) AS band"
        )

    squared_gap = (
        "pow(greatest(a.low[{0}] - b.high[{0}], b.low[{0}] - a.high[{0}], 0), 2)"
    )
    return (
        explode_bands(max_distance)
        .alias("a")
        .join(explode_bands(0).alias("b"), ["dims", "band"])
        .where(
            f"a.block <= b.block AND {' + '.join(map(squared_gap.format, axes))} <= {max_distance**2}D"
        )
        .selectExpr("a.block AS a", "b.block AS b")
        .distinct()
        .transform(materialize)
    )


def _compare_blocks(
    blocks: DataFrame, pairs: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Compare block pairs and return `node`-`root` edges, each with a partial count of `links`."""
    spark = blocks.sparkSession
    num_waves = max(
        ceil(pairs.count() / max(blocks.count() * _PARTNERS_PER_WAVE, 1)), 1
    )
    link_fn = partial(_link_pairs, axes, threshold)
    edges = None
    for wave in range(num_waves):
        # Rows are few but compute-heavy, so set a partition count that AQE won't coalesce.
        wave_edges = (
            pairs.where(f"(b.number - a.number) % {num_waves} = {wave}")
            .join(blocks.toDF("a", "one").hint("merge"), "a")
            .repartition(get_shuffle_partitions(spark), "b")
            .join(blocks.toDF("b", "other").hint("merge"), "b")
            .selectExpr("one", "if(a = b, NULL, other) AS other")
            .mapInArrow(link_fn, "node string, root string, links long")
        )
        combined_edges = wave_edges if edges is None else edges.unionByName(wave_edges)
        edges = materialize(
            aggregate(combined_edges, ["node", "root"], "sum(links) AS links")
        )
    return edges


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_second_moments(
    dims: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((dims, dims))
    for batch in batches:
        unit_vectors = normalize_and_rotate(_to_matrix(batch["vector"]), None)[:, :dims]
        sums += unit_vectors.T @ unit_vectors
    if sums.any():
        yield pa.record_batch({"row": np.arange(dims), "sums": list(sums)})


def _project_leading_coordinates(
    axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dims in pc.unique(lengths):
            rows = batch.filter(pc.equal(lengths, dims))
            leading = normalize_and_rotate(_to_matrix(rows["vector"]), axes)[
                :, :_NUM_SORT_AXES
            ]
            padded = np.pad(leading, ((0, 0), (0, _NUM_SORT_AXES - leading.shape[1])))
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "dims": pa.repeat(dims, len(rows)),
                    "leading": list(padded),
                }
            )


def _link_pairs(
    axes: np.ndarray, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*batch.columns):
            members = pa.concat_arrays(
                [side.values for side in (left, right) if side.is_valid]
            )
            nodes, copies, vectors = members.flatten()
            link_counts, roots = link_blocks(
                _to_matrix(vectors), copies.to_numpy(), len(left), axes, threshold
            )
            edges = pa.record_batch(
                {"node": nodes, "root": nodes.take(roots), "links": link_counts}
            )
            yield edges.filter(link_counts > 0)
