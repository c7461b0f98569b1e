"""Row keys, and helpers for joining per-row results back to the source rows.

Operators work on narrow tables to avoid shuffling text. Ids may be null or duplicated, so an id
alone is not a usable join key; rows are keyed by id plus a content hash instead.

Hash partitioning can't spread identical rows across partitions. They are collapsed into one row
with a count instead, and expanded by `repeated` at the end.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate, column
from ledgerloom.scaling.graphs import connected_components
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.staging import materialize, get_shuffle_partitions

# Maximum number of copies of a row generated in a single chunk.
REPEATS_PER_RUN = 10_000


def text_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key from a row's id and text that sorts by id, nulls last."""
    return _key(id_col, [column(text_col)])


def row_key(df: DataFrame, id_col: str) -> Column:
    """Build a key like `text_key`, but hashing every column."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        hashable = (
            column(name).cast("string")
            if re.search("map<|variant", dtype)
            else column(name)
        )
        hash_inputs += [hashable, hashable.isNull()]
    return _key(id_col, hash_inputs)


def _key(id_col: str, hash_inputs: list[Column]) -> Column:
    return F.struct(
        column(id_col).isNull().alias("no_id"),
        column(id_col).alias("id"),
        F.xxhash64(*hash_inputs).alias("digest"),
    ).alias("key")


def pack_columns(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with working columns."""
    return df.select(F.struct(*map(column, df.columns)).alias("row"), *extra_cols)


def join_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join `keys_df` to one row of `df` per `key`, packed as `row`. `df` is shuffled only once."""
    return (
        pack_columns(df, key).dropDuplicates(["key"]).join(keys_df.hint("merge"), "key")
    )


def get_max_repeats(counts_df: DataFrame) -> int:
    """Return the maximum `repeats` in a materialized DataFrame, or 0 if it is empty."""
    return counts_df.agg(F.max("repeats")).first()[0] or 0


def repeated(df: DataFrame, max_repeats: int) -> DataFrame:
    """Replicate each row `repeats` times, numbering the copies from 0 in `repeat`.

    `max_repeats` is the largest of those counts. Rows with very high counts are expanded across
    multiple tasks to avoid skew.
    """
    runs = df.where("repeats > 0").selectExpr(
        "*", f"explode(sequence(0L, repeats - 1, {REPEATS_PER_RUN}L)) AS run"
    )
    if max_repeats > REPEATS_PER_RUN:
        is_hot = F.col("repeats") > REPEATS_PER_RUN
        hot_runs = runs.where(is_hot).repartition(
            get_shuffle_partitions(df.sparkSession), "repeats", "run"
        )
        runs = runs.where(~is_hot).unionByName(hot_runs)
    run_end = f"least(run + {REPEATS_PER_RUN}, repeats) - 1"
    return runs.selectExpr(
        "* EXCEPT (run, repeats)", f"explode(sequence(run, {run_end})) AS repeat"
    )


def find_component_minimums(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked `node` with `least`, the minimum `first` in its connected component.

    `nodes` has one row per `node`, and `links` holds the edges between nodes `a` and `b`.
    """
    components = materialize(
        connected_components(links).join(nodes.select("node", "first"), "node")
    )
    minimums = materialize(aggregate(components, ["component"], "min(first) AS least"))
    return materialize(
        lookup_join(components, minimums, ["component"]).select("node", "least")
    )
