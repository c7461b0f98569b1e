"""Joins that choose a strategy from measured row counts and key skew."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import quoted
from ledgerloom.scaling.staging import get_shuffle_partitions

BROADCAST_ROWS = 200_000

# A key with fewer rows than this isn't worth splitting, regardless of its share of the data.
MIN_HOT_ROWS = 20_000

_SAMPLE_ROWS_PER_HOT_KEY = 100


def is_broadcastable(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether `df` is small enough to broadcast, assuming its rows are narrow."""
    return df.count() <= (BROADCAST_ROWS if max_rows is None else max_rows)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join if the row count of `df` is small enough, else a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(df, max_rows) else df.hint("merge")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    A key is hot if it would fill half a shuffle partition, so there are at most twice as many hot
    keys as partitions. Sampling is enough to find them, since they affect only how work is
    distributed and never the result.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / MIN_HOT_ROWS)
    hashes_df = df.select(F.hash(*keys).alias("key")).sample(sample_fraction, seed=1)
    top_keys_df = (
        hashes_df.rollup("key").count().orderBy(F.desc("count")).limit(max_hot_keys + 1)
    )
    counts = dict(top_keys_df.collect())
    total = counts.pop(None, 0)
    min_count = max(total / max_hot_keys, MIN_HOT_ROWS * sample_fraction)
    return {
        key: ceil(4 * max_hot_keys * n / total)
        for key, n in counts.items()
        if n >= min_count
    }


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join, salting each hot key of `fact_df` to distribute it over several tasks.

    Only the lookup rows of hot keys are replicated. Adaptive execution can't split such a key when
    the lookup is an aggregate on the same key, or when the next step reuses the partitioning.
    `fact_df` is read twice, so it should be a scan or a checkpoint. The salt depends only on a
    row's content and partition ID, so duplicate rows are distributed too, and a retried task sends
    each row to the same partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join can't be of type {how!r}")
    hot_keys = find_hot_keys(fact_df, keys)
    if not hot_keys:
        return fact_df.join(lookup_df, list(keys), how)
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in hot_keys.items()
    )
    num_salts_expr = f"coalesce(try_element_at(map({map_entries}), bigint(hash({', '.join(keys)}))), 1)"
    hashable_cols = [
        quoted(name) for name, dtype in fact_df.dtypes if "map<" not in dtype
    ]
    salt_expr = f"pmod(bigint(hash({', '.join(hashable_cols)})) + spark_partition_id(), {num_salts_expr})"
    salted_df = fact_df.selectExpr("*", f"int({salt_expr}) AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join to a narrow, materialized lookup table: broadcast if it is small enough, else salted."""
    if is_broadcastable(lookup_df, max_rows):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df.hint("merge"), keys, how)
