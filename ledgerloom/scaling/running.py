"""Running totals and row numbers that stay distributed regardless of group size.

A plain window sends each group, or the whole table if there are no groups, to a single task.
`with_running_aggregates` instead range-partitions the rows into evenly sized slices. Each slice is
windowed independently, and the few groups that span a boundary are adjusted by offsets computed
from the other slices' totals.

Slicing costs a second shuffle, so `apply_per_key` uses it only for hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate
from ledgerloom.scaling.joins import find_hot_keys
from ledgerloom.scaling.staging import materialize

# SQL templates that combine a slice's local result with the nullable offset from other slices.
_COMBINE_TEMPLATES = {
    "sum": "{} + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}

_WHOLE_GROUP = Window.unboundedFollowing

OrderSpec = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression, from the start of a group `through` a frame boundary."""

    function: str
    value: str
    through: int = Window.currentRow

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.through)
        return F.expr(f"{self.function}({self.value})").over(frame)


def row_number() -> RunningAggregate:
    return RunningAggregate("sum", "1L")


def running_sum(expr: str) -> RunningAggregate:
    """Sum `expr` up to and including the current row. `expr` must never be null."""
    return RunningAggregate("sum", expr)


def running_min(expr: str) -> RunningAggregate:
    return RunningAggregate("min", expr)


def running_max(expr: str) -> RunningAggregate:
    return RunningAggregate("max", expr)


def preceding_max(expr: str) -> RunningAggregate:
    """Take the maximum of `expr` over the rows before the current one."""
    return RunningAggregate("max", expr, -1)


def group_sum(expr: str) -> RunningAggregate:
    """Sum `expr` over the row's whole group. `expr` must never be null."""
    return RunningAggregate("sum", expr, _WHOLE_GROUP)


@dataclass(frozen=True)
class KeyedWindows:
    """Per-key window functions, with separate strategies for hot and regular keys."""

    keys: tuple[str, ...]
    are_hot: bool

    def running(
        self,
        df: DataFrame,
        order_by: OrderSpec,
        also_by: Sequence[str] = (),
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add `aggregates` in `order_by` order, partitioned by the keys and `also_by`."""
        group_cols = [*self.keys, *also_by]
        if self.are_hot:
            return with_running_aggregates(df, group_cols, order_by, **aggregates)
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def distinct(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Deduplicate rows. For regular keys, a subsequent window on `order_by` reuses the sort."""
        if self.are_hot:
            return materialize(df.distinct())
        other_cols = [
            name for name in df.columns if name not in (*self.keys, *order_by)
        ]
        window = Window.partitionBy(*self.keys).orderBy(*order_by, *other_cols)
        is_first = F.row_number().over(window) == F.rank().over(window)
        return df.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")

    def spread(self, df: DataFrame, name: str, agg_expr: str) -> DataFrame:
        """Add column `name` with the SQL aggregate `agg_expr` over all rows of the same key."""
        keys_sql = ", ".join(self.keys)
        if not self.are_hot:
            return df.selectExpr(
                "*", f"{agg_expr} OVER (PARTITION BY {keys_sql}) AS {name}"
            )
        keyed_df = df.selectExpr("*", f"struct({keys_sql}) AS _key")
        # Safe to broadcast: one row per hot key, and `find_hot_keys` returns a bounded number.
        totals_df = F.broadcast(aggregate(keyed_df, ["_key"], f"{agg_expr} AS {name}"))
        return keyed_df.join(totals_df, "_key").drop("_key")


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame, KeyedWindows], DataFrame],
    is_stored: bool = False,
) -> DataFrame:
    """Apply `func` separately to regular and hot keys. It must process each key independently.

    Regular keys are shuffled once for all the windows that `func` uses. Hot keys are sliced.
    `df` is read more than once, so it is checkpointed first unless `is_stored` is set.
    """
    df = df if is_stored else materialize(df)
    hot_keys = find_hot_keys(df, keys)
    is_hot = F.hash(*keys).isin(list(hot_keys))
    regular_df = func(
        df.where(~is_hot).repartition(*keys), KeyedWindows(tuple(keys), are_hot=False)
    )
    if not hot_keys:
        return regular_df
    return regular_df.unionByName(
        func(df.where(is_hot), KeyedWindows(tuple(keys), are_hot=True))
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: OrderSpec,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed per group in `order_by` order, slice by slice.

    `order_by` should be a total order within each group; ties are ordered arbitrarily.
    """
    local_df = materialize(
        _aggregate_within_slices(df, group_cols, order_by, aggregates)
    )
    # At most two groups per slice can span other slices, so the broadcast side is bounded by the
    # number of shuffle partitions, regardless of data size.
    offsets_df = F.broadcast(_compute_slice_offsets(local_df, aggregates))
    combined_cols = {
        name: F.expr(_COMBINE_TEMPLATES[agg.function].format(name, f"_carried.{name}"))
        for name, agg in aggregates.items()
    }
    return (
        local_df.join(offsets_df, ["_slice", "_group"], "left")
        .withColumns(combined_cols)
        .drop("_slice", "_group", "_part", "_carried")
    )


def _aggregate_within_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: OrderSpec,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the aggregates per slice, storing each group's slice totals on its first row."""
    sliced_df = df.repartitionByRange(*group_cols, *order_by).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    window = Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    local_cols = [agg.over(window).alias(name) for name, agg in aggregates.items()]
    total_cols = [
        agg._replace(through=_WHOLE_GROUP).over(window).alias(name)
        for name, agg in aggregates.items()
    ]
    slice_totals = F.when(F.row_number().over(window) == 1, F.struct(*total_cols))
    group_key = F.expr(
        f"struct({', '.join(group_cols) or '0 AS everything'}) AS _group"
    )
    return sliced_df.select("*", *local_cols, group_key, slice_totals.alias("_part"))


def _compute_slice_offsets(
    local_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the offsets that other slices contribute to each slice's first and last group."""
    boundary_groups_df = aggregate(
        local_df.where("_part IS NOT NULL"),
        ["_slice"],
        "array(min(struct(_group, _part)), max(struct(_group, _part))) AS ends",
    ).selectExpr("_slice", "inline(array_distinct(ends))")
    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_exprs = [
        (
            f"sum(_part.{name}) OVER (PARTITION BY _group) - _part.{name} AS {name}"
            if agg.through == _WHOLE_GROUP
            else f"{agg.function}(_part.{name}) OVER ({preceding_window}) AS {name}"
        )
        for name, agg in aggregates.items()
    ]
    return boundary_groups_df.selectExpr(
        "_slice", "_group", f"struct({', '.join(offset_exprs)}) AS _carried"
    )
