"""Helpers shared by the column functions and operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert `value` to a Column, treating a string as an exact column name."""
    return value if isinstance(value, Column) else F.col(quoted(value))


def expression(value: Column | str) -> Column:
    """Convert `value` to a Column, treating a string as a SQL expression."""
    return value if isinstance(value, Column) else F.expr(value)


def remembered(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize the expression returned by `build`, keyed on column names and options.

    Each expression node takes several JVM calls to construct, and every job and micro-batch
    requests the same large parsing expressions.
    """

    @lru_cache(maxsize=256)
    def cached_build(_context, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        if any(isinstance(arg, (Column, list)) for arg in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper


def evaluate_once(value: Column) -> Column:
    """Prevent re-evaluation of `value` in a `select` that is followed by a filter.

    Catalyst inlines a projected expression into every predicate that references it, so a parsed
    date compared with two bounds would be parsed four times. The output of a single-row generator
    is not inlined, stays within whole-stage codegen, and still allows pushdown of other filters.
    """
    return F.explode(F.array(value))


def fence(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Apply the `evaluate_once` optimization barrier to existing columns, moving them to the end.

    Also needed before an `explode`: codegen defers evaluating a column until its first use, which
    would recompute it for every exploded row.
    """
    column_list = ", ".join(names)
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column | str
) -> DataFrame:
    """Group by `keys` and compute `agg_exprs`. Each item is a Column or a SQL expression."""
    return rows.groupBy(*map(expression, keys)).agg(*map(expression, agg_exprs))


def find_missing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` missing from `rows`. Unlike Spark, this check is case-sensitive."""
    existing_columns = set(rows.columns)
    return [name for name in dict.fromkeys(names) if name not in existing_columns]
