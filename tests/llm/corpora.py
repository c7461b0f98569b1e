"""Small corpora and brute-force reference helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "size",
    "words",
    "position",
    "spans",
    "line",
    "numbers",
    "place",
    "range",
    "copies",
    "count",
    "rank",
    "best",
    "Shard",
    "_salt",
    "_slice",
    "a.b",
    "c `d`",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_documents(spark, rows) -> DataFrame:
    return make_df(spark, rows, DOCS_SCHEMA).repartition(3)


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def read_table_rows(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{tables_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[frozenset[int]]:
    """Return the connected component of each node, computed by brute force over all pairs."""
    components = [{node} for node in range(num_nodes)]
    for a, b in combinations(range(num_nodes), 2):
        if components[a] is not components[b] and has_edge(a, b):
            components[a] |= components[b]
            for member in components[a]:
                components[member] = components[a]
    return [frozenset(component) for component in components]


def min_id(rows: Sequence[tuple], component: frozenset[int]) -> int | None:
    return min((rows[i][0] for i in component if rows[i][0] is not None), default=None)


def edit_distance(left: Sequence, right: Sequence) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory that `func` allocates for Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(*plans: str) -> None:
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def capture_checkpoint_plans(spark, monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of every DataFrame checkpointed after this call."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans
