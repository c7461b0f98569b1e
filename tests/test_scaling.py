"""Check the distributed primitives against simple reference implementations."""

from itertools import combinations
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.settlements import match_timely_payments
from ledgerloom.scaling import graphs, joins, running, similarity, staging
from tests.support import assert_rows, make_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key",
        "hash(id) % 99 AS value",
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, as_if_large, group):
    result_df = running.with_running_aggregates(
        skewed,
        group,
        [F.desc("id")],
        n=running.row_number(),
        total=running.running_sum("value"),
        low=running.running_min("if(value > 96, id, NULL)"),
        high=running.running_max("value"),
        whole=running.group_sum("value"),
    )
    partition_clause = "PARTITION BY key" if group else ""
    agg_exprs = [
        "count(*)",
        "sum(value)",
        "min(if(value > 96, id, NULL))",
        "max(value)",
    ]
    window_exprs = [
        f"{agg_expr} OVER ({partition_clause} ORDER BY id DESC)"
        for agg_expr in agg_exprs
    ]
    assert_rows(
        result_df,
        skewed.selectExpr("*", *window_exprs, f"sum(value) OVER ({partition_clause})"),
    )
    hot_key_df = result_df.withColumn("task", F.spark_partition_id()).where("key = 7")
    assert hot_key_df.groupBy("task").count().agg(F.max("count")).first()[0] < 1200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS extra")
    assert_rows(
        joins.salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_salts_only_hot_keys(skewed, as_if_large):
    assert len(joins.find_hot_keys(skewed, ["key"])) == 2 and not joins.find_hot_keys(
        skewed, ["id"]
    )
    joined_df = joins.salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], "left"
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max("count")
    )
    assert max(row.n for row in partition_stats_df.collect()) < 1200


def test_salted_join_distributes_identical_rows(spark, as_if_large):
    facts_df = spark.range(0, 6000, 1, 12).selectExpr("7L AS key")
    joined_df = joins.salted_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 2000


def test_payment_matching_uses_skew_join_for_hot_bill(
    spark, as_if_large, configure, capsys
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    ledger_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id AS line_id",
        "id % 9 = 0 AS is_bill",
        "string(if(id % 9 = 0, id, 0)) AS doc_number",
        "'Acme' AS vendor",
        "id AS amount_value",
        "TIMESTAMP_NTZ '2025-01-01' AS entered_at",
    )
    matches_df = match_timely_payments(ledger_df.checkpoint(), 60)
    assert len(matches_df.collect()) == 8999
    matches_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_broadcasts_only_within_row_limit(spark, skewed, capsys):
    for limit, strategy in ((100, "BroadcastHashJoin"), (99, "SortMergeJoin")):
        skewed.join(joins.broadcast_if_small(spark.range(100), limit), "id").explain()
        assert strategy in capsys.readouterr().out


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_staging_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in staging.new_staging_path(
        spark, "x"
    )


def shuffled_names(rng: Random, count: int) -> list[str]:
    return [f"{rng.choice('aZé😀ｚ')}{n}" for n in rng.sample(range(count), count)]


def test_connected_components_handles_paths_hubs_and_cycles(spark):
    rng = Random(5)
    names = shuffled_names(rng, 3000)
    edges = [(names[n], names[n + 1]) for n in range(999)]
    edges += [(name, names[1000]) for name in names[1000:2000]]
    edges += [tuple(rng.choices(names[2000:], k=2)) for _ in range(600)] * 2
    rng.shuffle(edges)
    components = {name: {name} for name in names}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    edges_df = make_df(
        spark, [*edges, ("alone", None)], "a string, b string"
    ).repartition(4)
    assert_rows(
        graphs.connected_components(edges_df, chunk_rows=400),
        [
            (name, min(component))
            for name, component in components.items()
            if len(component) > 1
        ],
    )


def test_trace_roots_handles_chains_hubs_and_cycles(spark):
    rng = Random(6)
    names = shuffled_names(rng, 2000)
    parents = {names[n]: names[n - 1] if n else None for n in range(1200)}
    parents |= {names[700]: names[1000], names[1200]: names[1200], names[1201]: None}
    parents |= {
        name: rng.choice([names[300], rng.choice(names)]) for name in names[1202:]
    }

    def find_root_and_depth(node: str) -> tuple:
        for depth in range(len(names)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = make_df(spark, list(parents.items()), "node string, parent string")
    expected = [(name, *find_root_and_depth(name)) for name in names]
    assert_rows(
        graphs.trace_roots(edges_df.repartition(4, "node"), chunk_rows=400), expected
    )


@pytest.mark.parametrize(("first_width", "width"), [(400, 400), (1000, 8)])
@pytest.mark.parametrize(
    "task", [graphs._label_chunks, graphs._jump_pointers_in_chunks]
)
def test_graph_task_memory_is_bounded_with_long_node_names(task, first_width, width):
    def make_node_name(n: int) -> str:
        return str(n).zfill(width if n else first_width)

    def make_edge_batch(node_ids: range) -> pa.RecordBatch:
        nodes = [make_node_name(n + 1) for n in node_ids]
        parents = [make_node_name(n) for n in node_ids]
        if task is graphs._label_chunks:
            return pa.record_batch({"a": nodes, "b": parents})
        steps = [1] * len(nodes)
        done = [False] * len(nodes)
        return pa.record_batch(
            {"node": nodes, "target": parents, "steps": steps, "done": done}
        )

    edge_batches = (
        make_edge_batch(range(start, start + 2000)) for start in range(0, 200_000, 2000)
    )
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    row_count = 0
    for batch in task(graphs.CHUNK_ROWS, edge_batches):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        row_count += batch.num_rows
    assert row_count >= 200_000 and peak_bytes < 64 * 2**20


def test_graph_results_are_complete_when_chunked_by_bytes(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(graphs, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(graphs, "_RESULT_ROWS", 7)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rng = Random(8)
    names = [name * (40 if name[0] == "Z" else 1) for name in shuffled_names(rng, 1200)]
    path, cycle = names[:800], names[800:]
    edges = [*zip(path, [None, *path]), *zip(cycle, [cycle[-1], *cycle])]
    rng.shuffle(edges)
    edges_df = make_df(spark, edges, "node string, parent string").coalesce(1)
    assert_rows(
        graphs.connected_components(edges_df.toDF("a", "b")),
        [(name, min(component)) for component in (path, cycle) for name in component],
    )
    expected = [(name, path[0], depth) for depth, name in enumerate(path)]
    assert_rows(
        graphs.trace_roots(edges_df), expected + [(name, None, None) for name in cycle]
    )


@pytest.mark.parametrize(("threshold", "crowded_pairs"), [(0.75, 10**9), (0.6, 30)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold, crowded_pairs):
    rng = Random(7)
    token_sets = {n: set(rng.sample(range(14), rng.randint(1, 10))) for n in range(300)}
    scored_pairs = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in combinations(token_sets, 2)
    ]
    tokens_df = make_df(
        spark,
        [(n, list(tokens)) for n, tokens in token_sets.items()],
        "id int, tokens array<bigint>",
    )
    assert_rows(
        similarity.find_similar_pairs(tokens_df, threshold, crowded_pairs),
        [pair for pair in scored_pairs if pair[2] >= threshold],
    )
