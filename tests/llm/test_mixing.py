import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerloom.llm import records
from ledgerloom.llm.mixing import WORD_PATTERN, MixConfig, mix_sources, plan_mix
from ledgerloom.llm.queries import source_mix
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import assert_rows, to_multiset, make_df

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig((3, 1, 2), volume=1.5, max_epochs=2)


def reference_targets(sizes, weights, volume, max_epochs):
    """Compute per-source targets by iteratively capping sources and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            name: weight
            for name, weight in weights.items()
            if weight and name not in capped
        }
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name for name, share in shares.items() if share > max_epochs * sizes[name]
        ]
        if not over_cap:
            return defaultdict(float, capped | shares)
        capped |= {name: max_epochs * sizes[name] for name in over_cap}


def assert_valid_plan(plan, rows, recipe):
    doc_sizes = [
        (doc_id, source, len(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text, source in rows
    ]
    assert_rows([(row.doc_id, row.source, row.size) for row in plan], doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    weights = recipe.weights
    if not isinstance(weights, dict):
        names = sorted(source_sizes, key=lambda name: (name is None, name))
        weights = {name: weights[n % len(weights)] for n, name in enumerate(names)}
    targets = reference_targets(source_sizes, weights, recipe.volume, recipe.max_epochs)
    for source, size in source_sizes.items():
        source_rows, target = [row for row in plan if row.source == source], targets[
            source
        ]
        rate = round(target / size, 12) if size else 0
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(["web", "Z", "é", "", None], [12, 2, 1, 3, 2], k=400)
    rows = [
        (n, "word\xa0! " * rng.choice([1, 1, 5, 40]), name)
        for n, name in enumerate(sources)
    ]
    edge_cases = [
        (400, None, "web"),
        (401, "", "mute"),
        (None, "a\tb\x0bc", "Z"),
        (402, "w " * 9000, ""),
    ]
    return [*rows, *edge_cases, *rows[:20]]


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        MixConfig({"web": 1, None: 5, "Z": 0, "absent": 9}, 0.2),
        MixConfig([1], 50, 2.5),
    ],
)
def test_sources_reach_their_targets(spark, rows, recipe):
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    assert_valid_plan(plan_mix(docs, recipe).collect(), rows, recipe)


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, request):
    copies = Counter()
    for row in plan_mix(make_df(spark, rows, SCHEMA), RECIPE).collect():
        copies[row.doc_id] += row.copies
    request.getfixturevalue("as_if_large")
    docs = with_conflicting_columns(make_df(spark, rows[::-1], SCHEMA).repartition(5))
    docs = docs.selectExpr("*", "map(1, 2) AS tags")
    mixed = mix_sources(docs, RECIPE)
    assert mixed.columns == docs.columns
    expected = Counter({row: copies[row[0]] for row in rows})
    assert to_multiset(mixed.select("doc_id", "text", "source")) == +expected


def test_heavily_duplicated_row_is_split_across_partitions(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(records, "REPEATS_PER_RUN", 50)
    rows = [(n, "some words", "b") for n in range(900)] + [
        (7, "the same row", "a")
    ] * 3000
    docs = make_df(spark, rows, SCHEMA)
    recipe = MixConfig([3, 1], volume=1.3, max_epochs=2)
    plan = plan_mix(docs, recipe).collect()
    assert_valid_plan(plan, rows, recipe)
    mixed = (
        mix_sources(docs, recipe)
        .selectExpr("source", "spark_partition_id() AS task")
        .collect()
    )
    rows_per_task = Counter(row.task for row in mixed if row.source == "a")
    assert rows_per_task.total() == sum(row.copies for row in plan if row.source == "a")
    assert max(rows_per_task.values()) < rows_per_task.total() / 4


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_df(spark, [], SCHEMA), RECIPE).collect() == []


@pytest.mark.parametrize("weights", [[], [-1], {"a": math.nan}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)


def test_source_mix_query_returns_valid_plan(spark, tables):
    plan = source_mix(spark, tables).collect()
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in plan)
    assert_valid_plan(
        plan, read_table_rows(tables, "documents", "doc_id", "text", "source"), RECIPE
    )


def test_mix_matches_sequential_systematic_sampling_per_source(spark, rows):
    docs = make_df(spark, rows, SCHEMA)
    copies = Counter()
    hashes_df = docs.selectExpr(
        "doc_id",
        "xxhash64(doc_id, 0)",
        f"pmod(xxhash64(source IS NULL, source, 0), {10**15})",
    )
    hashes_by_id = {doc_id: hashes for doc_id, *hashes in hashes_df.collect()}
    plan = sorted(
        plan_mix(docs, RECIPE).collect(),
        key=lambda row: (row.size, hashes_by_id[row.doc_id]),
    )
    position = {
        row.source: Decimal(hashes_by_id[row.doc_id][1]).scaleb(-15) for row in plan
    }
    for row in plan:
        prev_position = position[row.source]
        position[row.source] += round(Decimal(row.target / (row.source_size or 1)), 15)
        copies[row.doc_id] += math.floor(position[row.source]) - math.floor(
            prev_position
        )
    assert Counter(row.doc_id for row in mix_sources(docs, RECIPE).collect()) == +copies
