import random
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import records
from ledgerloom.llm.queries import document_shards
from ledgerloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_documents,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def record_size(text):
    return len((text or "").encode()) + 16


def assert_balanced(sharded_rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in sharded_rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(num_shards))
    target_size = sum(row.size for row in sharded_rows) / num_shards
    tolerance = max(0.02 * target_size, *(row.size for row in sharded_rows))
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert abs(sum(row.size for row in rows) - target_size) <= tolerance


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [f"{n // 2} " + "é" * (n // 2 % 50) for n in range(6000)] + [
        "one hot text " * 4
    ] * 3000
    rng.shuffle(texts)
    return [*enumerate(texts), (None, None), (None, ""), (-1, None), (0, texts[0])]


def test_only_hot_keys_are_split_across_shards(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    sharded = assign_shards(docs, 7).collect()
    assert_rows(
        [(r.doc_id, r.text, r.size) for r in sharded],
        [(*r, record_size(r[1])) for r in rows],
    )
    assert_balanced(sharded, 7)
    assert sharded[0]["place"] == "my place" and sharded[0]["a.b"] == "my a.b"
    shards_by_text = defaultdict(set)
    for row in sharded:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "one hot text " * 4
    ]


def test_shards_are_sorted_by_key_regardless_of_partitioning(spark, rows, configure):
    sharded = assign_shards(make_documents(spark, rows), 5, key="text").collect()
    assert_balanced(sharded, 5)
    texts = [
        row.text or "" for row in sorted(sharded, key=lambda row: (row.shard, row.slot))
    ]
    assert texts == sorted(texts)
    configure("spark.sql.shuffle.partitions", "7")
    assert_rows(
        assign_shards(make_documents(spark, rows[::-1]), 5, key="text"), sharded
    )


@pytest.mark.parametrize("key", [None, "text"])
def test_heavily_duplicated_row_is_split_across_shards(spark, monkeypatch, key):
    monkeypatch.setattr(records, "REPEATS_PER_RUN", 300)
    rows = [(n, f"text {n}", n) for n in range(3000)] + [
        (7, "the same row", None)
    ] * 2500
    rows += [(None, "the same text", n % 700) for n in range(1400)] + [
        (None, None, None)
    ] * 200
    sharded = assign_shards(
        make_df(spark, rows, "doc_id long, text string, n int"), 9, key=key
    )
    sharded = sharded.collect()
    assert_rows([row[:3] for row in sharded], rows)
    assert_balanced(sharded, 9)


def test_oversized_record_leaves_no_shard_empty(spark):
    rows = [(n, "x" * (500_000 if n == 90 else 50)) for n in range(100)]
    assert_balanced(
        assign_shards(make_documents(spark, rows), 20, key="doc_id").collect(), 20
    )


def test_fewer_rows_than_shards(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
    sharded = assign_shards(
        make_documents(spark, [(1, "a"), (1, "a"), (2, "b")]), 4, key="doc_id"
    )
    assert_rows(
        sharded.select("doc_id", "shard", "slot"), [(1, 0, 0), (1, 1, 0), (2, 2, 0)]
    )


def test_files_hold_contiguous_slots_after_single_shuffle(spark, rows, tmp_path):
    sharded = assign_shards(make_df(spark, rows, "doc_id long, text string"), 2)
    assert get_physical_plan(sharded).count("Exchange") == 1
    write_shards(sharded, str(tmp_path / "shards"))
    for path in Path(tmp_path).rglob("*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )


def test_document_shards_query_is_balanced_and_complete(spark, tables):
    sharded = document_shards(spark, tables).collect()
    assert_balanced(sharded, 40)
    texts = read_table_rows(tables, "documents", "doc_id", "text")
    assert_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in sharded
        ],
        [
            (doc_id, record_size(text), zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in texts
        ],
    )


def test_shards_match_global_sort_split_near_exact_quantiles(spark):
    rng = random.Random(11)
    rows = [(n, "x" * rng.randrange(200)) for n in rng.sample(range(10**6), 5000)]
    sharded = assign_shards(make_documents(spark, rows), 8, key="doc_id").collect()
    sharded.sort(key=lambda row: (row.shard, row.slot))
    assert [(row.doc_id, row.text) for row in sharded] == sorted(rows)
    target_size = sum(record_size(text) for _, text in rows) / 8
    cumulative_size = 0
    for row in sharded:
        assert (
            int(cumulative_size / target_size - 0.03)
            <= row.shard
            <= int(cumulative_size / target_size + 0.03)
        )
        cumulative_size += record_size(row.text)


def test_scatter_preserves_columns_and_is_deterministic(spark, rows):
    docs = with_conflicting_columns(
        make_documents(spark, rows[-500:] * 2 + rows[:1] * 500)
    )
    sharded = assign_shards(docs, 5, scatter=True)
    assert_balanced(sharded.collect(), 5)
    assert_rows(
        sharded.select("doc_id", "text", "place"),
        docs.select("doc_id", "text", "place"),
    )
    assert_rows(assign_shards(docs.repartition(5), 5, scatter=True), sharded)


@pytest.mark.parametrize("scatter", [False, True])
def test_column_pruning_on_wide_table_with_duplicate_rows(spark, tmp_path, scatter):
    rows = [(n, f"text {n}") for n in range(300)] + [(1, "pile")] * 200
    extra_columns = (f"doc_id + {n} AS extra_{n}" for n in range(40))
    make_documents(spark, rows).selectExpr("*", *extra_columns).write.parquet(
        str(tmp_path / "wide")
    )
    sharded = assign_shards(
        spark.read.parquet(str(tmp_path / "wide")), 5, scatter=scatter
    )
    assert_rows(sharded.select("doc_id", "text"), rows)
    assert len(sharded.collect()) == len(rows)
