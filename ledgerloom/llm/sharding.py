"""Assign records to evenly sized shards by range partitioning on sampled splitters.

Keys are sampled with probability proportional to record size, and the sample's quantiles split the
key space into ranges much smaller than a shard. The ranges are then measured exactly, and oversized
ones are resampled and split again. Each shard consists of consecutive ranges, so shards are sorted
by key and don't overlap. The exact row counts allow numbering the records without a window over a
whole shard.

Sampling and measuring read only a narrow table of keys and sizes. The full records are shuffled
once. The samples and splitters held on the driver grow with `num_shards / tolerance`, not with the
data size.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, LongType, StringType

from ledgerloom.functions.columns import ColumnOrName, aggregate, column, fence
from ledgerloom.llm.records import get_max_repeats, repeated, row_key
from ledgerloom.scaling.staging import materialize, get_shuffle_partitions

# Bytes counted per record in addition to its text.
RECORD_OVERHEAD = 16

_SAMPLES_PER_RANGE = 8
_LEAST, _GREATEST = -(2**63), 2**63 - 1

# A record's sort key, and a hash that breaks ties between records with the same key.
SortPosition = tuple[int | str, int]


class _Range(NamedTuple):
    number: int
    size: int
    rows: int
    lowest: SortPosition
    highest: SortPosition


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: ColumnOrName | None = None,
    scatter: bool = False,
    tolerance: float = 0.02,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns. Shards and slots are numbered from 0 without gaps.

    `size` is the text's length in UTF-8 bytes (0 for null) plus 16. Shards are ordered by `key`, a
    string or integer column, with nulls first. The default key is a hash of the text, which
    randomizes the corpus order and keeps identical texts adjacent. For training, `scatter` instead
    gives every row, including each duplicate, its own random key, at the cost of one more shuffle.

    A shard deviates from the target size (an even share of the total) by about one range at most.
    A range holds up to `tolerance` times the target size, or the size of the largest record if that
    is greater. Records with the same key stay in one shard unless they alone exceed the range
    limit, in which case they are split by a hash of all their columns. Duplicate rows each get a
    slot, and are also split if they exceed the limit. Null ids are treated like any other id. If
    there are too few rows, the last shards are empty, and empty input gives empty output. Existing
    columns with any of the three names are replaced.
    """
    if num_shards < 1 or not 0 < tolerance <= 1:
        raise ValueError("shards must be positive, and tolerance above 0 and at most 1")
    text = column(text_col)
    size = F.zeroifnull(F.octet_length(text)).cast("long") + RECORD_OVERHEAD
    position = F.struct(
        _sort_key(docs, F.xxhash64(text) if key is None else column(key)).alias("key"),
        row_key(docs, id_col).digest.alias("tie"),
    )
    # Spark incorrectly prunes a row packed in a struct across multiple generators, and with plain
    # aliases it infers a constraint for every subset of them. Inlining flat columns avoids both.
    aliases = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    aliased_cols = (column(name).alias(alias) for alias, name in aliases.items())
    record = F.struct(position.alias("place"), size.alias("size"), *aliased_cols)
    records = docs.select(F.inline(F.array(record)))
    records, sizes = (
        _assign_hash_keys(records, seed)
        if scatter
        else (records, records.drop(*aliases))
    )
    sizes = materialize(sizes)
    splitters, ranges, hot_ranges = _compute_splitters(
        sizes, num_shards, tolerance, seed
    )
    if hot_ranges:
        records = _salt_hot_keys(records, hot_ranges)
        sizes = materialize(_salt_hot_keys(sizes, hot_ranges))
        splitters, ranges, _ = _compute_splitters(sizes, num_shards, tolerance, seed)

    shard_ids, slot_offsets, partition_ids = (
        [0] * (len(splitters) + 1) for _ in range(3)
    )
    for shard, shard_ranges in enumerate(_pack_ranges(ranges, num_shards)):
        for key_range, slot in zip(
            shard_ranges, accumulate((r.rows for r in shard_ranges), initial=0)
        ):
            shard_ids[key_range.number], slot_offsets[key_range.number] = shard, slot
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    total_size = sum(r.size for r in ranges)
    for key_range, byte_offset in zip(
        ranges, accumulate((r.size for r in ranges), initial=0)
    ):
        partition_ids[key_range.number] = byte_offset * num_partitions // total_size

    index_in_range = F.expr(
        "row_number() OVER (PARTITION BY task, range ORDER BY place) - 1"
    )
    passthrough = [
        alias
        for alias in aliases
        if aliases[alias].lower() not in ("size", "shard", "slot")
    ]
    return (
        _with_range(records, splitters)
        .withColumn("task", _lookup_by_range(partition_ids).cast("int"))
        .repartitionById(num_partitions, "task")
        .select(
            *(F.col(alias).alias(aliases[alias]) for alias in passthrough),
            "size",
            _lookup_by_range(shard_ids).cast("int").alias("shard"),
            (_lookup_by_range(slot_offsets) + index_in_range).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Each file holds consecutive slots in order, and a large shard spans many files.
    """
    sort_by_slot(sharded_df).write.partitionBy("shard").parquet(path)


def sort_by_slot(sharded_df: DataFrame) -> DataFrame:
    """Sort the output of `assign_shards` within partitions, for writing partitioned by `shard`."""
    return sharded_df.sortWithinPartitions("shard", "slot")


def _sort_key(docs: DataFrame, key: Column) -> Column:
    data_type = docs.select(key).schema[0].dataType
    if isinstance(data_type, IntegralType):
        return F.coalesce(key.cast("long"), F.lit(_LEAST))
    if data_type == StringType():
        return F.coalesce(F.make_valid_utf8(key), F.lit(""))
    raise TypeError(
        f"a sharding key is text or an integer, not {data_type.simpleString()}"
    )


def _assign_hash_keys(records: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the records and their size table, keyed by a hash of content and duplicate index."""
    group_cols = ["place", "size"]
    count_expr = "count(*) AS repeats"
    sizes = materialize(aggregate(records, group_cols, count_expr))
    hashed_position = F.expr(
        f"struct(xxhash64(place, repeat, {seed}) AS key, place.tie)"
    )
    max_repeats = get_max_repeats(sizes)
    payload_exprs = [
        f"first({name}) AS {name}" for name in records.drop(*group_cols).columns
    ]
    return tuple(
        repeated(counts_df, max_repeats)
        .withColumn("place", hashed_position)
        .drop("repeat")
        for counts_df in (
            aggregate(records, group_cols, count_expr, *payload_exprs),
            sizes,
        )
    )


def _compute_splitters(
    sizes: DataFrame, num_shards: int, tolerance: float, seed: int
) -> tuple[list[SortPosition], list[_Range], list[_Range]]:
    """Split oversized ranges repeatedly, and return the splitters, non-empty ranges and hot ranges.

    A hot range is oversized but cannot be split, because it holds only duplicates of a single row.
    """
    splitters: list[SortPosition] = []
    ranges = _measure_ranges(sizes, splitters)
    if not ranges:
        return splitters, ranges, []
    shard_size = ranges[0].size / num_shards
    max_record_size = sizes.agg(F.max("size")).first()[0]
    limit = tolerance * shard_size
    single_key_limit = max(limit, min(max_record_size, shard_size))

    def is_oversized(r: _Range) -> bool:
        is_single_key = r.lowest[0] == r.highest[0]
        return r.rows > 1 and r.size > (single_key_limit if is_single_key else limit)

    while oversized := [r for r in ranges if is_oversized(r) and r.lowest != r.highest]:
        sampled = _sample_splitters(
            sizes, splitters, oversized, limit / 2, seed + len(splitters)
        )
        splitters = sorted({*splitters, *sampled})
        ranges = _measure_ranges(sizes, splitters)
    return splitters, ranges, list(filter(is_oversized, ranges))


def _salt_hot_keys(records: DataFrame, hot_ranges: list[_Range]) -> DataFrame:
    """Salt the tiebreaker of the records in `hot_ranges` so each has a distinct sort position."""
    counts = [
        {"key": r.lowest[0], "tie": r.lowest[1], "repeats": r.rows} for r in hot_ranges
    ]
    counts_array = _array_literal(
        counts, records.selectExpr("place.*", "0L AS repeats").schema
    )
    # Safe to broadcast: hot ranges are oversized, so there are fewer than `num_shards / tolerance`.
    hot_keys = F.broadcast(
        records.sparkSession.tvf.inline(counts_array).selectExpr(
            "struct(key, tie) AS place", "repeats"
        )
    )
    numbered_df = repeated(
        records.join(hot_keys, "place").dropDuplicates(["place"]),
        max(r.rows for r in hot_ranges),
    )
    salted_position = F.col("place").withField("tie", F.xxhash64("place.tie", "repeat"))
    return records.join(hot_keys, "place", "left_anti").unionByName(
        numbered_df.withColumn("place", salted_position).drop("repeat")
    )


def _sample_splitters(
    sizes: DataFrame,
    splitters: list[SortPosition],
    oversized: list[_Range],
    target_size: float,
    seed: int,
) -> list[SortPosition]:
    """Sample new splitters about `target_size` bytes apart, at least one per `oversized` range."""
    interval = target_size / _SAMPLES_PER_RANGE
    needs_split = [0] * (len(splitters) + 1)
    for r in oversized:
        needs_split[r.number] = 1
    # A record is sampled with probability size / interval, so it represents at least `interval` bytes.
    uniform_expr = f"(xxhash64(place, {seed}) >>> 11) / {2**53}"
    sampled_df = _with_range(
        sizes.where(f"{uniform_expr} * {interval!r}D < size"), splitters
    )
    weights_df = aggregate(
        sampled_df.where(_lookup_by_range(needs_split) == 1),
        ["range", "place.key", "place.tie"],
        f"sum(greatest(size, {interval!r}D)) AS weight",
    )
    samples = {
        n: list(rows)
        for n, rows in groupby(sorted(weights_df.collect()), lambda row: row[0])
    }

    new_splitters = []
    for r in oversized:
        quantiles, running_weight = [], 0.0
        for _, key, tie, weight in samples.get(r.number, []):
            if running_weight + weight > target_size:
                quantiles.append((key, tie))
                running_weight = 0.0
            running_weight += weight
        fallback = r.highest
        if r.lowest[0] != r.highest[0]:
            quantiles, fallback = _align_to_key_boundaries([r.lowest, *quantiles]), (
                r.highest[0],
                _LEAST,
            )
        new_splitters += [pos for pos in quantiles if r.lowest < pos <= r.highest] or [
            fallback
        ]
    return new_splitters


def _align_to_key_boundaries(positions: list[SortPosition]) -> list[SortPosition]:
    """Return a splitter before each key, and another after each hot key with multiple positions."""
    counts = Counter(key for key, _ in positions)
    return [(key, _LEAST) for key in counts] + [
        (key, _GREATEST) for key in counts if counts[key] > 1
    ]


def _measure_ranges(sizes: DataFrame, splitters: list[SortPosition]) -> list[_Range]:
    ranged_df = _with_range(sizes, splitters)
    stats_df = aggregate(
        ranged_df, ["range"], "sum(size)", "count(*)", "min(place)", "max(place)"
    )
    return sorted(
        _Range(*stats, tuple(low), tuple(high))
        for *stats, low, high in stats_df.collect()
    )


def _pack_ranges(ranges: list[_Range], num_shards: int) -> list[list[_Range]]:
    """Group consecutive ranges into shards, each targeting an even share of the remaining size."""
    # Cap the weights: a record larger than a shard fills one, and mustn't inflate the others' target.
    shard_size = sum(r.size for r in ranges) / num_shards
    weights = [min(r.size, shard_size) for r in ranges]
    shards = [[]]
    current_weight = 0.0
    remaining_weight = sum(weights)
    for i, (key_range, weight) in enumerate(zip(ranges, weights)):
        remaining_shards = num_shards - len(shards)
        is_full = current_weight + weight / 2 > remaining_weight / (
            remaining_shards + 1
        )
        if (
            current_weight
            and remaining_shards
            and (is_full or len(ranges) - i <= remaining_shards)
        ):
            shards.append([])
            current_weight, remaining_weight = 0.0, remaining_weight - current_weight
        shards[-1].append(key_range)
        current_weight += weight
    return shards


def _with_range(records: DataFrame, splitters: list[SortPosition]) -> DataFrame:
    """Add `range`, the number of splitters at or before the record's position, by binary search."""
    splitter_rows = [{"key": key, "tie": tie} for key, tie in splitters]
    bounds = _array_literal(splitter_rows, records.schema["place"].dataType)
    strides = _array_literal(
        [2**n for n in reversed(range(len(splitters).bit_length()))], LongType()
    )

    def search_step(count: Column, stride: Column) -> Column:
        candidate = count + stride.cast("int")
        return F.when(
            F.get(bounds, candidate - 1) <= F.col("place"), candidate
        ).otherwise(count)

    # Without the fence, Spark would evaluate the search on a local relation before constant folding.
    return fence(records, ["place"]).withColumn(
        "range", F.aggregate(strides, F.lit(0), search_step)
    )


def _lookup_by_range(values: Sequence[int]) -> Column:
    return F.get(_array_literal(values, LongType()), F.col("range"))


def _array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build a large array from one literal, since `lit` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))
