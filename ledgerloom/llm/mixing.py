"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of `target / source size`. The cumulative sum of these
counts within a source, shifted by a single random offset, gives each document an interval. The
document is sampled once for every integer in its interval, so its copy count is always the expected
count rounded down or up.

Documents are sorted by size, so every size is sampled at the source's rate and the sampled word
count differs from the target by less than the source's longest document. Cumulative sums use exact
decimals and are computed in slices, so a skewed source is still spread over all tasks and the
result is independent of partitioning and retries. Duplicate rows are adjacent in the sort order,
so any number of them is aggregated into one longer interval.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isfinite

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate, column
from ledgerloom.llm.records import get_max_repeats, repeated, row_key, join_rows_by_key
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.running import (
    group_sum,
    row_number,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.scaling.staging import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the total word count of a mix and each source's share of it.

    `weights` maps source names to weights; unlisted sources are excluded. If it is a sequence, the
    weights are assigned round-robin to the sources in code point order, nulls last. The mix targets
    `volume` times the corpus word count. Each source is capped at `max_epochs` times its own word
    count, and any shortfall is redistributed by weight among the others, up to their own caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.volume, self.max_epochs]
        if not weights or not all(isfinite(value) and value >= 0 for value in values):
            raise ValueError("a recipe needs weights, and finite numbers of at least 0")


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, `source`, `size`, `source_size`, source `target` and sampled `copies`.

    Sizes count words delimited by ASCII whitespace. Null or blank text has size 0 and is sampled at
    its source's rate; a source with no words contributes nothing. Null is a valid source and id.
    Ties on size are broken by a seeded hash of the id, and duplicate rows are sampled individually.
    Texts are never truncated, so a very long one can make its source miss the target by up to its
    length. Other columns are ignored, and empty input gives empty output.
    """
    docs = docs.select(*map(column, dict.fromkeys([id_col, text_col, source_col])))
    intervals = _compute_sampling_intervals(docs, config, id_col, text_col, source_col)
    return repeated(intervals, get_max_repeats(intervals)).select(
        F.col("key.id").alias(id_col),
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        (_cumulative_copies("repeat + 1") - _cumulative_copies("repeat"))
        .cast("int")
        .alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the sampled rows with all their columns, each repeated as `plan_mix` specifies."""
    intervals = _compute_sampling_intervals(docs, config, id_col, text_col, source_col)
    copy_counts = intervals.select(
        "key",
        (_cumulative_copies("repeats") - _cumulative_copies("0")).alias("repeats"),
    )
    rows = join_rows_by_key(docs, row_key(docs, id_col), copy_counts)
    return repeated(rows, get_max_repeats(copy_counts)).select("row.*")


def _cumulative_copies(repeats: str) -> Column:
    """Return the floor of the cumulative sum after the given number of repeats of a row."""
    return F.expr(f"bigint(floor(start + {_expected(repeats)}))")


def _expected(repeats: str) -> str:
    # Higher-precision operands would make Spark round the product.
    return f"cast(expected * cast({repeats} AS decimal(13)) AS decimal(32, 15))"


def _compute_sampling_intervals(
    docs: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Return each distinct row's `repeats` and the `start` of its sampling interval."""
    source_name = column(source_col).cast("string")
    doc_sizes = docs.select(
        row_key(docs, id_col),
        F.struct(
            source_name.isNull().alias("unnamed"), source_name.alias("name")
        ).alias("source"),
        F.zeroifnull(F.regexp_count(column(text_col), F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
    )
    row_counts = materialize(
        aggregate(doc_sizes, doc_sizes.columns, "count(*) AS repeats")
    )
    sources = materialize(
        aggregate(row_counts, ["source"], "sum(size * repeats) AS source_size")
    )
    with_rates = lookup_join(
        row_counts, materialize(_compute_sampling_rates(sources, config)), ["source"]
    )
    order_by = ["size", F.xxhash64("key.id", F.lit(config.seed)), "key"]
    interval_length = _expected("repeats")
    cumulative = with_running_aggregates(
        with_rates, ["source"], order_by, through=running_sum(interval_length)
    )
    return cumulative.selectExpr(
        "*", f"cast(through AS decimal(32, 15)) - {interval_length} + offset AS start"
    )


def _compute_sampling_rates(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's `target` word count, `expected` copies per document and `offset`."""
    weighted = _assign_weights(sources, config.weights).withColumn(
        "most", F.col("source_size") * float(config.max_epochs)
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(weighted, config.volume), "most"
    )
    return weighted.withColumn("target", target).selectExpr(
        "source",
        "source_size",
        "target",
        "cast(zeroifnull(try_divide(target, source_size)) AS decimal(24, 15)) AS expected",
        f"pmod(xxhash64(source, {config.seed}), {10**15}) * 1e-15BD AS offset",
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            ((name is None, name), float(weight)) for name, weight in weights.items()
        ]
        schema = "source struct<unnamed: boolean, name: string>, weight double"
        weights_df = sources.sparkSession.createDataFrame(rows, schema)
        return sources.join(weights_df, "source", "left").fillna({"weight": 0.0})
    weight_array = F.lit([float(weight) for weight in weights])
    numbered = with_running_aggregates(sources, [], ["source"], number=row_number())
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", F.get(weight_array, weight_index)).drop(
        "number"
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Find the water-filling level at which `least(weight * level, most)` sums to the mix size.

    Sources reach their cap in order of `most / weight`. Each source gives a candidate level by
    treating those before it as capped and splitting the remainder among the rest. No candidate
    exceeds the true level and one of them equals it, so the maximum is the solution.
    """
    cumulative = with_running_aggregates(
        sources.selectExpr(
            "source", "source_size", "weight", "if(weight > 0, most, 0) AS most"
        ),
        [],
        [F.expr("try_divide(most, weight)").desc(), "source"],
        open_weight=running_sum("weight"),
        open_most=running_sum("most"),
        all_most=group_sum("most"),
        corpus=group_sum("source_size"),
    )
    level = (
        f"try_divide(corpus * {float(volume)!r}D - (all_most - open_most), open_weight)"
    )
    return cumulative.selectExpr(f"max({level})").first()[0] or 0.0
