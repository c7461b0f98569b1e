"""Benchmark decontamination with spaced seeds, using only built-in Spark functions.

A document overlaps a benchmark item when a window of words matches it with at most a few
substitutions. Exact n-gram matching misses such a window as soon as one word changes. A spaced seed
hashes the words at the 1s of a mask and ignores those at its 0s. A small set of masks can be chosen
so that at least one avoids the substituted words at any positions (Kucherov, Noé and Roytberg,
"Multiseed lossless filtration", 2005). The two sides are joined on seed, and the window around each
hit is then verified word by word.

Benchmarks contain many boilerplate phrases whose seeds map to thousands of windows. For these hot
(`crowded`) seeds, both sides are rehashed with maximum-weight masks, which ignore no more words
than the substitution limit. Only true matches share a join key under these masks.

The corpus is tokenized once and never shuffled. Its seeds are prefiltered with a fixed-size Bloom
filter, so only likely hits leave the scan stage, regardless of benchmark size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate, column, fence
from ledgerloom.llm.bitmaps import screened
from ledgerloom.llm.records import pack_columns, text_key
from ledgerloom.scaling.joins import is_broadcastable, lookup_join, salted_join
from ledgerloom.scaling.staging import materialize

# A seed in more windows than this is treated as a hot key. Affects performance, never results.
CROWDED_ABOVE = 64

# Unicode blocks of scripts written without word spacing: Thai and Lao, Myanmar, Khmer, kana, Han.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)

_MATCH_COLUMNS = ["key", "first_word", "length", "substitutions", "holders"]


def _mask_positions(mask: str, offset: int = 0) -> list[int]:
    return [offset + i for i, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks guaranteed to detect every such overlap.

    Items with fewer than `shortest_passage` words, such as "Yes", occur in most texts, so they
    match only when they make up the entire document.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    shortest_passage: int = 4

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= set("01") and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of 1s and 0s, and begins and ends with a 1"
            )
        if self.tolerance(self.window) < max(self.substitutions, 0):
            raise ValueError(
                f"these masks can miss a window of {self.window} words "
                f"with {self.substitutions} substitutions"
            )

    def placements(self, length: int) -> list[tuple[str, int]]:
        """Return every (mask, offset) that fits in `length` words, or an all-1s mask if none do."""
        fitting = [
            (mask, offset)
            for mask in self.masks
            for offset in range(length - len(mask) + 1)
        ]
        return fitting if fitting or length < 1 else [("1" * length, 0)]

    def tolerance(self, length: int) -> int:
        """Return the most substitutions, up to the limit, that guarantee detection, or -1."""
        position_sets = [
            set(_mask_positions(mask, offset))
            for mask, offset in self.placements(length)
        ]
        for count in range(self.substitutions + 1):
            for substituted in combinations(range(length), count):
                if not any(
                    positions.isdisjoint(substituted) for positions in position_sets
                ):
                    return count - 1
        return self.substitutions

    def bit(self, mask: str, offset: int) -> int:
        """Return the bit flag for a placement. Collisions affect only performance."""
        all_placements = self.placements(self.window)
        return (
            1 << all_placements.index((mask, offset)) % 63
            if (mask, offset) in all_placements
            else 1
        )

    def survivors(self, length: int) -> dict[tuple[int, ...], int]:
        """Map each combination of substituted positions to a bitmask of the unaffected seeds."""
        seed_positions = [
            (self.bit(*p), set(_mask_positions(*p))) for p in self.placements(length)
        ]
        return {
            substituted: sum(
                {
                    bit
                    for bit, positions in seed_positions
                    if positions.isdisjoint(substituted)
                }
            )
            for count in range(self.tolerance(length) + 1)
            for substituted in combinations(range(length), count)
        }


class _Matches(NamedTuple):
    """Verified document `windows`, and an `items` lookup from `holders` hash to `item_ids`."""

    windows: DataFrame
    items: DataFrame


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, a `contaminated` flag and the `spans` that overlap the benchmark.

    `benchmark` must have `item_id` and `text` columns. Text is tokenized into lowercase runs of
    letters, marks and digits, ignoring punctuation and whitespace. In scripts without spaces, each
    letter is a word. Overlapping windows are merged into a span with a zero-based `first_word` and
    `last_word`, the maximum `substitutions` needed by any window, and all matching `item_ids`.

    Items shorter than the window are compared in full, allowing the substitutions that
    `SpacedSeeds.tolerance` returns for their length. Only null texts and texts without words can
    never match. Texts are never truncated, and a task needs about 100 bytes per word. Null IDs are
    treated like any other ID but are omitted from `item_ids`. Duplicate documents are preserved
    and duplicate items count once. Other columns are ignored. If the benchmark is empty, no
    document is contaminated.
    """
    spans = _merge_spans(_find_matches(docs, benchmark, seeds, id_col, text_col))
    keys = materialize(docs.select(text_key(id_col, text_col)))
    return salted_join(keys, spans.hint("merge"), ["key"], "left").select(
        F.col("key.id").alias(id_col),
        F.expr("spans IS NOT NULL AS contaminated"),
        F.expr("coalesce(spans, array()) AS spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_benchmark_overlaps` flags as contaminated, keeping all columns."""
    windows = _find_matches(docs, benchmark, seeds, id_col, text_col).windows
    contaminated = materialize(windows.select("key").distinct())
    rows = pack_columns(docs, text_key(id_col, text_col))
    if is_broadcastable(contaminated):
        return rows.join(F.broadcast(contaminated), "key", "left_anti").select("row.*")
    # Too many keys to broadcast, but still a small fraction of the corpus, so use a Bloom filter
    # to keep most rows out of the shuffle.
    candidates = screened(rows, contaminated, "xxhash64(key)")
    false_positives = salted_join(
        candidates, contaminated.hint("merge"), ["key"], "left_anti"
    )
    true_negatives = screened(rows, contaminated, "xxhash64(key)", "left_anti")
    return true_negatives.unionByName(false_positives).select("row.*")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    id_col: str,
    text_col: str,
) -> _Matches:
    windows = materialize(_build_benchmark_windows(benchmark, seeds))
    items = windows.select("holders", "item_ids").dropDuplicates(["holders"])
    lengths = windows.agg(F.collect_set("length")).first()[0] or [seeds.window]
    seed_index = _explode_seeds(windows.drop("item_ids"), seeds, lengths)
    seed_counts = materialize(aggregate(seed_index, ["seed"], "count(*) AS windows"))
    tokenized = docs.select(
        text_key(id_col, text_col), _hash_words(column(text_col)).alias("words")
    )
    hits = materialize(_prefilter_seed_hits(tokenized, seed_counts, seeds, lengths))

    matched_seeds = materialize(
        seed_counts.join(hits.select("seed").distinct(), "seed", "left_semi")
    )
    seed_index = materialize(lookup_join(seed_index, matched_seeds, ["seed"]))
    is_hot = F.col("windows") > CROWDED_ABOVE
    cold_matches = _verify_candidates(
        _build_candidates(hits, seed_index.where(~is_hot)), seeds
    ).select(_MATCH_COLUMNS)
    if matched_seeds.where(is_hot).isEmpty():
        return _Matches(cold_matches, items)
    hot_matches = _match_hot_seeds(hits, seed_index.where(is_hot), items, seeds)
    return _Matches(
        cold_matches.union(hot_matches.windows), items.union(hot_matches.items)
    )


def _hash_words(text: Column) -> Column:
    text = F.make_valid_utf8(text)
    spaced = F.regexp_replace(text, _UNSPACED_SCRIPT_PATTERN + r"\p{M}*+", " $0 ")
    lowercased = F.lower(
        F.when(F.octet_length(text) == F.length(text), text).otherwise(spaced)
    )
    words = F.split(lowercased, r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _seed_hash_expr(mask: str, words_col: str, start: str) -> str:
    hash_args = ", ".join(
        f"get({words_col}, {start} + {i})" for i in _mask_positions(mask)
    )
    return f"xxhash64({int(mask, 2)}, {hash_args})"


def _build_benchmark_windows(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each distinct window (`expected`) with its `item_ids` and their hash (`holders`)."""
    items = benchmark.select("item_id", _hash_words(F.col("text")).alias("words"))
    starts = f"sequence(1, greatest(size(words) - {seeds.window} + 1, 1))"
    windows = aggregate(
        fence(items, ["words"])
        .where("size(words) > 0")
        .selectExpr("*", f"explode({starts}) AS start"),
        [f"slice(words, start, {seeds.window}) AS expected"],
        "sort_array(collect_set(item_id)) AS item_ids",
    )
    tolerances = ", ".join(
        str(seeds.tolerance(length)) for length in range(seeds.window + 1)
    )
    return windows.selectExpr(
        "*",
        "size(expected) AS length",
        f"get(array({tolerances}), size(expected)) AS allowed",
        "xxhash64(item_ids) AS holders",
    )


def _explode_seeds(
    windows: DataFrame, seeds: SpacedSeeds, lengths: list[int]
) -> DataFrame:
    """Explode each window into one row per `seed`, with that seed's `offset` and `bit`."""
    lengths_by_placement: dict[tuple[str, int], list[str]] = {}
    for length in lengths:
        for placement in seeds.placements(length):
            lengths_by_placement.setdefault(placement, []).append(str(length))
    seed_structs = ", ".join(
        f"struct({offset} AS offset, length IN ({', '.join(valid_lengths)}) AS fits, "
        f"{seeds.bit(mask, offset)}L AS bit, {_seed_hash_expr(mask, 'expected', str(offset))} AS seed)"
        for (mask, offset), valid_lengths in lengths_by_placement.items()
    )
    return (
        windows.selectExpr("*", f"inline(array({seed_structs}))")
        .where("fits")
        .drop("fits")
    )


def _prefilter_seed_hits(
    tokenized: DataFrame,
    benchmark_seeds: DataFrame,
    seeds: SpacedSeeds,
    lengths: list[int],
) -> DataFrame:
    """Return the corpus seeds that pass the Bloom filter, with their context words (`around`)."""
    seed_exprs = set()
    for length in lengths:
        for mask, _ in seeds.placements(length):
            seed = _seed_hash_expr(mask, "words", "position")
            is_passage = length >= seeds.shortest_passage
            seed_exprs.add(
                seed if is_passage else f"if(size(words) = {length}, {seed}, NULL)"
            )
    max_offset = max(
        offset for length in lengths for _, offset in seeds.placements(length)
    )
    return (
        fence(tokenized, ["key", "words"])
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
        )
        .selectExpr("*", f"explode(array({', '.join(sorted(seed_exprs))})) AS seed")
        .transform(screened, benchmark_seeds, "seed")
        .selectExpr("*", f"greatest(position - {max_offset}, 0) AS around_from")
        .selectExpr(
            "key",
            "position",
            "seed",
            "around_from",
            f"slice(words, around_from + 1, position - around_from + {seeds.window}) AS around",
        )
    )


def _build_candidates(hits: DataFrame, seed_index: DataFrame) -> DataFrame:
    """Extract a document window (`written`) per hit and per `offset` and `length` of its seed."""
    return (
        lookup_join(hits, seed_index, ["seed"])
        .selectExpr("*", "position - offset AS first_word")
        .where("first_word BETWEEN 0 AND around_from + size(around) - length")
        .selectExpr(
            "*", "slice(around, first_word - around_from + 1, length) AS written"
        )
        .transform(fence, ["written"])
    )


def _verify_candidates(pairs: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep pairs whose Hamming distance between `written` and `expected` is at most `allowed`."""
    mismatch_exprs = (
        f"int(get(expected, {i}) != get(written, {i}) IS TRUE)"
        for i in range(seeds.window)
    )
    with_distance = pairs.selectExpr(
        "*", f"{' + '.join(mismatch_exprs)} AS substitutions"
    )
    return with_distance.where("substitutions <= allowed")


def _match_hot_seeds(
    hits: DataFrame, seed_index: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> _Matches:
    """Find matches for hot seeds at a cost that scales with windows rather than window pairs.

    Each distinct corpus window is looked up once. Benchmark windows that are equal under a mask
    are grouped, and one representative per group is enough for verification.
    """
    placements = materialize(
        seed_index.select("seed", "offset", "bit", "length", "allowed").distinct()
    )
    window_cols = ["key", "first_word", "written", "length", "allowed"]
    hot_bits_agg = "bit_or(bit) AS crowded"
    candidates = materialize(
        aggregate(_build_candidates(hits, placements), window_cols, hot_bits_agg)
    )
    benchmark_windows = materialize(
        aggregate(seed_index, ["expected", "holders", "length"], hot_bits_agg)
    )
    benchmark_variants = _explode_variants(benchmark_windows, "expected", seeds)
    doc_variants = _explode_variants(
        candidates.drop("key", "first_word").distinct(), "written", seeds
    )
    doc_variants = materialize(screened(doc_variants, benchmark_variants, "variant"))
    groups = aggregate(
        screened(benchmark_variants, doc_variants, "variant"),
        ["variant"],
        "min(expected) AS expected",
        "sort_array(collect_set(holders)) AS members",
    )
    groups = materialize(
        groups.selectExpr("*", "xxhash64('group', members) AS holders")
    )
    matched = _verify_candidates(
        lookup_join(doc_variants, groups.drop("members"), ["variant"]), seeds
    )
    best_matches = aggregate(
        matched, ["written", "holders"], "min(substitutions) AS substitutions"
    )
    distinct_groups = groups.dropDuplicates(["holders"])
    members = distinct_groups.selectExpr(
        "holders AS group", "explode(members) AS holders"
    )
    return _Matches(
        lookup_join(candidates, materialize(best_matches), ["written"]).select(
            _MATCH_COLUMNS
        ),
        aggregate(
            members.join(items.hint("merge"), "holders"),
            ["group"],
            _array_union_agg("item_ids"),
        ),
    )


def _explode_variants(
    windows: DataFrame, words_col: str, seeds: SpacedSeeds
) -> DataFrame:
    """Explode each window into one `variant` hash per combination of ignored word positions.

    Only combinations whose unaffected seeds are all hot (`crowded`) are kept. For any other
    combination, a cold seed remains to find the match.
    """
    patterns = [
        [
            {"ignored": ignored, "spared": bits}
            for ignored, bits in seeds.survivors(length).items()
        ]
        for length in range(seeds.window + 1)
    ]
    schema = "array<array<struct<ignored: array<int>, spared: bigint>>>"
    # Per-word hashes are combined with XOR, so excluding a word takes a single operation.
    ignored_terms = (
        f"zeroifnull(get(terms, get(ignored, {i})))" for i in range(seeds.substitutions)
    )
    return (
        windows.selectExpr(
            "*", f"transform({words_col}, (word, n) -> xxhash64(n, word)) AS terms"
        )
        .selectExpr(
            "*",
            "aggregate(terms, xxhash64(size(terms)), (all, term) -> all ^ term) whole",
        )
        .transform(fence, ["terms", "whole"])
        .selectExpr(
            "*", f"inline(get(from_json('{json.dumps(patterns)}', '{schema}'), length))"
        )
        .where("spared & ~crowded = 0")
        .selectExpr(
            *windows.columns, f"{' ^ '.join(['whole', *ignored_terms])} AS variant"
        )
        .transform(fence, ["variant"])
    )


def _array_union_agg(array_col: str) -> str:
    return (
        f"sort_array(array_distinct(flatten(collect_list({array_col})))) AS {array_col}"
    )


def _merge_spans(matches: _Matches) -> DataFrame:
    """Merge each document's windows into `spans`. Group size is bounded by document length."""
    windows = aggregate(
        matches.windows,
        ["key", "first_word", "first_word + length - 1 AS last_word"],
        "min(substitutions) AS substitutions",
        "collect_set(holders) AS holders",
    )
    prev_max_end = """max(last_word) OVER (PARTITION BY key ORDER BY first_word
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    span_start = "if(first_word <= reached, NULL, first_word)"
    with_span = windows.selectExpr("*", f"{prev_max_end} AS reached").selectExpr(
        "*", f"max({span_start}) OVER (PARTITION BY key ORDER BY first_word) AS span"
    )
    spans = aggregate(
        with_span,
        ["key", "span AS first_word"],
        "max(last_word) AS last_word",
        "max(substitutions) AS substitutions",
        _array_union_agg("holders"),
    )
    exploded_spans = materialize(spans.withColumn("holders", F.explode("holders")))
    span_cols = ["first_word", "last_word", "substitutions"]
    spans_with_items = aggregate(
        salted_join(exploded_spans, matches.items.hint("merge"), ["holders"]),
        ["key", *span_cols],
        _array_union_agg("item_ids"),
    )
    sorted_spans = f"sort_array(collect_list(struct({', '.join(span_cols)}, item_ids)))"
    return aggregate(spans_with_items, ["key"], f"{sorted_spans} AS spans")
