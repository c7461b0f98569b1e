"""An exact Jaccard similarity self-join that avoids an all-pairs comparison.

With every set's tokens in one global order, rarest first, two similar sets must share a token in
their prefixes (prefix and positional filtering: Xiao, Wang, Lin and Yu, WWW 2008). Sets are
bucketed by prefix token and compared only within a bucket. A hot bucket is split by the next
shared token if that reduces the number of candidate pairs, and is otherwise tiled across several
tasks. Neither step introduces false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate
from ledgerloom.scaling.joins import BROADCAST_ROWS, broadcast_if_small
from ledgerloom.scaling.staging import materialize

HOT_BUCKET_PAIRS = 20_000
_PAIRS_PER_TILE = 2_000_000
_MAX_SIGNATURE_LENGTH = 4


def find_similar_pairs(
    sets_df: DataFrame, threshold: float, hot_bucket_pairs: int = HOT_BUCKET_PAIRS
) -> DataFrame:
    """Return every pair `id_a` < `id_b` whose Jaccard `similarity` is at least `threshold`.

    `sets_df` has a unique `id` and `tokens`, a non-empty array of distinct numbers.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    initial_df = materialize(_sort_tokens_by_frequency(sets_df)).selectExpr(
        "*", "bigint(size(tokens)) AS size", "0L AS bucket", "0 AS used", "0 AS skipped"
    )
    signatures_df = _extend_signatures(initial_df, min_similarity)
    finalized_dfs = []
    for length in range(1, _MAX_SIGNATURE_LENGTH + 1):
        hot_buckets_df = materialize(
            _estimate_bucket_pairs(signatures_df).where(f"pairs > {hot_bucket_pairs}")
        )
        if hot_buckets_df.isEmpty():
            finalized_dfs.append(signatures_df.withColumn("tiles", F.lit(1)))
            break
        bucket_plan_df = _plan_hot_buckets(
            signatures_df,
            hot_buckets_df,
            min_similarity,
            may_split=length < _MAX_SIGNATURE_LENGTH,
        )
        annotated_df = signatures_df.join(
            broadcast_if_small(bucket_plan_df), "bucket", "left"
        )
        # Very small sets can be similar without sharing another token, so also keep them here.
        keep_condition = f"split IS NOT TRUE OR size * {min_similarity.numerator} <= {length * min_similarity.denominator}"
        finalized_dfs.append(
            annotated_df.where(keep_condition).drop("split").fillna({"tiles": 1})
        )
        signatures_df = materialize(
            _extend_signatures(annotated_df.where("split"), min_similarity)
        )
    return _verify_candidate_pairs(
        reduce(DataFrame.unionByName, finalized_dfs), min_similarity
    )


def _sort_tokens_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Sort tokens rarest first. Any global order is exact, so only the most frequent are ranked."""
    tokens_df = sets_df.selectExpr("id", "explode_outer(tokens) AS token")
    frequent_tokens_df = (
        aggregate(tokens_df, ["token"], "count(*) AS n")
        .orderBy(F.desc("n"), "token")
        .limit(BROADCAST_ROWS)
    )
    return aggregate(
        tokens_df.join(F.broadcast(frequent_tokens_df), "token", "left"),
        ["id"],
        "sort_array(collect_list(struct(coalesce(n, 0) AS n, token))).token AS tokens",
    )


def _extend_signatures(signatures_df: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Emit one signature per token that could be the next one a set shares with a similar set.

    `skipped` counts the tokens passed over, which are assumed not to be shared. The smaller set of
    a pair can skip fewer tokens, and `may_be_smaller` flags signatures within that tighter bound.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    remaining_skips = (
        f"int(size * {denominator - numerator} div {denominator}) - skipped"
    )
    next_tokens_df = signatures_df.selectExpr(
        "*",
        f"posexplode(slice(tokens, used + 1, {remaining_skips} + 1)) AS (gap, token)",
    )
    return next_tokens_df.selectExpr(
        "id",
        "tokens",
        "size",
        "bucket AS parent",
        "xxhash64(bucket, token) AS bucket",
        "used + gap + 1 AS used",
        "skipped + gap AS skipped",
        f"(size - skipped - gap) * {numerator + denominator} >= size * {2 * numerator} AS may_be_smaller",
    )


def _estimate_bucket_pairs(signatures_df: DataFrame) -> DataFrame:
    return aggregate(
        signatures_df,
        ["bucket"],
        "min(parent) AS parent",
        "count(*) * count_if(may_be_smaller) AS pairs",
    )


def _plan_hot_buckets(
    signatures_df: DataFrame,
    hot_buckets_df: DataFrame,
    min_similarity: Fraction,
    may_split: bool,
) -> DataFrame:
    """Decide whether to `split` each hot bucket and, if not, how many `tiles` to divide it into."""
    hot_signatures_df = signatures_df.join(
        broadcast_if_small(hot_buckets_df), "bucket", "left_semi"
    )
    pairs_after_split_df = aggregate(
        _estimate_bucket_pairs(_extend_signatures(hot_signatures_df, min_similarity)),
        ["parent AS bucket"],
        "sum(pairs) AS pairs_after",
    )
    split_condition = f"{may_split} AND pairs_after < pairs"
    return (
        hot_buckets_df.join(pairs_after_split_df, "bucket")
        .selectExpr(
            "bucket",
            f"{split_condition} AS split",
            f"if({split_condition}, 1, int(ceil(pairs / {_PAIRS_PER_TILE}))) AS tiles",
        )
        .transform(materialize)
    )


def _verify_candidate_pairs(
    signatures_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    def meets_threshold(overlap: str) -> str:
        total_size = "(x.size + y.size)"
        return f"{overlap} * {min_similarity.numerator + min_similarity.denominator}L >= {total_size} * {min_similarity.numerator}"

    x_df = signatures_df.selectExpr("*", "pmod(hash(id), tiles) AS tile").alias("x")
    y_df = signatures_df.where("may_be_smaller").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS tile"
    )
    intersection_size = "size(array_intersect(x.tokens, y.tokens))"
    return (
        x_df.join(y_df.alias("y").hint("merge"), ["bucket", "tile"])
        .where(f"""{meets_threshold("least(x.size - x.skipped, y.size - y.skipped)")}
                AND (y.size < x.size OR y.size = x.size AND y.id < x.id)
                AND {meets_threshold(intersection_size)}""")
        .selectExpr(
            "least(x.id, y.id) AS id_a",
            "greatest(x.id, y.id) AS id_b",
            f"{intersection_size} / (x.size + y.size - {intersection_size}) AS similarity",
        )
        .distinct()
    )
