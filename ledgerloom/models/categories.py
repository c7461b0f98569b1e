"""Predict categories for uncategorized lines from their vendor and memo tokens.

The model is naive Bayes, stored as count tables. Training is an aggregation and inference is a
join, so the model can grow with the number of vendors and never has to fit on one machine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.scaling.joins import broadcast_if_small, salted_join
from ledgerloom.scaling.staging import materialize

# Pseudo-count added to each feature value, split across categories in proportion to their priors.
_SMOOTHING = 3

_EVIDENCE_MAP_EXPR = (
    "map_from_entries(collect_list(struct(label, struct(prior, weight))))"
)


def predict_categories(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category and `confidence` for lines unlabeled or entered on or after `cutoff`.

    Only lines entered before `cutoff` are used for training, so later lines with a `known_category`
    form a holdout set. If there is no training data, the prediction is an empty string.
    """
    lines = (
        ledger.select(
            "line_id",
            L.normalize_text("category").alias("label"),
            L.normalize_text("vendor_name").alias("vendor"),
            F.unhex(F.md5(L.null_if_missing("memo"))).alias("memo"),
            F.expr(f"date(entered_at) < DATE '{cutoff}' AS is_early"),
        )
        .distinct()
        .transform(materialize)
    )
    training = lines.where("is_early AND label IS NOT NULL")
    to_predict = lines.where("NOT is_early OR label IS NULL")
    label_counts = materialize(aggregate(training, ["label"], "count(*) AS n"))
    total, majority_label, majority_count = label_counts.selectExpr(
        "sum(n)", "min_by(label, struct(-n, label))", "max(n)"
    ).first()
    priors = broadcast_if_small(label_counts).selectExpr(
        "label", f"n / {total or 1} AS prior"
    )
    fallback = F.create_map(
        F.lit(majority_label or ""),
        F.expr(f"struct({majority_count or 1} / {total or 1} AS prior, 0D AS weight)"),
    )
    with_vendor = salted_join(
        to_predict, _compute_vendor_evidence(training, priors), ["vendor"], "left"
    )
    memo_evidence = _compute_memo_evidence(
        _tokenize_memos(ledger), training, to_predict, priors
    )
    with_evidence = salted_join(with_vendor, memo_evidence, ["memo"], "left")
    predictions = _select_top_category(with_evidence.withColumn("by_default", fallback))
    return predictions.withColumn("commonest_category", F.lit(majority_label or ""))


def category_report(predictions: DataFrame) -> DataFrame:
    """Report holdout accuracy alongside the majority-class baseline."""
    return predictions.where("known_category IS NOT NULL").selectExpr(
        "count(*) AS held_out_lines",
        "avg(int(predicted_category = known_category)) AS accuracy",
        "avg(int(commonest_category = known_category)) AS baseline_accuracy",
    )


def _compute_feature_weights(
    counts: DataFrame, feature_col: str, priors: DataFrame
) -> DataFrame:
    """Compute a log weight per observed (feature value, label); unseen pairs are implicitly 0."""
    return (
        aggregate(
            counts.where(f"{feature_col} != ''"), [feature_col, "label"], "sum(n) AS n"
        )
        .join(priors, "label")
        .selectExpr("* EXCEPT (n)", f"log1p(n / ({_SMOOTHING} * prior)) AS weight")
    )


def _compute_vendor_evidence(training: DataFrame, priors: DataFrame) -> DataFrame:
    weights = _compute_feature_weights(
        training.withColumn("n", F.lit(1)), "vendor", priors
    )
    return aggregate(weights, ["vendor"], f"{_EVIDENCE_MAP_EXPR} AS by_vendor")


def _tokenize_memos(ledger: DataFrame) -> DataFrame:
    """Split each distinct memo into unique `words`. Downstream, `memo` is only its MD5 digest."""
    texts = ledger.select(L.null_if_missing("memo").alias("text")).dropna().distinct()
    words_expr = (
        r"array_distinct(regexp_extract_all(lower(text), '\\p{L}+', 0)) AS words"
    )
    return materialize(texts.selectExpr("unhex(md5(text)) AS memo", words_expr))


def _compute_memo_evidence(
    memo_tokens: DataFrame,
    training: DataFrame,
    to_predict: DataFrame,
    priors: DataFrame,
) -> DataFrame:
    def explode_tokens(memos: DataFrame) -> DataFrame:
        return memos.join(memo_tokens, "memo").selectExpr(
            "* EXCEPT (words)", "size(words) AS length", "explode(words) AS word"
        )

    token_counts = explode_tokens(
        aggregate(training, ["memo", "label"], "count(*) AS n")
    )
    tokens = materialize(explode_tokens(to_predict.select("memo").distinct()))
    # Tokens in a memo are strongly correlated, so divide by sqrt(length) to dampen long memos.
    memo_weights = aggregate(
        salted_join(
            tokens, _compute_feature_weights(token_counts, "word", priors), ["word"]
        ),
        ["memo", "label", "prior"],
        "sum(weight / sqrt(length)) AS weight",
    )
    return aggregate(memo_weights, ["memo"], f"{_EVIDENCE_MAP_EXPR} AS by_memo")


def _select_top_category(with_evidence: DataFrame) -> DataFrame:
    evidence_expr = "by_default"
    for evidence_col in ("by_vendor", "by_memo"):
        evidence_expr = f"""map_zip_with({evidence_expr}, coalesce({evidence_col}, by_default), (category, a, b) ->
            struct(coalesce(a.prior, b.prior) AS prior,
                   coalesce(a.weight, 0) + coalesce(b.weight, 0) AS weight))"""
    # Round to nine decimal places so floating-point summation order can't decide a tie.
    scores_expr = f"""transform(map_entries({evidence_expr}), e ->
        struct(rint(1e9 * (ln(e.value.prior) + e.value.weight)) / 1e9 AS score, e.key AS label))"""
    return (
        with_evidence.selectExpr(
            "line_id", "label AS known_category", f"{scores_expr} AS scores"
        )
        .selectExpr("*", "array_max(scores) AS best")
        .selectExpr(
            "line_id",
            "known_category",
            "best.label AS predicted_category",
            "1 / aggregate(scores, 0D, (sum, s) -> sum + exp(s.score - best.score)) AS confidence",
        )
    )
