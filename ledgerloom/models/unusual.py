"""Rank postings by anomaly score relative to the rest of the ledger.

Each feature of a posting gets a surprisal in nats, estimated from leave-one-out ledger frequencies.
The score is the sum of the surprisals, and the largest contributor is reported as the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.operators.ledger import select_postings
from ledgerloom.scaling.joins import broadcast_if_small, lookup_join, salted_join
from ledgerloom.scaling.running import row_number, with_running_aggregates
from ledgerloom.scaling.staging import materialize

# Pseudo-count used to smooth each vendor's statistics toward the ledger-wide statistics.
_PRIOR_POSTINGS = 5

# Features whose frequencies are counted per transaction type, mapped to their SQL expressions.
_CATEGORICAL_FEATURES = {
    "account": "coalesce(account_code, -1)",
    "entry_time": "hour(entered_at) div 2 + if(weekday(entered_at) > 4, 12, 0)",
    "entry_delay": "sign(delay) * ceil(log2(1 + abs(delay)))",
}
_FEATURE_KEY_EXPRS = {
    feature: f"{i * 10**6} + {feature}"
    for i, feature in enumerate(_CATEGORICAL_FEATURES)
}

REASONS = (*_CATEGORICAL_FEATURES, "type_for_vendor", "amount")


def score_postings(typed_ledger: DataFrame) -> DataFrame:
    """Return each posting with per-feature surprisals, their sum `score`, and the top `reason`."""
    columns = [
        "vendor",
        "txn_day",
        "entered_at",
        "account_code",
        "canonical_type",
        "amount_value",
    ]
    lines = (
        select_postings(typed_ledger, *columns)
        .withColumn("name", L.normalize_text("vendor"))
        .selectExpr("*", "datediff(date(entered_at), txn_day) AS delay")
        .selectExpr(
            "* EXCEPT (delay)",
            "coalesce(canonical_type, '') AS kind",
            "ln(abs(double(amount_value))) AS size",
            *[
                f"int({expr}) AS {feature}"
                for feature, expr in _CATEGORICAL_FEATURES.items()
            ],
        )
        .transform(materialize)
    )
    with_vendor = salted_join(lines, _compute_vendor_stats(lines), ["name", "kind"])
    with_stats = lookup_join(
        with_vendor, materialize(_compute_type_stats(lines)), ["kind"], max_rows=10_000
    )
    peer_count, prior = "(own_n - 1)", _PRIOR_POSTINGS
    mean = f"(own_sum - size + {prior} * kind_mean) / ({peer_count} + {prior})"
    mean_square = f"(own_squares - size * size + {prior} * kind_squares) / ({peer_count} + {prior})"
    type_share = f"kind_n / {max(lines.count(), 1)}"
    vendor_type_share = (
        f"({peer_count} + {prior} * {type_share}) / (vendor_n - 1 + {prior})"
    )
    surprisals = {
        **{
            feature: f"-ln((seen[{key}] - 0.5D) / kind_n)"
            for feature, key in _FEATURE_KEY_EXPRS.items()
        },
        # A globally rare type is usually a typo, so only half of its global surprisal counts.
        "type_for_vendor": f"greatest(ln({type_share}) / 2 - ln({vendor_type_share}), 0)",
        # Student's t on the log scale. Low outliers put less money at risk, so they weigh less.
        "amount": "if(excess > 0, 10D, 3D) * log1p(excess * excess / (20 * variance))",
    }
    reason_structs = ", ".join(
        f"struct({r}_surprise AS surprise, '{r}' AS reason)" for r in REASONS
    )
    return (
        with_stats.selectExpr(
            "*",
            f"size - {mean} AS excess",
            f"{mean_square} - pow({mean}, 2) + 0.01D AS variance",
        )
        .selectExpr(
            "line_id",
            *columns,
            # Round to six decimal places to remove noise from floating-point summation order.
            *[
                f"rint(1e6 * {expr}) / 1e6 AS {r}_surprise"
                for r, expr in surprisals.items()
            ],
        )
        .selectExpr(
            "*",
            " + ".join(f"{reason}_surprise" for reason in REASONS) + " AS score",
            f"greatest({reason_structs}).reason AS reason",
        )
    )


def rank_unusual_postings(
    typed_ledger: DataFrame, count: int | None = None
) -> DataFrame:
    """Rank postings for review (`place` 1 is the most anomalous), keeping the top `count` if set.

    Only IDs and scores are sorted; the ranks are then joined back to the full rows.
    """
    scores = materialize(score_postings(typed_ledger))
    sort_order = [F.desc("score"), "line_id"]
    ranked = with_running_aggregates(
        scores.select("line_id", "score"), [], sort_order, place=row_number()
    )
    top_ranked = ranked if count is None else ranked.where(F.col("place") <= count)
    ranks = broadcast_if_small(top_ranked.drop("score"))
    return scores.join(ranks, "line_id").select("place", *scores.columns)


def _compute_vendor_stats(lines: DataFrame) -> DataFrame:
    return aggregate(
        lines,
        ["name", "kind"],
        "count(*) AS own_n",
        "sum(size) AS own_sum",
        "sum(size * size) AS own_squares",
    ).selectExpr("*", "sum(own_n) OVER (PARTITION BY name) AS vendor_n")


def _compute_type_stats(lines: DataFrame) -> DataFrame:
    """Compute per-type log-amount moments and a single map, `seen`, of feature value counts."""
    feature_keys = ", ".join(_FEATURE_KEY_EXPRS.values())
    feature_counts = aggregate(
        lines.selectExpr("kind", "size", f"explode(array({feature_keys})) AS slot"),
        ["kind", "slot"],
        "count(*) AS n",
        "sum(size) AS total",
        "sum(size * size) AS squares",
    )
    return aggregate(
        feature_counts,
        ["kind"],
        "map_from_entries(collect_list(struct(slot, n))) AS seen",
        f"sum(n) / {len(_CATEGORICAL_FEATURES)} AS kind_n",
        "sum(total) / sum(n) AS kind_mean",
        "sum(squares) / sum(n) AS kind_squares",
    )
