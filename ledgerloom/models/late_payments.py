"""Predict at booking time whether a bill will still be unpaid on its due date."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.operators.settlements import IS_BILL_PAYMENT, aggregate_bills
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DateRange

# Pseudo-count used to smooth each vendor's late rate toward the global late rate.
_PRIOR_BILLS = 4
_RISK_DECIMALS = 4


def predict_late_payments(typed_ledger: DataFrame, due_range: DateRange) -> DataFrame:
    """Return the late payment `risk` and actual outcome for each bill due in `due_range`.

    A logistic regression is trained on bills due earlier, using the vendor's late rate, the payment
    terms and the amount. All training labels were known at the start of `due_range`. `method` is
    `logistic_regression` regardless of data size, falling back to the smoothed `vendor_rate` only
    when the training data doesn't contain both classes.
    """
    bills = (
        aggregate_bills(typed_ledger, IS_BILL_PAYMENT)
        .where(f"due_day <= DATE '{due_range.end}'")
        .withColumn("name", L.normalize_text("vendor"))
        .selectExpr(
            "* EXCEPT (settled, first_settled)",
            "coalesce(first_settled > due_day, true) AS was_late",
            f"due_day < DATE '{due_range.start}' AS is_past",
        )
        .transform(materialize)
    )
    past_bills = bills.where("is_past")
    total_count, late_count = past_bills.selectExpr(
        "count(*)", "count_if(was_late)"
    ).first()
    vendor_stats = aggregate(
        past_bills, ["name"], "count(*) AS bills", "count_if(was_late) AS late_bills"
    )
    # Leave-one-out encoding: exclude each past bill from its vendor's rate to avoid target leakage.
    rate_expr = f"""(coalesce(late_bills, 0) - int(is_past AND was_late)
                   + {_PRIOR_BILLS * (late_count + 1) / (total_count + 2):.12f}D)
               / (coalesce(bills, 0) - int(is_past) + {_PRIOR_BILLS})"""
    features = [
        "ln(rate / (1 - rate))",
        "least(greatest(datediff(due_day, bill_day), 0), 120) / 30",
        "log1p(abs(double(amount)))",
        "double(amount <= 0)",
    ]
    samples = salted_join(bills, vendor_stats, ["name"], "left").selectExpr(
        "*", f"{rate_expr} AS rate"
    )
    risk_expr, method = "rate", "vendor_rate"
    if 0 < late_count < total_count:
        method = "logistic_regression"
        samples = materialize(samples)
        training = samples.where("is_past").selectExpr(
            f"array({', '.join(features)}) AS features", "double(was_late) AS label"
        )
        model = LogisticRegression(
            regParam=0.001 + 1 / total_count, maxIter=25, tol=1e-4
        ).fit(training.withColumn("features", array_to_vector("features")))
        terms = [
            f"{weight:.6f}D * {expr}"
            for weight, expr in zip(model.coefficients, features)
        ]
        risk_expr = (
            f"1 / (1 + exp(-({' + '.join([f'{model.intercept:.6f}D', *terms])})))"
        )
    return samples.where("NOT is_past").selectExpr(
        "doc_number",
        "vendor",
        "due_day",
        "was_late",
        f"round({risk_expr}, {_RISK_DECIMALS}) AS risk",
        f"'{method}' AS method",
    )


def late_payment_report(predictions: DataFrame) -> DataFrame:
    """Report the exact ROC AUC. Risks have four decimals, so the unpartitioned window is small."""
    count_exprs = "count_if(was_late) AS late", "count_if(NOT was_late) AS timely"
    by_risk = aggregate(predictions, ["risk", "method"], *count_exprs)
    ranked = by_risk.selectExpr(
        "*", "sum(timely) OVER (ORDER BY risk) - timely / 2 AS below"
    )
    return ranked.selectExpr(
        "coalesce(sum(late + timely), 0) AS bills",
        "coalesce(sum(late), 0) AS late_bills",
        "try_divide(sum(late * below), double(sum(late)) * sum(timely)) AS area_under_roc",
        "max(method) AS method",
    )
