"""Jobs that fit a model and write its `predictions` along with an evaluation `report`."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.models import categories, forecast, late_payments, vendor_clusters
from ledgerloom.operators.ledger import reportable_rows, typed_ledger
from ledgerloom.settings import DEFAULT_SEGMENT, DateRange, Segment
from ledgerloom.sources.store import Store


def _publish(
    predictions: DataFrame, build_report: Callable[[DataFrame], DataFrame], output: str
) -> Store:
    store = Store(predictions.sparkSession, output)
    with store.commit() as run:
        run.replace("report", build_report(run.replace("predictions", predictions)))
    return store


def suggest_categories(ledger: DataFrame, output: str, cutoff: date) -> Store:
    """Predict categories and report accuracy on the lines entered on or after `cutoff`."""
    return _publish(
        categories.predict_categories(ledger, cutoff),
        categories.category_report,
        output,
    )


def forecast_bills(
    ledger: DataFrame, output: str, cutoff: date, segment: Segment = DEFAULT_SEGMENT
) -> Store:
    """Forecast the four weeks after `cutoff` and report the error against two baselines."""
    reportable = reportable_rows(typed_ledger(ledger), segment)
    return _publish(
        forecast.forecast_bills(reportable, cutoff), forecast.forecast_report, output
    )


def score_late_payments(ledger: DataFrame, output: str, days: DateRange) -> Store:
    """Score the late-payment risk of bills due within `days` and report the ROC AUC."""
    risk_scores = late_payments.predict_late_payments(typed_ledger(ledger), days)
    return _publish(risk_scores, late_payments.late_payment_report, output)


def cluster_vendors(
    ledger: DataFrame, output: str, segment: Segment = DEFAULT_SEGMENT
) -> Store:
    """Cluster vendors by behaviour and report each cluster's size and mean shares."""
    clustered = vendor_clusters.cluster_vendors(
        reportable_rows(typed_ledger(ledger), segment)
    )
    return _publish(clustered, vendor_clusters.cluster_report, output)
