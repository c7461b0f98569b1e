"""ML queries over the ledger. Each job stores an evaluation `report` with its predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import models as jobs
from ledgerloom.models import unusual
from ledgerloom.plans.inputs import (
    REPORT_WEEK,
    resolve_output_folder,
    load_raw_ledger,
    load_typed_ledger,
)
from ledgerloom.settings import DateRange


def _trailing_weeks_range(count: int) -> DateRange:
    return DateRange(REPORT_WEEK.start - timedelta(weeks=count - 1), REPORT_WEEK.end)


# Time-based split: each model is evaluated on the latest weeks and trained on earlier data.
CATEGORY_CUTOFF = _trailing_weeks_range(12).start
FORECAST_CUTOFF = REPORT_WEEK.end - timedelta(weeks=4)
SCORED_DUE_DAYS = _trailing_weeks_range(16)


def predict_missing_category(
    spark: SparkSession,
    tables: str,
    cutoff: date = CATEGORY_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict categories for uncategorized lines, and for the latest lines as a holdout set."""
    store = jobs.suggest_categories(
        load_raw_ledger(spark, tables), resolve_output_folder(spark, output), cutoff
    )
    return store.read("predictions").drop("commonest_category")


def forecast_vendor_bills(
    spark: SparkSession,
    tables: str,
    cutoff: date = FORECAST_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Forecast each vendor's billing over a four-week horizon, alongside the actuals."""
    store = jobs.forecast_bills(
        load_raw_ledger(spark, tables), resolve_output_folder(spark, output), cutoff
    )
    return store.read("predictions").drop("method")


def late_payment_risk(
    spark: SparkSession,
    tables: str,
    days: DateRange = SCORED_DUE_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that each bill has no payment by its due date, with the outcome."""
    store = jobs.score_late_payments(
        load_raw_ledger(spark, tables), resolve_output_folder(spark, output), days
    )
    return store.read("predictions").drop("method")


def vendor_behaviour_clusters(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster vendors by their mix of accruals, adjustments, bills and payments."""
    store = jobs.cluster_vendors(
        load_raw_ledger(spark, tables), resolve_output_folder(spark, output)
    )
    return store.read("predictions")


def unusual_postings(
    spark: SparkSession, tables: str, count: int | None = None
) -> DataFrame:
    """Rank all postings by anomaly score, with the main reason for each."""
    return unusual.rank_unusual_postings(load_typed_ledger(spark, tables), count)
