"""Test that models beat their baselines on held-out data, avoid leakage and handle sparse input."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom import Store, reportable_rows, typed_ledger
from ledgerloom.models import (
    categories,
    forecast,
    late_payments,
    unusual,
    vendor_clusters,
)
from ledgerloom.plans import inputs
from ledgerloom.plans import predictions as queries
from ledgerloom.plans.specifications import inline_views_and_macros
from tests.support import WEEK, assert_rows, create_duckdb_connection, make_ledger


def read_report(spark, output: str):
    return Store(spark, output).read("report")


def assert_non_predicted_columns_match(predictions_df, tables: str, sql: str) -> None:
    """Assert that the scored rows and their non-predicted columns match the reference SQL."""
    expected = create_duckdb_connection(tables).sql(inline_views_and_macros(sql))
    assert_rows(predictions_df.select(expected.columns), expected.fetchall())


def test_category_model_beats_baseline_without_leakage(spark, tables, output):
    predictions_df = queries.predict_missing_category(spark, tables, output=output)
    assert_non_predicted_columns_match(
        predictions_df,
        tables,
        """SELECT DISTINCT line_id, normalized(category) AS known_category FROM ap_ledger
           WHERE known_category IS NULL OR entered_at >= '2025-06-02'""",
    )
    pdf = predictions_df.toPandas()
    metrics = read_report(spark, output).first()
    labeled_pdf = pdf.dropna(subset="known_category")
    assert pdf.line_id.is_unique and pdf.predicted_category.notna().all()
    assert pdf.confidence.between(0, 1).all()
    assert metrics.accuracy == pytest.approx(
        (labeled_pdf.known_category == labeled_pdf.predicted_category).mean()
    )
    assert metrics.held_out_lines >= 300
    assert 1 - metrics.accuracy <= 0.7 * (1 - metrics.baseline_accuracy)

    corrupted_label = (
        f"if(entered_at >= '{queries.CATEGORY_CUTOFF}', 'Spoilt', category)"
    )
    corrupted_df = inputs.load_raw_ledger(spark, tables).withColumn(
        "category", F.expr(corrupted_label)
    )
    rerun_df = categories.predict_categories(corrupted_df, queries.CATEGORY_CUTOFF)
    columns = ["line_id", "predicted_category"]
    assert_rows(rerun_df.select(columns), predictions_df.select(columns))


def test_line_without_features_gets_most_frequent_category(spark):
    unlabeled_line = {"category": "NA", "vendor_name": None}
    ledger_df = make_ledger(
        spark, {}, {}, {"category": "Garden", "vendor_name": "Birch"}, unlabeled_line
    )
    predictions_df = categories.predict_categories(ledger_df, date(2026, 1, 1))
    assert_rows(
        predictions_df.select("line_id", "predicted_category"), [(4, "home services")]
    )


def test_forecast_beats_baselines_without_leakage(spark, tables, output):
    predictions_df = queries.forecast_vendor_bills(spark, tables, output=output)
    assert_non_predicted_columns_match(
        predictions_df,
        tables,
        """SELECT vendor,
             sum(if(txn_day BETWEEN '2025-06-30' AND '2025-07-27', bill, 0)) AS previous,
             sum(if(txn_day BETWEEN '2025-07-28' AND '2025-08-24', bill, 0)) AS actual
           FROM reportable WHERE bill > 0 GROUP BY vendor
           HAVING bool_or(txn_day BETWEEN '2024-07-29' AND '2025-07-27')""",
    )
    pdf = predictions_df.toPandas()
    metrics = read_report(spark, output).first()
    log_errors = np.log1p(pdf.forecast) - np.log1p(pdf.actual.astype(float))
    assert (pdf.forecast >= 0).all() and metrics.vendors >= 150
    assert metrics.forecast_error == pytest.approx((log_errors**2).sum())
    assert metrics.forecast_error <= min(
        0.75 * metrics.previous_error, 0.9 * metrics.constant_error
    )

    history_df = inputs.load_reportable_rows(spark, tables).where(
        f"txn_day <= '{queries.FORECAST_CUTOFF}'"
    )
    rerun_df = forecast.forecast_bills(history_df, queries.FORECAST_CUTOFF).select(
        "vendor", "forecast"
    )
    assert dict(rerun_df.collect()) == pytest.approx(
        dict(zip(pdf.vendor, pdf.forecast)), abs=0.011
    )


def test_late_payment_model_meets_auc_threshold_without_leakage(spark, tables, output):
    predictions_df = queries.late_payment_risk(spark, tables, output=output)
    assert_non_predicted_columns_match(
        predictions_df,
        tables,
        """SELECT doc AS doc_number, vendor, due_day, NOT EXISTS (
             SELECT 1 FROM postings p WHERE p.ref = b.doc AND p.txn_day <= b.due_day
               AND class_name = 'payment' AND canonical_type = 'bill payment') AS was_late
           FROM bills b WHERE due_day BETWEEN '2025-05-05' AND '2025-08-24'""",
    )
    pdf = predictions_df.toPandas()
    late_risks = pdf.risk[pdf.was_late].to_numpy()
    on_time_risks = pdf.risk[~pdf.was_late].to_numpy()
    auc = (np.sign(late_risks[:, None] - on_time_risks) + 1).mean() / 2
    assert len(pdf) >= 500 and pdf.risk.between(0, 1).all()
    assert read_report(spark, output).first().area_under_roc == pytest.approx(auc)
    assert auc >= 0.7

    due_range = queries.SCORED_DUE_DAYS
    could_leak = (F.col("txn_day") >= due_range.start) | F.col("ref_doc").isin(
        list(pdf.doc_number)
    )
    is_masked = F.coalesce(
        (F.col("class_name") == "payment") & could_leak, F.lit(False)
    )
    rerun_df = late_payments.predict_late_payments(
        inputs.load_typed_ledger(spark, tables).where(~is_masked), due_range
    )
    rerun_risks = dict(rerun_df.select("doc_number", "risk").collect())
    assert rerun_risks == pytest.approx(dict(zip(pdf.doc_number, pdf.risk)), abs=1.1e-4)


def test_vendor_clusters_explain_most_variance(spark, tables, output):
    predictions_df = queries.vendor_behaviour_clusters(spark, tables, output)
    classes = ("accrued", "adjustments", "bill", "payment")
    shares_sql = ", ".join(
        f"count_if(class_name = '{c}') / count(*) AS {c}_share" for c in classes
    )
    assert_non_predicted_columns_match(
        predictions_df,
        tables,
        f"SELECT vendor, {shares_sql} FROM reportable GROUP BY 1 HAVING count(*) >= 10",
    )
    pdf = predictions_df.toPandas()
    shares = pdf[vendor_clusters.SHARE_COLUMNS]
    within_cluster_sse = (
        ((shares - shares.groupby(pdf.cluster).transform("mean")) ** 2).to_numpy().sum()
    )
    assert len(pdf) >= 100 and set(pdf.cluster) <= {0, 1, 2, 3}
    assert within_cluster_sse <= 0.45 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    cluster_sizes_df = read_report(spark, output).select("cluster", "vendors")
    assert_rows(cluster_sizes_df, pdf.cluster.value_counts().items())


def test_models_handle_minimal_data(spark):
    typed_df = typed_ledger(
        make_ledger(spark, *[{"doc_number": "B", "due_date": "8/20/2025"}] * 10)
    )
    reportable_df = reportable_rows(typed_df)
    assert forecast.forecast_bills(reportable_df, WEEK.end).first().forecast > 0
    assert late_payments.predict_late_payments(typed_df, WEEK).first().risk == 0.5
    assert_rows(
        vendor_clusters.cluster_vendors(reportable_df), [("Acme", 0, 0, 1, 0, 0)]
    )
    assert vendor_clusters.cluster_vendors(reportable_df, min_rows=11).isEmpty()


def test_small_training_sets_still_fit_regression_models(spark):
    dated_amounts = zip(
        ["5/1/2025", "6/15/2025", "7/15/2025", "8/19/2025"], ["10", "200", "30", "40"]
    )
    bills = [
        {"txn_date": d, "due_date": d, "doc_number": d, "amount": n}
        for d, n in dated_amounts
    ]
    payment = {
        "txn_type": "Bill Payment",
        "txn_date": "5/1/2025",
        "ref_doc": "5/1/2025",
    }
    typed_df = typed_ledger(make_ledger(spark, *bills, payment))
    forecasts_df = forecast.forecast_bills(reportable_rows(typed_df), WEEK.end)
    assert forecast.forecast_report(forecasts_df).first().method == "ridge_regression"
    risks_df = late_payments.predict_late_payments(typed_df, WEEK)
    assert (
        late_payments.late_payment_report(risks_df).first().method
        == "logistic_regression"
    )
    assert 0 < risks_df.first().risk < 1


def test_injected_anomalies_rank_first_with_reasons(spark):
    normal_lines = [{"amount": str(90 + n % 20)} for n in range(300)]
    normal_lines += [
        {"vendor_name": "Birch", "txn_type": "Journal"} for _ in range(100)
    ]
    anomalies = {
        "amount": {"amount": "10000"},
        "account": {"gl_account": "60000"},
        "entry_time": {"entered_at": datetime(2025, 8, 19, 3)},
        "entry_delay": {"txn_date": "1/5/2025"},
        "type_for_vendor": {"txn_type": "Journal"},
    }
    ranked_df = unusual.rank_unusual_postings(
        typed_ledger(make_ledger(spark, *anomalies.values(), *normal_lines))
    )
    rows = sorted(ranked_df.collect())
    assert [row.place for row in rows] == list(range(1, 406))
    assert {row.line_id: row.reason for row in rows[:5]} == dict(
        enumerate(anomalies, 1)
    )


def test_ranks_by_score_then_line_id_after_shuffle(spark, as_if_large):
    lines = [{"amount": str(10 ** (n % 4))} for n in range(30)] + [
        {"line_id": 1, "amount": "1"}
    ]
    typed_df = typed_ledger(make_ledger(spark, *lines))
    scores = sorted(
        unusual.score_postings(typed_df).collect(), key=lambda r: (-r.score, r.line_id)
    )
    expected = [(rank, *row) for rank, row in enumerate(scores[:12], 1)]
    assert_rows(unusual.rank_unusual_postings(typed_df, 12), expected)
