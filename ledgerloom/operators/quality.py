"""Data quality checks for a ledger: input profiling and rows excluded from the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, column, evaluate_once, fence
from ledgerloom.functions.measures import IS_CLASSIFIED, measure_total_exprs, sum_where
from ledgerloom.operators.ledger import blank_missing, is_kept
from ledgerloom.settings import (
    DEFAULT_SEGMENT,
    TABLE_COLUMNS,
    DateRange,
    LedgerColumns,
    Segment,
)


def row_counts(
    typed_df: DataFrame,
    date_range: DateRange,
    segment: Segment = DEFAULT_SEGMENT,
    columns: LedgerColumns = TABLE_COLUMNS,
) -> DataFrame:
    """Return a single row with the row count remaining after each successive summary filter."""
    filters = {
        "nonzero_rows": F.expr("amount_value != 0"),
        "merch_rows": L.equals_exactly(columns.merch_type, segment.merch_type),
        "kept_rows": L.equals_folded(columns.category, segment.category),
        "dated_rows": F.expr("txn_day IS NOT NULL"),
        "in_range_rows": date_range.holds(),
        "vendor_rows": F.expr("vendor IS NOT NULL"),
        "classified_rows": F.expr(IS_CLASSIFIED),
    }
    names = list(filters)
    count_exprs = [
        f"count_if({' AND '.join(names[:n])}) AS {name}"
        for n, name in enumerate(names, 1)
    ]
    return typed_df.withColumns(filters).selectExpr(
        "count(*) AS raw_rows", *count_exprs
    )


def with_rejection_reasons(
    ledger_df: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Add `reasons`: every failed check that would make the summary silently drop a raw row.

    The two `near_` reasons flag rows that match the segment only after text normalization.
    """
    merch_matches = L.normalize_text("merch_type") == " ".join(
        segment.merch_type.lower().split()
    )
    category_matches = L.normalize_text("category") == " ".join(
        segment.category.lower().split()
    )
    checks = {
        "no_value": L.parse_amount("amount").isNull(),
        "no_day": L.parse_day("txn_date").isNull(),
        "no_vendor": L.is_missing("vendor_name"),
        "no_type": L.is_missing("txn_type"),
        "no_segment": L.is_missing("merch_type") | L.is_missing("category"),
        "near_merch": ~L.equals_exactly("merch_type", segment.merch_type)
        & merch_matches,
        "near_category": ~L.equals_folded("category", segment.category)
        & category_matches,
    }
    reasons_sql = ", ".join(f"if({name}, '{name}', '')" for name in checks)
    flagged_df = fence(ledger_df.withColumns(checks), checks)
    reasons = F.expr(f"array_remove(array({reasons_sql}), '')")
    return blank_missing(
        flagged_df.withColumn("reasons", evaluate_once(reasons)).drop(*checks)
    )


def count_rejection_reasons(rejected_df: DataFrame) -> DataFrame:
    """Count rows per rejection reason. A row with several reasons is counted under each."""
    reasons_df = rejected_df.selectExpr("explode(reasons) AS reason")
    return aggregate(reasons_df, ["reason"], "count(*) AS row_count")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute one row of exact statistics per string column, in a single scan.

    Values are counted first, so the text checks run once per distinct value and heavily skewed
    values are partially aggregated before the shuffle.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    cells_df = df.select(
        F.posexplode(F.array(*map(column, string_cols))).alias("position", "text")
    )
    value_counts_df = aggregate(cells_df, ["position", "text"], "count(*) AS n")
    # Zero-count placeholders ensure one output row per column, even for an empty table.
    placeholders_df = df.sparkSession.range(0, len(string_cols), 1, 1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    values_df = value_counts_df.union(placeholders_df).withColumns(
        {"present": L.null_if_missing("text"), "stripped": L.strip("text")}
    )
    profile_df = aggregate(
        values_df,
        ["position"],
        f"{sum_where('text IS NULL', 'n')} AS null_rows",
        f"{sum_where('text IS NOT NULL AND present IS NULL', 'n')} AS token_rows",
        f"{sum_where('present IS NOT NULL', 'n')} AS present_rows",
        "count(present) AS distinct_values",
        f"{sum_where('present != stripped', 'n')} AS padded_rows",
        "max(length(present)) AS max_length",
        "min(struct(-n AS rarity, present)) FILTER (WHERE present IS NOT NULL) AS top",
    )
    return profile_df.select(
        F.get(F.lit(string_cols), F.col("position")).alias("column_name"),
        "*",
        F.expr("top.present AS top_value"),
        F.expr("coalesce(-top.rarity, 0) AS top_rows"),
    ).drop("position", "top")


def control_totals(
    typed_df: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Reconcile weekly ledger totals by assigning each amount to a measure or a named exclusion.

    The three exclusions and the four measures sum exactly to `ledger_total`. Rows without a
    date are grouped under a null week.
    """
    class_name_sql = f"""CASE WHEN NOT is_kept THEN 'not_kept'
                           WHEN vendor IS NULL THEN 'no_vendor'
                           WHEN {IS_CLASSIFIED} THEN class_name
                           ELSE 'unclassified' END"""
    labelled_df = typed_df.select("*", is_kept(segment)).withColumn(
        "class_name", F.expr(class_name_sql)
    )
    exclusion_exprs = [
        sum_where(f"class_name = '{name}'") + f" AS {name}"
        for name in ("not_kept", "no_vendor", "unclassified")
    ]
    return aggregate(
        labelled_df,
        [L.week_start()],
        "count(*) AS row_count",
        "coalesce(sum(amount_value), 0) AS ledger_total",
        *exclusion_exprs,
        *measure_total_exprs(),
    )


def repeated_line_impact(reportable_df: DataFrame) -> DataFrame:
    """Compute how much duplicate lines add to each measure, per vendor and week."""
    duplicate_counts_df = aggregate(
        reportable_df,
        ["line_id", "vendor", L.week_start(), "class_name", "amount_value"],
        "count(*) - 1 AS surplus",
    )
    return aggregate(
        duplicate_counts_df.where("surplus > 0"),
        ["vendor", "week_start"],
        "sum(surplus) AS surplus_rows",
        *measure_total_exprs("amount_value * surplus"),
    )


def late_entry_impact(reportable_df: DataFrame) -> DataFrame:
    """Aggregate late-arriving entries (entered after the week's Sunday) per vendor and week."""
    lateness_df = reportable_df.select("*", L.week_start()).selectExpr(
        "*", "datediff(date(entered_at), week_start) - 6 AS days_late"
    )
    return aggregate(
        lateness_df,
        ["vendor", "week_start"],
        "count_if(days_late > 0) AS late_rows",
        sum_where(f"days_late <= 0 AND {IS_CLASSIFIED}") + " AS on_time_net",
        sum_where(f"days_late > 0 AND {IS_CLASSIFIED}") + " AS late_net",
        "max(days_late) AS max_days_late",
    ).where("late_rows > 0")
