"""The vendor summary: accrued purchases, adjustments, bills and payments per vendor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import (
    MEASURES,
    SUMMARY_HEADINGS,
    measure_rollup_exprs,
    measure_total_exprs,
)
from ledgerloom.functions.rules import STANDARD_RULES, Rule
from ledgerloom.operators.ledger import (
    IS_POSTING,
    filter_nonzero_segment_rows,
    typed_ledger,
)
from ledgerloom.scaling.joins import broadcast_if_small
from ledgerloom.scaling.running import row_number, with_running_aggregates
from ledgerloom.settings import (
    DEFAULT_SEGMENT,
    TABLE_COLUMNS,
    DateRange,
    LedgerColumns,
    Segment,
)

# Requests and ledger dates are bucketed into 2^6-day blocks, turning a range join into an equi-join.
_BLOCK_BITS = 6


def sum_by_vendor(typed_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Sum the four measures by vendor and any extra grouping keys.

    Names are not normalized, signs are preserved, and rows are not deduplicated. Rows without a
    vendor are dropped; a vendor that has only unclassified rows gets four zeros.
    """
    return aggregate(
        typed_df.where("vendor IS NOT NULL"),
        ["vendor", *extra_keys],
        *measure_total_exprs(),
    )


def project_summary(totals_df: DataFrame) -> DataFrame:
    """Select the five summary columns, aliased to their report headings."""
    return totals_df.selectExpr(
        *[f"{name} AS `{heading}`" for name, heading in SUMMARY_HEADINGS.items()]
    )


def vendor_totals(
    ledger_df: DataFrame,
    date_range: DateRange,
    columns: LedgerColumns = TABLE_COLUMNS,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """Summarize a ledger over a date range, sorted by vendor.

    The ledger may be raw or come from `filter_ledger`. No segment filter is applied here, and a
    vendor is listed even if its amounts are zero or unparseable.
    """
    in_range_df = typed_ledger(ledger_df, columns, rules, date_formats).where(
        date_range.holds()
    )
    return project_summary(sum_by_vendor(in_range_df).orderBy("vendor"))


def compute_segment_totals(
    ledger_df: DataFrame,
    date_range: DateRange,
    segment: Segment = DEFAULT_SEGMENT,
    columns: LedgerColumns = TABLE_COLUMNS,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """Combine `filter_ledger` and `vendor_totals`, parsing only the amounts within `date_range`."""
    typed_df = typed_ledger(ledger_df, columns, rules, date_formats)
    in_range_df = filter_nonzero_segment_rows(typed_df, segment, columns).where(
        date_range.holds()
    )
    return project_summary(sum_by_vendor(in_range_df).orderBy("vendor"))


def number_vendors(totals_df: DataFrame) -> DataFrame:
    """Number the summary rows from 1, sorted by vendor name in code point order."""
    numbered_df = with_running_aggregates(
        totals_df, [], ["vendor"], line_no=row_number()
    )
    return numbered_df.select("vendor", "line_no", *MEASURES)


def preview_vendors(totals_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` summary rows, sorted by vendor name rather than amount."""
    return totals_df.orderBy("vendor").limit(num_rows)


def validate_requests(
    requests_df: DataFrame, default_segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Parse and validate user-entered summary requests. `refusal` holds any rejection reason."""
    return requests_df.select(
        "request_id",
        "start_text",
        "end_text",
        L.parse_day("start_text").alias("first_day"),
        L.parse_day("end_text").alias("last_day"),
        F.coalesce("merch_value", F.lit(default_segment.merch_type)).alias("merch_key"),
        F.lower(F.coalesce("category_value", F.lit(default_segment.category))).alias(
            "category_key"
        ),
    ).selectExpr(
        "*",
        """CASE WHEN first_day IS NULL OR last_day IS NULL THEN 'unreadable_bound'
                WHEN first_day > last_day THEN 'swapped_bounds' END AS refusal""",
    )


def requested_range_totals(typed_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Compute the summary for each request that `validate_requests` accepts, in one ledger scan.

    The ledger is pre-aggregated by segment, vendor and day, so overlapping requests fan out those
    totals instead of the ledger's rows.
    """
    segment_keys = [
        F.coalesce(L.null_if_missing("merch_type"), F.lit("")).alias("merch_key"),
        F.coalesce(L.fold("category"), F.lit("")).alias("category_key"),
    ]
    daily_df = sum_by_vendor(
        typed_df.where(IS_POSTING), "txn_day", *segment_keys
    ).selectExpr("*", f"shiftright(unix_date(txn_day), {_BLOCK_BITS}) AS block")
    blocks_df = validated_df.where("refusal IS NULL").selectExpr(
        "*",
        f"""explode(sequence(shiftright(unix_date(first_day), {_BLOCK_BITS}),
                             shiftright(unix_date(last_day), {_BLOCK_BITS}))) AS block""",
    )
    matched_df = daily_df.join(
        broadcast_if_small(blocks_df), ["merch_key", "category_key", "block"]
    ).where("txn_day BETWEEN first_day AND last_day")
    return aggregate(matched_df, ["request_id", "vendor"], *measure_rollup_exprs())
