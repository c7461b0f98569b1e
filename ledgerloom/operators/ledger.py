"""Parse, classify and filter a raw ledger of string columns.

Most other operators start from one of these views:

- *typed* rows: all rows, with date, account code, type, class, amount and vendor columns added;
- *non-zero segment* rows: typed rows in one segment whose amount is neither null nor zero;
- *reportable* rows: non-zero segment rows with a date and a vendor, used for the vendor summary;
- *postings*: deduplicated lines from any segment with a date, a vendor and a non-zero amount.

Only postings require a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from ledgerloom import functions as L
from ledgerloom.functions.columns import (
    find_missing_columns,
    column,
    evaluate_once,
    fence,
    remembered,
)
from ledgerloom.functions.measures import MEASURE_BY_CLASS
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.functions.rules import STANDARD_RULES, Rule
from ledgerloom.settings import (
    DEFAULT_SEGMENT,
    TABLE_COLUMNS,
    DateRange,
    LedgerColumns,
    Segment,
)

HAS_DAY_AND_VENDOR = "txn_day IS NOT NULL AND vendor IS NOT NULL"
IS_POSTING = f"{HAS_DAY_AND_VENDOR} AND amount_value != 0"

_DOCUMENT_FIELDS = ("doc_number", "ref_doc", "po_number")


def _parse_amount_column(ledger: DataFrame, name: str) -> Column:
    if isinstance(ledger.schema[name].dataType, NumericType):
        return column(name).try_cast(MONEY_TYPE)
    return L.parse_amount(name)


def _parse_date_column(
    ledger: DataFrame, name: str, date_formats: tuple[str, ...]
) -> Column:
    if isinstance(
        ledger.schema[name].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return column(name).cast("date")
    return L.parse_day(name, date_formats)


def blank_missing(rows: DataFrame) -> DataFrame:
    """Replace missing values with null in every string column."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns({name: L.null_if_missing(name) for name in string_columns})


def filter_nonzero_amount(
    ledger: DataFrame, amount: str = TABLE_COLUMNS.amount
) -> DataFrame:
    """Parse the amount column and drop rows where it is unparseable or zero."""
    parsed_df = ledger.withColumn(
        amount, evaluate_once(_parse_amount_column(ledger, amount))
    )
    return parsed_df.where(column(amount) != 0)


def filter_exact(ledger: DataFrame, name: str, wanted: str) -> DataFrame:
    """Keep rows where column `name` equals `wanted` exactly."""
    return ledger.where(L.equals_exactly(name, wanted))


def filter_folded(ledger: DataFrame, name: str, wanted: str) -> DataFrame:
    """Keep rows where column `name` equals `wanted`, ignoring case and surrounding whitespace."""
    return ledger.where(L.equals_folded(name, wanted))


def filter_date_range(
    ledger: DataFrame,
    date_range: DateRange,
    date: str = TABLE_COLUMNS.date,
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """Keep rows dated within `date_range`. Rows with an unparseable date are dropped."""
    parsed_df = ledger.withColumn(
        "_day", evaluate_once(_parse_date_column(ledger, date, date_formats))
    )
    return parsed_df.where(date_range.holds("_day")).drop("_day")


@remembered
def in_segment(
    segment: Segment = DEFAULT_SEGMENT, columns: LedgerColumns = TABLE_COLUMNS
) -> Column:
    """Return a predicate that is true for rows in `segment`, and false or null otherwise."""
    return L.equals_exactly(columns.merch_type, segment.merch_type) & L.equals_folded(
        columns.category, segment.category
    )


@remembered
def is_kept(segment: Segment = DEFAULT_SEGMENT) -> Column:
    """Return a non-null `is_kept` flag for typed rows in `segment` with a non-zero amount."""
    condition = in_segment(segment) & F.expr("amount_value != 0")
    return F.coalesce(condition, F.lit(False)).alias("is_kept")


def _require_filter_columns(ledger: DataFrame, columns: LedgerColumns) -> None:
    missing_columns = find_missing_columns(
        ledger, [columns.amount, columns.merch_type, columns.category]
    )
    if missing_columns:
        raise KeyError(f"the ledger has no column {missing_columns[0]!r}")


def filter_ledger(
    ledger: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    columns: LedgerColumns = TABLE_COLUMNS,
) -> DataFrame:
    """Return a segment's non-zero rows, with the amount parsed and missing strings set to null.

    All columns are preserved, so the result can be filtered again. Raises KeyError for the first
    missing column among amount, merch type and category.
    """
    _require_filter_columns(ledger, columns)
    return (
        ledger.transform(filter_exact, columns.merch_type, segment.merch_type)
        .transform(filter_folded, columns.category, segment.category)
        .transform(filter_nonzero_amount, columns.amount)
        .transform(blank_missing)
    )


def with_class(
    ledger: DataFrame,
    columns: LedgerColumns = TABLE_COLUMNS,
    rules: tuple[Rule, ...] = STANDARD_RULES,
) -> DataFrame:
    """Add `account_code`, `canonical_type` and `class_name`."""
    parsed_columns = {
        "account_code": L.account_code(columns.account),
        "canonical_type": L.canonical_type(columns.type),
    }
    classified_df = ledger.withColumns(parsed_columns).withColumn(
        "class_name", L.classify(*parsed_columns, rules)
    )
    return fence(classified_df, [*parsed_columns, "class_name"])


def typed_ledger(
    ledger: DataFrame,
    columns: LedgerColumns = TABLE_COLUMNS,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """Add `txn_day`, `account_code`, `canonical_type`, `class_name`, `amount_value` and `vendor`.

    Each is null where it can't be derived, and no rows are dropped. Missing document numbers become
    null. Fields are parsed in the order above, and a downstream filter on one of them is applied
    before the next is parsed. Raises KeyError listing all missing columns.
    """
    required_columns = [
        columns.date,
        columns.amount,
        columns.account,
        columns.type,
        columns.vendor,
    ]
    missing_columns = find_missing_columns(ledger, required_columns)
    if missing_columns:
        raise KeyError(f"the ledger lacks the columns {sorted(missing_columns)}")
    document_columns = {
        n: L.null_if_missing(n) for n in _DOCUMENT_FIELDS if n in ledger.columns
    }
    return (
        ledger.withColumn(
            "txn_day",
            evaluate_once(_parse_date_column(ledger, columns.date, date_formats)),
        )
        .transform(with_class, columns, rules)
        .withColumn(
            "amount_value", evaluate_once(_parse_amount_column(ledger, columns.amount))
        )
        .withColumns({"vendor": L.null_if_missing(columns.vendor), **document_columns})
    )


def filter_nonzero_segment_rows(
    typed_df: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    columns: LedgerColumns = TABLE_COLUMNS,
) -> DataFrame:
    """Return the typed rows in `segment` whose amount is neither null nor zero."""
    _require_filter_columns(typed_df, columns)
    return typed_df.where(in_segment(segment, columns)).where("amount_value != 0")


def reportable_rows(
    typed_df: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    columns: LedgerColumns = TABLE_COLUMNS,
) -> DataFrame:
    """Return the non-zero rows in `segment` that have a date and a vendor."""
    return filter_nonzero_segment_rows(typed_df, segment, columns).where(
        HAS_DAY_AND_VENDOR
    )


def select_postings(
    typed_df: DataFrame, *exprs: str, keep_copies: bool = False
) -> DataFrame:
    """Select `line_id` and the SQL `exprs` for lines with a date, a vendor and a non-zero amount.

    Rows that share a `line_id` are exact duplicates, so `distinct` returns each line once and
    collapses duplicates map-side, before the shuffle. Set `keep_copies` to skip that shuffle when
    the caller deduplicates in a shuffle of its own.
    """
    postings = typed_df.where(IS_POSTING).selectExpr("line_id", *exprs)
    return postings if keep_copies else postings.distinct()


def with_class_measures(typed_df: DataFrame) -> DataFrame:
    """Add the four measure columns, with the row's amount in its class's column and 0 elsewhere."""
    return typed_df.selectExpr(
        "*",
        *[
            f"if(class_name = '{name}', coalesce(amount_value, 0), 0) AS {measure}"
            for name, measure in MEASURE_BY_CLASS.items()
        ],
    )
