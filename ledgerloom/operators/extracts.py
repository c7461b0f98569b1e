"""Aggregate many extracts at once, parsing each file once for both its state and its totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once, fence
from ledgerloom.functions.dates import DATE_FORMS, day_in_format
from ledgerloom.functions.measures import (
    IS_CLASSIFIED,
    MEASURES,
    measure_rollup_exprs,
    measure_total_exprs,
    sum_where,
)
from ledgerloom.functions.rules import STANDARD_RULES, Rule
from ledgerloom.operators.ledger import in_segment, is_kept, typed_ledger, with_class
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, FIELD_TO_HEADER, DateRange, Segment
from ledgerloom.sources.delimited import read_records
from ledgerloom.sources.extracts import (
    FILE_AGGREGATES,
    compute_file_states,
    filter_extract_files,
    exclude_files,
)
from ledgerloom.sources.files import FileSource

_REPORTED_FIELDS = ("vendor_name", "gl_account", "txn_type")


class ExtractSummaries(NamedTuple):
    """`files` has one row per file, and `vendors` has one row per valid file and vendor."""

    files: DataFrame
    vendors: DataFrame


def summarize_extracts(
    source: FileSource,
    date_range: DateRange | None,
    segment: Segment = DEFAULT_SEGMENT,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    date_formats: tuple[str, ...] = (),
) -> ExtractSummaries:
    """Return the state of each file in `source` and the vendor summary of each valid file.

    Each file also reports `kept_rows` (non-zero rows in the segment) and the `undated_rows` among
    them, plus its `vendor_count` and the four measures over all vendors within `date_range`.
    If `date_range` is None, all dated rows are included.
    """
    in_date_range = date_range.holds() if date_range else F.isnotnull("txn_day")

    def aggregate_by_vendor(records: DataFrame) -> DataFrame:
        # Every row must be counted, so irrelevant fields are set to null to avoid parsing them.
        parsed_df = (
            records.withColumn("is_wanted", evaluate_once(in_segment(segment)))
            .transform(
                _null_columns_unless, "is_wanted", amount_value=L.parse_amount("amount")
            )
            .withColumn("is_kept", F.expr("amount_value != 0"))
            .transform(
                _null_columns_unless,
                "is_kept",
                txn_day=L.parse_day("txn_date", date_formats),
            )
            .withColumn("is_reported", in_date_range & F.isnotnull("vendor_name"))
            .transform(
                _null_columns_unless,
                "is_reported",
                **{name: F.col(name) for name in _REPORTED_FIELDS},
            )
            .transform(with_class, rules=rules)
        )
        return aggregate(
            parsed_df,
            ["file_path", "header", "vendor_name AS vendor"],
            *FILE_AGGREGATES,
            "count_if(is_kept) AS kept_rows",
            "count_if(is_kept AND txn_day IS NULL) AS undated_rows",
            *measure_total_exprs("if(is_reported, amount_value, NULL)"),
        )

    totals = read_records(source, FIELD_TO_HEADER, aggregate_by_vendor, stored=True)
    files = compute_file_states(
        totals,
        "sum(kept_rows) AS kept_rows",
        "sum(undated_rows) AS undated_rows",
        "count(vendor) AS vendor_count",
        *measure_rollup_exprs(),
    ).transform(materialize)
    vendors = exclude_files(
        totals.where("vendor IS NOT NULL"), files.where("state != 'sound'")
    )
    return ExtractSummaries(files, vendors.select("file_path", "vendor", *MEASURES))


def _null_columns_unless(
    rows: DataFrame, condition: str, **columns: Column
) -> DataFrame:
    masked_columns = {
        name: F.when(F.col(condition), value) for name, value in columns.items()
    }
    return fence(rows.withColumns(masked_columns), columns)


def summarize_date_formats(
    source: FileSource,
    date_range: DateRange,
    formats: Mapping[str, Sequence[str]] = DATE_FORMS,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Return the row count, date bounds and net amount per valid extract and `date_form`.

    `date_form` is `missing`, `usual`, the first key in `formats` with a pattern that parses the
    date, or `unreadable`. The net covers only `date_range`. For a key in `formats`, it is the
    amount that a summary omits unless configured with those patterns.
    """

    def tag_with_format(format_name: str, day: Column) -> Column:
        return F.when(
            day.isNotNull(),
            F.struct(F.lit(format_name).alias("form"), day.alias("day")),
        )

    def aggregate_by_format(records: DataFrame) -> DataFrame:
        unparsed_sql = "struct(if(txn_date IS NULL, 'missing', 'unreadable') AS form, date(NULL) AS day)"
        fallbacks = [
            tag_with_format(format_name, day_in_format("txn_date", pattern))
            for format_name, patterns in formats.items()
            for pattern in patterns
        ]
        parsed_date = F.coalesce(
            tag_with_format("usual", F.col("txn_day")), *fallbacks, F.expr(unparsed_sql)
        )
        parsed_df = typed_ledger(records).withColumn("read", evaluate_once(parsed_date))
        parsed_df = parsed_df.select("*", "read.*", is_kept(segment)).withColumn(
            "in_days", date_range.holds("day")
        )
        net_condition = (
            f"is_kept AND in_days AND vendor IS NOT NULL AND {IS_CLASSIFIED}"
        )
        return aggregate(
            parsed_df,
            ["file_path", "header", "if(is_record, form, NULL) AS date_form"],
            *FILE_AGGREGATES,
            "min(day) AS first_day",
            "max(day) AS last_day",
            f"{sum_where(net_condition)} AS week_net",
        )

    totals = read_records(
        filter_extract_files(source), FIELD_TO_HEADER, aggregate_by_format, stored=True
    )
    invalid_files = materialize(compute_file_states(totals).where("state != 'sound'"))
    return exclude_files(
        totals.where("date_form IS NOT NULL"), invalid_files
    ).selectExpr(
        "file_path",
        "date_form",
        "record_count AS row_count",
        "first_day",
        "last_day",
        "week_net",
    )
