"""Diff and merge successive full snapshots of a ledger.

The input holds the records of every file in one report folder, each with its `file_name`. Windows
are partitioned by line or by vendor and week, with at most one row per snapshot in each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once
from ledgerloom.functions.measures import MEASURE_BY_CLASS, MEASURES
from ledgerloom.operators.ledger import reportable_rows, typed_ledger
from ledgerloom.operators.summary import sum_by_vendor
from ledgerloom.scaling.joins import broadcast_if_small
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, CORE_FIELDS, Segment

_FIELDS_STRUCT = f"struct({', '.join(CORE_FIELDS)})"
_LINE_WINDOW = "OVER (PARTITION BY line_id ORDER BY snapshot_ts)"


def list_snapshots(records_df: DataFrame) -> DataFrame:
    """Return the `file_name` and `snapshot_ts` of each non-empty snapshot, ignoring other files."""
    snapshot_ts = evaluate_once(L.snapshot_timestamp("file_name"))
    return (
        records_df.select("file_name")
        .distinct()
        .withColumn("snapshot_ts", snapshot_ts)
        .dropna()
    )


def get_latest_snapshot_records(records_df: DataFrame) -> DataFrame:
    """Return the records of the snapshot with the latest timestamp."""
    latest_file = (
        list_snapshots(records_df).selectExpr("max_by(file_name, snapshot_ts)").scalar()
    )
    return records_df.where(F.col("file_name") == latest_file)


def _build_snapshot_timeline(records_df: DataFrame) -> DataFrame:
    """List snapshots with their previous and next timestamps. The window has one row per file."""
    timeline_df = list_snapshots(records_df).selectExpr(
        "*",
        "lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts",
        "lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts",
    )
    return broadcast_if_small(materialize(timeline_df))


def _with_clean_fields(records_df: DataFrame) -> DataFrame:
    return records_df.withColumns(
        {name: L.null_if_missing(name) for name in CORE_FIELDS}
    )


def _get_line_observations(records_df: DataFrame) -> DataFrame:
    """Return one row per line and snapshot, with its current `fields` and previous `old_fields`.

    `old_fields` is null if the line is missing from the previous snapshot. `vanishes` is true if
    there is a next snapshot and the line is missing from it.
    """
    lines_df = (
        _with_clean_fields(records_df)
        .join(_build_snapshot_timeline(records_df), "file_name")
        .select("line_id", "snapshot_ts", "previous_ts", "next_ts", *CORE_FIELDS)
        .distinct()
        .selectExpr(
            "line_id",
            "snapshot_ts",
            "previous_ts",
            "next_ts",
            f"{_FIELDS_STRUCT} AS fields",
        )
    )
    return lines_df.selectExpr(
        "*",
        f"""CASE WHEN lag(snapshot_ts) {_LINE_WINDOW} = previous_ts
                 THEN lag(fields) {_LINE_WINDOW} END AS old_fields""",
        f"NOT (lead(snapshot_ts) {_LINE_WINDOW} <=> next_ts) AS vanishes",
    )


def snapshot_diff(records_df: DataFrame) -> DataFrame:
    """Return the lines added, removed or changed between consecutive snapshots.

    Fields are compared as strings.
    """
    transitions_df = _get_line_observations(records_df).selectExpr(
        "line_id",
        """stack(2, previous_ts IS NOT NULL AND NOT (old_fields <=> fields),
                    snapshot_ts, old_fields, fields,
                    vanishes, next_ts, fields, NULL) AS (differs, snapshot_ts, old, new)""",
    )
    changed_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, '', '{name}')" for name in CORE_FIELDS
    )
    changes_df = transitions_df.where("differs").selectExpr(
        "snapshot_ts",
        "line_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        f"if(old IS NULL OR new IS NULL, array(), array_remove(array({changed_sql}), ''))"
        " AS changed_fields",
        "old.amount AS old_value",
        "new.amount AS new_value",
    )
    parsed_amounts = {name: L.parse_amount(name) for name in ("old_value", "new_value")}
    return changes_df.withColumns(parsed_amounts)


def build_line_history(records_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each line.

    A version spans consecutive snapshots in which the line's fields are unchanged. `valid_to` is
    exclusive, and null for a version that is still current.
    """
    versioned_df = _get_line_observations(records_df).selectExpr(
        "*", f"int(count_if(NOT (old_fields <=> fields)) {_LINE_WINDOW}) AS version_no"
    )
    return aggregate(
        versioned_df.select("*", "fields.*"),
        ["line_id", "version_no", *CORE_FIELDS],
        "min(snapshot_ts) AS valid_from",
        "max_by(next_ts, snapshot_ts) AS valid_to",
    ).select("line_id", "version_no", "valid_from", "valid_to", *CORE_FIELDS)


def get_lines_as_of(history_df: DataFrame, as_of: str) -> DataFrame:
    """Reconstruct the snapshot that was current at `as_of` from `build_line_history` output."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    is_current = (F.col("valid_from") <= as_of_ts) & F.coalesce(
        F.col("valid_to") > as_of_ts, F.lit(True)
    )
    return history_df.where(is_current).select("line_id", *CORE_FIELDS)


def restated_weeks(
    records_df: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return changes between consecutive snapshots in the vendor totals of already completed weeks.

    Each total is added in the comparison with the previous snapshot and subtracted in the one with
    the next, so a sum gives the deltas, including removed and new vendors, without a self-join.
    """
    reportable_df = reportable_rows(typed_ledger(records_df), segment)
    totals_df = sum_by_vendor(reportable_df, L.week_start(), "file_name")
    signed_df = totals_df.join(
        _build_snapshot_timeline(records_df), "file_name"
    ).selectExpr(
        "vendor",
        "week_start",
        *MEASURES,
        "stack(2, previous_ts, snapshot_ts, 1, snapshot_ts, next_ts, -1) AS (earlier, later, sign)",
    )
    change_cols = {
        f"{name}_change": measure for name, measure in MEASURE_BY_CLASS.items()
    }
    return aggregate(
        signed_df.where(
            "later IS NOT NULL AND date_add(week_start, 6) < date(earlier)"
        ),
        ["later AS snapshot_ts", "vendor", "week_start", "earlier AS previous_ts"],
        *[
            f"sum(sign * {measure}) AS {alias}"
            for alias, measure in change_cols.items()
        ],
    ).where(" OR ".join(f"{alias} != 0" for alias in change_cols))


def upsert_lines(
    records_df: DataFrame, stored_df: DataFrame | None, latest_snapshots_df: DataFrame
) -> DataFrame:
    """Upsert timestamped records into the lines in `stored_df`, as if one snapshot at a time.

    `latest_snapshots_df` has the `snapshot_ts` of the latest previously merged snapshot and of the
    new snapshots after it. A line keeps the fields of its latest observation, and is soft-deleted
    if it is missing from the last of those snapshots. `changes` lists each new snapshot's effect
    on the line: `inserted`, `updated` (which includes reappearing) or `deleted`.
    """
    observations_df = _with_clean_fields(records_df).selectExpr(
        "line_id",
        *CORE_FIELDS,
        "snapshot_ts AS first_seen",
        "snapshot_ts",
        "true AS is_new",
    )
    observations_df = observations_df.distinct()
    if stored_df is not None:
        existing_df = stored_df.selectExpr(
            "*", "last_seen AS snapshot_ts", "false AS is_new"
        )
        observations_df = observations_df.unionByName(
            existing_df.select(*observations_df.columns)
        )
    timeline_df = latest_snapshots_df.selectExpr(
        "snapshot_ts",
        "true AS was_newest",
        "lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts",
        "lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts",
    )
    # Safe to broadcast: the timeline holds only this commit's snapshots plus the previous latest.
    sequenced_df = observations_df.join(
        F.broadcast(timeline_df), "snapshot_ts", "left"
    ).selectExpr(
        "*",
        "max(if(is_new, NULL, snapshot_ts)) OVER (PARTITION BY line_id) AS stored_ts",
        f"lag(snapshot_ts) {_LINE_WINDOW} AS seen_before",
        f"lead(snapshot_ts) {_LINE_WINDOW} AS seen_next",
        f"lag({_FIELDS_STRUCT}) {_LINE_WINDOW} != {_FIELDS_STRUCT} AS differs",
    )
    upsert_expr = """CASE WHEN NOT is_new OR stored_ts > snapshot_ts THEN NULL
        WHEN seen_before IS NULL THEN 'inserted'
        WHEN differs OR seen_before != previous_ts THEN 'updated' END"""
    delete_expr = "if(next_ts IS NULL OR next_ts <=> seen_next, NULL, 'deleted')"

    def collect_changes(effect_col: str, ts_col: str) -> str:
        change_expr = f"struct({ts_col} AS snapshot_ts, {effect_col} AS effect)"
        return f"collect_list({change_expr}) FILTER (WHERE {effect_col} IS NOT NULL)"

    return aggregate(
        sequenced_df.selectExpr(
            "*", f"{upsert_expr} AS arrival", f"{delete_expr} AS departure"
        ),
        ["line_id"],
        f"max_by({_FIELDS_STRUCT}, snapshot_ts) AS fields",
        "min(first_seen) AS first_seen",
        "max(snapshot_ts) AS last_seen",
        "NOT any(was_newest IS TRUE AND next_ts IS NULL) AS is_deleted",
        f"{collect_changes('arrival', 'snapshot_ts')} || {collect_changes('departure', 'next_ts')} AS changes",
    ).selectExpr("line_id", "fields.*", "* EXCEPT (line_id, fields)")
