"""Coverage and change impact analysis for the ledger classification rules.

A class depends only on the account code and transaction type, so each operator pre-aggregates the
ledger by those columns and evaluates rules and type aliases against the aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import sum_where
from ledgerloom.functions.rules import STANDARD_RULES, UNCLASSIFIED, Rule
from ledgerloom.scaling.joins import is_broadcastable

_ACCOUNT_TYPE_KEY = ["account_code", "canonical_type"]


def rule_coverage(
    segment_df: DataFrame, rules: tuple[Rule, ...] = STANDARD_RULES
) -> DataFrame:
    """Return the class, counts and totals for each observed pair of account code and type.

    `by_precedence` flags pairs that match multiple rules, where rule order determines the class.
    """
    vendor_totals_df = aggregate(
        segment_df,
        [*_ACCOUNT_TYPE_KEY, "vendor"],
        "count(*) AS n",
        "sum(amount_value) AS total",
        "sum(abs(amount_value)) AS gross",
    )
    totals_df = aggregate(
        vendor_totals_df,
        _ACCOUNT_TYPE_KEY,
        "sum(n) AS row_count",
        "count(vendor) AS vendor_count",
        "sum(total) AS total",
        "sum(gross) AS gross",
    )
    match_count = sum(
        (L.rule_matches(*_ACCOUNT_TYPE_KEY, rule).cast("int") for rule in rules),
        F.lit(0),
    )
    return totals_df.select(
        *_ACCOUNT_TYPE_KEY,
        L.classify(*_ACCOUNT_TYPE_KEY, rules).alias("class_name"),
        (match_count > 1).alias("by_precedence"),
        "row_count",
        "vendor_count",
        "total",
        "gross",
    )


def type_alias_candidates(
    segment_df: DataFrame,
    rules: tuple[Rule, ...] = STANDARD_RULES,
    max_distance: int = 3,
) -> DataFrame:
    """Suggest an alias for each unknown type, with the rows and amount it would newly classify.

    The suggestion is the closest known type by Levenshtein distance, up to `max_distance`.
    """
    known_types = sorted({name for rule in rules for name in rule.types})
    unknown_types_df = aggregate(
        segment_df.where(~F.col("canonical_type").isin(known_types)),
        _ACCOUNT_TYPE_KEY,
        "count(*) AS n",
        "sum(amount_value) AS total",
    )

    def score_candidate(name: Column) -> Column:
        distance = F.levenshtein("canonical_type", name)
        candidate = F.struct(distance.alias("distance"), name.alias("name"))
        return F.when(distance <= max_distance, candidate)

    suggestions_df = (
        unknown_types_df.withColumn(
            "nearest", F.array_min(F.transform(F.lit(known_types), score_candidate))
        )
        .selectExpr("*", "nearest.name AS suggested_type", "nearest.distance")
        .withColumn("new_class", L.classify("account_code", "suggested_type", rules))
    )
    is_recovered = f"new_class != '{UNCLASSIFIED}'"
    return aggregate(
        suggestions_df,
        ["canonical_type"],
        "sum(n) AS row_count",
        "min(suggested_type) AS suggested_type",
        "min(distance) AS distance",
        f"{sum_where(is_recovered, 'n')} AS recovered_rows",
        f"{sum_where(is_recovered, 'total')} AS recovered_total",
    )


def rule_change_impact(
    reportable_df: DataFrame, draft_rules_df: DataFrame
) -> DataFrame:
    """Return the counts and totals for each pair of old and new class under each draft rule set.

    `draft_rules_df` has one row per rule. Each total is equi-joined to only the rules that list its
    type, and is then counted once per draft.
    """
    totals_df = aggregate(
        reportable_df,
        [*_ACCOUNT_TYPE_KEY, "class_name AS old_class", "vendor"],
        "count(*) AS n",
        "sum(amount_value) AS total",
    )
    rules_by_type_df = aggregate(
        draft_rules_df.selectExpr(
            "*", "explode(array_distinct(txn_types)) AS canonical_type"
        ),
        ["canonical_type"],
        """sort_array(collect_list(
               struct(precedence, rule_id, draft_name, class_name, account_codes, is_negated)
           )) AS rules""",
    )
    if is_broadcastable(draft_rules_df):
        rules_by_type_df = F.broadcast(rules_by_type_df)
    draft_names = draft_rules_df.agg(F.collect_set("draft_name")).scalar()
    account_matches = "(array_contains(r.account_codes, account_code) IS TRUE) != (r.is_negated IS TRUE)"
    first_match_sql = (
        f"get(filter(rules, r -> r.draft_name = draft_name AND {account_matches}), 0)"
    )
    reclassified_df = (
        totals_df.join(rules_by_type_df, "canonical_type", "left")
        .withColumn("draft_names", draft_names)
        .selectExpr("*", "explode(draft_names) AS draft_name")
        .selectExpr(
            "*",
            f"coalesce({first_match_sql}.class_name, '{UNCLASSIFIED}') AS new_class",
        )
    )
    return aggregate(
        reclassified_df,
        ["draft_name", "old_class", "new_class"],
        "sum(n) AS row_count",
        "count(DISTINCT vendor) AS vendor_count",
        "sum(total) AS total",
    )
