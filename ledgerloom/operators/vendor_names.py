"""Fuzzy matching of vendor names to find spelling variants of the same supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import IS_CLASSIFIED, sum_where
from ledgerloom.operators.ledger import is_kept
from ledgerloom.scaling.graphs import connected_components
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.similarity import find_similar_pairs
from ledgerloom.scaling.staging import materialize
from ledgerloom.settings import DEFAULT_SEGMENT, Segment


def build_one_edit_edges(names_df: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as all pairs at edit distance 1.

    Expects distinct, normalized `name`s. Each is expanded into patterns by substituting or
    inserting a wildcard at every position. Two names share a pattern exactly when they are one
    edit apart, so it is enough to link each name to the minimum name of each of its patterns. A
    pattern matches at most one name per possible character, which bounds the partition size.
    """
    # A newline serves as the wildcard, since normalized names never contain one.
    pattern_expr = r"overlay(name, '\n', int(slot div 2) + 1, slot % 2)"
    positions_df = names_df.selectExpr(
        "name", "explode(sequence(0, 2 * length(name))) AS slot"
    )
    return positions_df.selectExpr(
        "name AS a", f"min(name) OVER (PARTITION BY {pattern_expr}) AS b"
    )


def vendor_name_clusters(
    typed_df: DataFrame, segment: Segment = DEFAULT_SEGMENT, min_length: int = 8
) -> DataFrame:
    """Return each vendor with its cluster's canonical name, number of spellings and net amount.

    Names are clustered transitively if they normalize to the same value, or if they have at least
    `min_length` characters and are one edit apart. The canonical name has the most ledger rows.
    """
    is_reportable = f"is_kept AND txn_day IS NOT NULL AND {IS_CLASSIFIED}"
    vendors_df = (
        aggregate(
            typed_df.where("vendor IS NOT NULL").select("*", is_kept(segment)),
            ["vendor"],
            "count(*) AS n",
            f"{sum_where(is_reportable)} AS net",
        )
        .withColumn("name", L.normalize_text("vendor"))
        .transform(materialize)
    )
    long_names_df = (
        vendors_df.select("name").where(f"length(name) >= {min_length}").distinct()
    )
    components_df = connected_components(
        build_one_edit_edges(long_names_df)
    ).withColumnRenamed("node", "name")
    members_df = (
        salted_join(vendors_df, components_df, ["name"], "left")
        .selectExpr("vendor", "n", "net", "coalesce(component, name) AS cluster")
        .transform(materialize)
    )
    clusters_df = aggregate(
        members_df,
        ["cluster"],
        "min(struct(-n AS rarity, vendor)).vendor AS main_name",
        "count(*) AS spellings",
        "sum(net) AS cluster_net",
    )
    return salted_join(
        members_df.select("vendor", "cluster"), clusters_df, ["cluster"]
    ).drop("cluster")


def similar_vendor_names(ledger_df: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Find all pairs of normalized names whose character trigram similarity meets `threshold`."""
    names_df = (
        ledger_df.select("vendor_name")
        .distinct()
        .select(L.normalize_text("vendor_name").alias("id"))
        .distinct()
        .transform(materialize)
    )
    # A code point needs 21 bits, so three pack losslessly into one bigint.
    trigram_expr = (
        "shiftleft(points[i], 42) | shiftleft(points[i + 1], 21) | points[i + 2]"
    )
    trigram_array_expr = f"transform(sequence(0, length(id) - 3), i -> {trigram_expr})"
    token_sets_df = (
        names_df.where("length(id) >= 3")
        .selectExpr(
            "id", "transform(split(id, ''), letter -> bigint(ascii(letter))) AS points"
        )
        .selectExpr("id", f"array_distinct({trigram_array_expr}) AS tokens")
    )
    return find_similar_pairs(token_sets_df, threshold).toDF(
        "name_a", "name_b", "similarity"
    )
