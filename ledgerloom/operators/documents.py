"""Traverse document references. `ref_doc` is the document a line bills, settles or reverses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.operators.ledger import blank_missing, with_class
from ledgerloom.scaling.graphs import connected_components, trace_roots
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.staging import materialize


def document_families(ledger: DataFrame) -> DataFrame:
    """Return each document with its `family`, the minimum `doc_number` in its connected component.

    `in_ledger` is false for a document that only appears as a `ref_doc`.
    """
    edges = blank_missing(ledger.select("doc_number", "ref_doc"))
    components = materialize(connected_components(edges.toDF("a", "b")))
    component_sizes = aggregate(components, ["component"], "count(*) AS family_size")
    families = salted_join(components, component_sizes, ["component"])
    endpoints = edges.selectExpr(
        "stack(2, doc_number, true, ref_doc, false) AS (node, own)"
    )
    documents = aggregate(
        endpoints.where("node IS NOT NULL"), ["node"], "any(own) AS in_ledger"
    )
    return documents.join(families, "node", "left").selectExpr(
        "node AS doc_number",
        "coalesce(component, node) AS family",
        "coalesce(family_size, 1) AS family_size",
        "in_ledger",
    )


def journal_chains(ledger: DataFrame) -> DataFrame:
    """Return each journal with the root of its reversal chain and its depth in that chain.

    A journal's parent is the referenced journal with the minimum document number. If the chain
    reaches a cycle, `in_loop` is true and the root is null.
    """
    edges = (
        with_class(ledger.where(~L.is_missing("doc_number")))
        .where("canonical_type = 'journal'")
        .select("doc_number", "ref_doc")
        .distinct()
        .transform(materialize)
    )
    journals = edges.selectExpr(
        "doc_number AS ref_doc", "true AS is_journal"
    ).distinct()
    parents = aggregate(
        salted_join(edges, journals, ["ref_doc"], "left"),
        ["doc_number AS node"],
        "min(if(is_journal, ref_doc, NULL)) AS parent",
    )
    return trace_roots(parents).selectExpr(
        "node AS doc_number",
        "root AS root_doc",
        "int(depth) AS depth",
        "root IS NULL AS in_loop",
    )
