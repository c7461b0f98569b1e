"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest
from ledgerloom.plans.catalog import get_named_queries


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(query_name: str) -> str:
        get_named_queries()[query_name](spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"(?m)^\(\d+\) {node_name}\b", plan))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("filter_ledger", 0),
        ("classify_transactions", 0),
        ("preview_vendors", 1),
        ("control_totals", 1),
        ("vendor_year_over_year", 1),
        ("ledger_profile", 2),
        ("open_bill_aging", 3),
    ],
)
def test_ledger_is_scanned_once_without_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("ap_ledger.parquet") == 1
    assert nodes(plan, "Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_vendor_totals_prunes_columns_pushes_down_filters_and_parses_once(plan_of):
    plan = plan_of("vendor_totals")
    assert "EqualTo(merch_type,Merch)" in plan
    assert "memo" not in plan and "line_id" not in plan
    assert plan.count("$3$4-$1$5-$2$6") == 1
    assert "partial_sum" in plan


def test_top_vendors_applies_window_group_limit_before_shuffle(plan_of):
    assert nodes(plan_of("top_vendors_by_period"), "WindowGroupLimit") == 2
