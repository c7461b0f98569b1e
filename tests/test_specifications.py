"""Check that every query with a SQL specification returns exactly the same rows as that SQL."""

from importlib.resources import files

import pytest

from ledgerloom.plans.catalog import get_named_queries
from ledgerloom.plans.specifications import list_sql_queries, load_query_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql(spark, awkward_tables, name):
    assert_matches_sql(
        get_named_queries()[name](spark, awkward_tables), name, awkward_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "document_families",
        "duplicate_bills",
        "fifo_payment_allocation",
        "journal_chains",
        "load_latest_extract",
        "requested_range_totals",
        "unreversed_adjustments",
    ],
)
def test_large_data_code_path_matches_sql(spark, awkward_tables, as_if_large, name):
    assert_matches_sql(
        get_named_queries()[name](spark, awkward_tables), name, awkward_tables
    )
