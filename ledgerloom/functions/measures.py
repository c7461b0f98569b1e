"""SQL aggregate expressions for the four vendor summary measures over typed ledger rows."""

from __future__ import annotations

MEASURE_BY_CLASS = {
    "accrued": "accrued_purchases",
    "adjustments": "adjustments",
    "bill": "bill",
    "payment": "payment",
}
MEASURES = tuple(MEASURE_BY_CLASS.values())

# Column headers used in the exported summary.
SUMMARY_HEADINGS = {
    "vendor": "Vendor",
    "accrued_purchases": "Accrued Purchases",
    "adjustments": "Adjustments",
    "bill": "Bill",
    "payment": "Payment",
}

IS_CLASSIFIED = f"class_name IN {tuple(MEASURE_BY_CLASS)}"
NET_AMOUNT_EXPR = "(" + " + ".join(MEASURES) + ")"


def sum_where(condition: str, value: str = "amount_value") -> str:
    """Return SQL that sums `value` over rows matching `condition`, defaulting to 0."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"


def sum_for_class(class_name: str, value: str = "amount_value") -> str:
    """Return SQL that sums `value` over rows of the given class."""
    return sum_where(f"class_name = '{class_name}'", value)


def measure_total_exprs(value: str = "amount_value") -> list[str]:
    """Return expressions that compute the four measures by summing `value` per `class_name`."""
    return [
        f"{sum_for_class(name, value)} AS {m}" for name, m in MEASURE_BY_CLASS.items()
    ]


def measure_rollup_exprs() -> list[str]:
    """Return expressions that roll up partial aggregates of the four measures."""
    return [f"sum({measure}) AS {measure}" for measure in MEASURES]


def coalesce_measures() -> list[str]:
    """Return expressions that replace null measures with 0, as needed after an outer join."""
    return [f"coalesce({measure}, 0) AS {measure}" for measure in MEASURES]
