"""Forecast each vendor's billed amount over the next four weeks.

A single regression is pooled across vendors, so those with little history benefit from the rest.
It models ln(1 + amount) so that small and large vendors carry similar weight. Training examples
come from rolling the forecast origin back one four-week block at a time, with the following block
as the target.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import sum_where
from ledgerloom.scaling.staging import materialize

BLOCK_DAYS = 28
HISTORY_BLOCKS = 13
TRAINING_STEPS = 6

# Cap on log-scale predictions: the natural log of the largest total a decimal can hold.
_MAX_LEVEL = 73


def _decayed_mean_expr(value_expr: str, decay: float) -> str:
    """Build SQL for an exponentially weighted mean of the history, with inactive blocks as zero."""
    total_weight = sum(decay**age for age in range(HISTORY_BLOCKS))
    return f"sum(pow({decay}, age) * {value_expr}) FILTER (WHERE age >= 0) / {total_weight}"


_FEATURES = [
    _decayed_mean_expr("level", 0.85),
    _decayed_mean_expr("level", 0.5),
    _decayed_mean_expr("1", 0.85),
    _decayed_mean_expr("1", 0.5),
    f"1 - exp(-{_decayed_mean_expr('bills', 0.85)})",
    f"(1 - exp(-{_decayed_mean_expr('bills', 0.85)})) * avg(level) FILTER (WHERE age >= 0)",
    "avg(level) FILTER (WHERE age >= 0)",
    "log1p(min(age) FILTER (WHERE age >= 0))",
]


def forecast_bills(
    reportable_lines: DataFrame, cutoff: date, training_steps: int = TRAINING_STEPS
) -> DataFrame:
    """Forecast the four weeks after `cutoff` for each vendor that billed in the preceding year.

    Alongside `forecast`, `previous` is the amount billed in the four weeks up to `cutoff`, and
    `actual` the amount in the four weeks after. No data after `cutoff` leaks into the forecast.

    The model trains on the last `training_steps` blocks, each with a year of history, so the
    default lookback is 19 blocks. `method` is `ridge_regression` regardless of data size, falling
    back to `recent_mean` only when there are fewer than two distinct training labels.
    """
    bills = reportable_lines.where(
        "class_name = 'bill' AND amount_value > 0"
    ).selectExpr(
        "*", f"floor(datediff(DATE '{cutoff}', txn_day) / {BLOCK_DAYS}) AS blocks_ago"
    )
    blocks = aggregate(
        bills.where(f"blocks_ago BETWEEN -1 AND {HISTORY_BLOCKS + training_steps - 1}"),
        ["vendor", "blocks_ago"],
        "sum(amount_value) AS billed",
        "count(*) AS bills",
    )
    lagged = blocks.selectExpr(
        "*", f"explode(sequence(0, {training_steps})) AS step"
    ).selectExpr("*", "blocks_ago - step AS age", "log1p(double(billed)) AS level")
    samples = aggregate(
        lagged.where(f"age BETWEEN -1 AND {HISTORY_BLOCKS - 1}"),
        ["vendor", "step"],
        f"{sum_where('age = 0', 'billed')} AS previous",
        f"{sum_where('age = -1', 'billed')} AS actual",
        f"array({', '.join(_FEATURES)}) AS history",
    )
    samples = materialize(samples.where("history[0] IS NOT NULL"))
    training = samples.where("step > 0").selectExpr(
        "history", "log1p(double(actual)) AS label"
    )
    level_expr, method = "history[0]", "recent_mean"
    train_count, can_fit = training.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).first()
    if can_fit:
        examples = training.withColumn("features", array_to_vector("history"))
        model = LinearRegression(regParam=0.01 + 1 / train_count, solver="normal").fit(
            examples
        )
        terms = [
            f"{weight:.6f}D * history[{i}]"
            for i, weight in enumerate(model.coefficients)
        ]
        level_expr = " + ".join([f"{model.intercept:.6f}D", *terms])
        method = "ridge_regression"
    forecast_expr = (
        f"round(expm1(least(greatest({level_expr}, 0), {_MAX_LEVEL})), 2) AS forecast"
    )
    return samples.where("step = 0").selectExpr(
        "vendor", "previous", "actual", forecast_expr, f"'{method}' AS method"
    )


def forecast_report(forecasts: DataFrame) -> DataFrame:
    """Report total squared log error alongside the previous-period and best-constant baselines."""

    def squared_log_error(prediction_col: str) -> str:
        return f"sum(pow(log1p({prediction_col}) - log1p(actual), 2))"

    return forecasts.selectExpr(
        "count(*) AS vendors",
        f"{squared_log_error('forecast')} AS forecast_error",
        f"{squared_log_error('previous')} AS previous_error",
        "var_pop(log1p(actual)) * count(*) AS constant_error",
        "max(method) AS method",
    )
