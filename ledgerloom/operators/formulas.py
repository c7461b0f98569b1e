"""Validate the cached results of spreadsheet formulas, which a values-only load never checks.

A *simple* formula only adds and subtracts numbers, cells and range sums, so it reduces to a
constant plus a weighted sum of other simple formulas. Spark splits formulas into terms, joins the
terms to the cells they reference and sums the constants. The resulting dependency graph is
evaluated in one task per workbook, the same granularity as decoding. The number of passes does not
depend on the length of a dependency chain.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.scaling.staging import materialize, register_module_by_value
from ledgerloom.sources.xlsx import MAX_COLUMNS, MAX_ROWS

register_module_by_value(__name__)

# A node ID packs a cell's row, a block level, its sheet and its column into bit fields. Level 0 is
# the cell itself; each higher level is a block starting at that cell with 16 times as many rows.
_ROW_BIT, _LEVEL_BIT, _SHEET_BIT = 32, 30, 15
_MAX_BLOCK_LEVEL = 3

# Wide enough for any amount and for the 15 decimal places that a spreadsheet can store.
_DECIMAL_TYPE = "decimal(38,15)"

_NUMBER_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:E[+-]?\d{1,3})?"
_SHEET_PATTERN = r"(?:'(?:[^']++|'')++'|[\p{L}\p{N}_.]++)!"
_COLUMN, _ROW = r"\$?[A-Z]{1,3}", r"\$?\d{1,7}"
_RANGE_PATTERN = (
    rf"{_COLUMN}{_ROW}(?::{_COLUMN}{_ROW})?|{_COLUMN}:{_COLUMN}|{_ROW}:{_ROW}"
)
_OPERAND_PATTERN = rf"(?:SUM\(\s*(?:{_SHEET_PATTERN})?(?:{_RANGE_PATTERN})\s*\)|(?:{_SHEET_PATTERN})?{_COLUMN}{_ROW}|{_NUMBER_PATTERN})"
_TERM_PATTERN = rf"(?i)[\s+-]*+{_OPERAND_PATTERN}"
_SIMPLE_FORMULA_PATTERN = rf"(?i)^=(?:[\s+-]*+{_OPERAND_PATTERN}\s*+(?=[+-]|\z))++\z"


def find_stale_formula_cells(
    decoded_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return simple formulas that are `circular`, `unsaved`, or `stale` beyond `tolerance`."""
    cells = materialize(_select_numeric_cells(decoded_df))
    recomputed_values = _recompute_formulas(_build_dependencies(cells))
    formula_cells = (
        cells.where("terms IS NOT NULL")
        .join(recomputed_values, ["file_path", "node"], "left")
        .selectExpr("*", f"try_cast(value AS {_DECIMAL_TYPE}) AS recomputed")
    )
    column_letter_exprs = [
        "if(col_index > 702, char(65 + (col_index - 703) div 676), '')",
        "if(col_index > 26, char(65 + (col_index - 27) div 26 % 26), '')",
        "char(65 + (col_index - 1) % 26)",
    ]
    return formula_cells.selectExpr(
        "file_path",
        "sheet_name",
        f"concat({', '.join(column_letter_exprs)}, row_index) AS cell_ref",
        f"""CASE WHEN value IS NULL THEN 'circular' WHEN number IS NULL THEN 'unsaved'
                 WHEN recomputed IS NULL OR abs(number - recomputed) > {tolerance:f} THEN 'stale'
            END AS finding""",
        f"try_cast(number AS {MONEY_TYPE}) AS saved",
        f"try_cast(recomputed AS {MONEY_TYPE}) AS recomputed",
    ).where("finding IS NOT NULL")


def _node_id_sql(row: str, level: str = "0") -> str:
    bit_offsets = {
        row: _ROW_BIT,
        level: _LEVEL_BIT,
        "sheet_index": _SHEET_BIT,
        "col_index": 0,
    }
    return " + ".join(
        f"shiftleft(bigint({field}), {offset})" for field, offset in bit_offsets.items()
    )


def _select_numeric_cells(decoded_df: DataFrame) -> DataFrame:
    """Select cells with their `number` or simple formula `terms`. All other cells count as 0."""

    def parse_term(term):
        prefix = F.regexp_extract(term, _SHEET_PATTERN, 0)
        sheet_name = F.replace(
            F.regexp_replace(prefix, r"^'|'?!\z", ""), F.lit("''"), F.lit("'")
        )
        exact_index = F.array_position("sheet_names", sheet_name)
        case_insensitive_index = F.array_position(
            F.transform("sheet_names", lambda n: F.lower(n)), F.lower(sheet_name)
        )
        referenced_index = F.when(exact_index > 0, exact_index).otherwise(
            case_insensitive_index
        )
        sheet_index = F.when(prefix == "", F.col("sheet_index")).otherwise(
            referenced_index
        )
        text = F.upper(
            F.regexp_replace(term, rf"{_SHEET_PATTERN}|(?i)SUM\(|[\s$)]", "")
        )
        return F.struct(
            sheet_index.cast("int").alias("sheet_index"), text.alias("text")
        )

    terms = F.transform(
        F.regexp_extract_all("formula", F.lit(_TERM_PATTERN), 0), parse_term
    )
    return (
        decoded_df.selectExpr("*", "inline(cells)")
        .where("cell_type = 'number' OR formula IS NOT NULL")
        .withColumn(
            "terms", F.when(F.col("formula").rlike(_SIMPLE_FORMULA_PATTERN), terms)
        )
        .selectExpr(
            "file_path",
            "sheet_index",
            "sheet_name",
            "row_index",
            "col_index",
            f"{_node_id_sql('row_index')} AS node",
            f"if(cell_type = 'number', try_cast(cell_text AS {_DECIMAL_TYPE}), NULL) AS number",
            "if(array_contains(terms.sheet_index, 0), NULL, terms) AS terms",
        )
    )


def _build_dependencies(cells: DataFrame) -> DataFrame:
    """Return each simple formula's `constant` and the `weight` of each dependency (`needs`)."""
    terms = cells.selectExpr("file_path", "node", "inline(terms)").selectExpr(
        "* EXCEPT (text)",
        "1 - 2 * (regexp_count(regexp_extract(text, '^[+-]*', 0), '-') % 2) AS sign",
        "trim(LEADING '+-' FROM text) AS text",
    )
    is_number = "text RLIKE '^[0-9.][^:]*$'"
    literals = terms.selectExpr(
        "file_path",
        "node",
        "bigint(NULL) AS needs",
        "sign",
        f"if({is_number}, try_cast(text AS {_DECIMAL_TYPE}), NULL) AS number",
    )
    references = _link_spans_to_blocks(
        _expand_column_spans(terms.where(f"NOT {is_number}"), cells), cells
    )
    return aggregate(
        literals.unionByName(references),
        ["file_path", "node", "needs"],
        "sum(sign) AS weight",
        "string(try_sum(if(sign < 0, -number, number))) AS constant",
    )


def _expand_column_spans(terms: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand each cell or range reference into a `top` to `bottom` span per populated column."""

    def endpoint_sql(
        side: int, default_row: int, default_column: int
    ) -> tuple[str, str]:
        cell_ref = f"substring_index(text, ':', {side})"
        letters = f"lpad(regexp_extract({cell_ref}, '[A-Z]*', 0), 3, '@')"
        column = " + ".join(
            f"{26 ** (3 - n)} * (ascii(substr({letters}, {n})) - 64)" for n in (1, 2, 3)
        )
        row = f"int(regexp_substr({cell_ref}, '[0-9]+'))"
        return (
            f"coalesce({row}, {default_row})",
            f"coalesce(nullif({column}, 0), {default_column})",
        )

    (row_a, column_a), (row_b, column_b) = endpoint_sql(1, 1, 1), endpoint_sql(
        -1, MAX_ROWS, MAX_COLUMNS
    )
    sheet_keys = ["file_path", "sheet_index"]
    used_columns = aggregate(
        aggregate(cells, [*sheet_keys, "col_index"], "max(row_index) AS last_row"),
        sheet_keys,
        "collect_list(struct(col_index, last_row)) AS used",
    )
    ranges = terms.selectExpr(
        "*",
        f"array({row_a}, {row_b}) AS rows",
        f"array({column_a}, {column_b}) AS columns",
    )
    in_range = "c.col_index BETWEEN array_min(columns) AND array_max(columns)"
    return (
        ranges.join(used_columns, sheet_keys)
        .selectExpr("*", f"inline(filter(used, c -> {in_range}))")
        .selectExpr(
            "*", "array_min(rows) AS top", "least(array_max(rows), last_row) AS bottom"
        )
    )


def _link_spans_to_blocks(spans: DataFrame, cells: DataFrame) -> DataFrame:
    """Decompose each span into aligned blocks, and link each block to its cells.

    Ranges share blocks, which avoids a quadratic join for a column of running sums.
    """

    def range_sql(start: str, stop: str) -> str:
        return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"

    levels = spans.selectExpr(
        "*", f"explode(sequence(0, {_MAX_BLOCK_LEVEL})) AS level"
    ).selectExpr("*", "shiftleft(1, 4 * level) AS height")
    # The range of complete blocks at this level, and the inner range covered by larger blocks.
    start = "(top + height - 1) div height"
    stop = "(bottom + 1) div height"
    inner_start = f"({start} + 15) div 16 * 16"
    inner_stop = f"{stop} div 16 * 16"
    block_indices = f"""if(level = {_MAX_BLOCK_LEVEL} OR {inner_start} >= {inner_stop}, {range_sql(start, stop)},
                    concat({range_sql(start, inner_start)}, {range_sql(inner_stop, stop)}))"""
    blocks = levels.selectExpr("*", f"explode({block_indices}) AS n").selectExpr(
        "file_path",
        "node",
        "sign",
        f"{_node_id_sql('n * height', 'level')} AS target",
        "height",
    )
    block_cells = (
        blocks.where("height > 1")
        .select("file_path", "target", "height")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, height - 1)) AS below")
        .selectExpr(
            "file_path",
            "target AS node",
            "1 AS sign",
            f"(target & ~{_MAX_BLOCK_LEVEL << _LEVEL_BIT}) + shiftleft(below, {_ROW_BIT}) AS target",
            "1 AS height",
        )
    )
    targets = cells.selectExpr(
        "file_path", "node AS target", "number", "terms IS NULL AS is_fixed"
    )
    return (
        blocks.union(block_cells)
        .join(targets.hint("merge"), ["file_path", "target"], "left")
        .selectExpr(
            "file_path",
            "node",
            "if(height > 1 OR NOT is_fixed, target, NULL) AS needs",
            "sign",
            "if(is_fixed, number, NULL) AS number",
        )
    )


def _recompute_formulas(dependencies: DataFrame) -> DataFrame:
    """Compute each simple formula's exact `value` in one pass, unless it depends on a cycle."""
    workbooks = dependencies.groupBy("file_path")
    return workbooks.applyInArrow(
        _evaluate_workbook, "file_path string, node long, value string"
    )


def _evaluate_workbook(rows: pa.Table) -> pa.Table:
    """Evaluate a workbook's formulas in topological order, omitting any that depend on a cycle."""
    totals = defaultdict(Decimal)
    in_degree = Counter()
    dependents = defaultdict(list)
    columns = rows.select(["node", "needs", "weight", "constant"]).to_pydict()
    with localcontext(prec=80):
        for node, dependency, weight, constant in zip(*columns.values()):
            totals[node] += Decimal(constant or 0)
            if dependency is not None:
                in_degree[node] += 1
                dependents[dependency].append((node, weight))
        ready = [node for node in totals if not in_degree[node]]
        for node in ready:
            for dependent, weight in dependents[node]:
                totals[dependent] += weight * totals[node]
                in_degree[dependent] -= 1
                if not in_degree[dependent]:
                    ready.append(dependent)
    return pa.table(
        {
            "file_path": rows["file_path"].slice(0, len(ready)),
            "node": pa.array(ready, pa.int64()),
            "value": pa.array([str(totals[node]) for node in ready], pa.string()),
        }
    )
