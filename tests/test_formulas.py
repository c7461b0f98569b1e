import re
from decimal import Decimal
from random import Random

from ledgerloom.operators.formulas import find_stale_formula_cells
from ledgerloom.sources.files import FileTable
from ledgerloom.sources.workbooks import decode_workbooks
from tests.spreadsheets import formula, number, place, text, make_workbook
from tests.support import assert_rows, make_file_table, to_decimals


def test_detects_stale_unsaved_and_circular_formulas(spark):
    main_sheet = {
        "A1": number(10),
        "A2": text("5"),
        "A3": number(45888, style=1),
        "A4": formula("A1*2", 7),
        "A40": formula("A1+0.5", 99),
        "B1": formula("SUM(A40:$A$1)", "27.505"),
        "B2": formula("sum(A:A) - -1E1", "37.506"),
        "B3": formula("-'It''s'!AAA1+blank!A1+SUM(Blank!A1:XFD1048576)"),
        "B4": formula("Nowhere!A1+1", 3),
        "B5": formula("B4+B4", 5),
        "C1": formula("C20-C20", 0),
        "C20": formula("C1", 0),
        "AZ3": formula("C1+1"),
        "D9": formula("SUM(D1:D9)", 0),
    }
    sheets = {
        "Main": main_sheet,
        "It's": {"AAA1": formula("Main!B1+1", 1)},
        "Blank": {},
    }
    decoded = decode_workbooks(
        FileTable(make_file_table(spark, {"a": make_workbook(sheets), "b": b"x"}))
    )
    assert_rows(
        find_stale_formula_cells(decoded).drop("file_path"),
        [
            ("Main", "A40", "stale", *to_decimals(99, "10.5")),
            ("Main", "B2", "stale", *to_decimals("37.506", "37.5")),
            ("Main", "B3", "unsaved", None, Decimal("-28.5")),
            ("Main", "B5", "stale", 5, 6),
            ("Main", "C1", "circular", 0, None),
            ("Main", "C20", "circular", 0, None),
            ("Main", "AZ3", "circular", None, None),
            ("Main", "D9", "circular", 0, None),
            ("It's", "AAA1", "stale", *to_decimals(1, "28.5")),
        ],
    )


def test_recomputes_long_overlapping_ranges(spark):
    rng = Random(4)
    column = {
        f"A{row}": number(row) for row in range(1, 9000) if row % 7 and row // 100 != 3
    }
    column |= {
        f"A{row}": formula(f"{row}+0", row)
        for row in range(7, 9000, 7)
        if row // 100 != 3
    }
    ranges = [(1, n) for n in (15, 16, 255, 256, 8191, 8192)] + [
        (16, 31),
        (300, 399),
        (4096, 8999),
    ]
    ranges += [sorted(rng.sample(range(1, 9000), 2)) for _ in range(300)]
    sum_cells = {
        f"B{n}": formula(f"SUM(A{start}:A{end})")
        for n, (start, end) in enumerate(ranges, 1)
    }
    decoded = decode_workbooks(
        FileTable(
            make_file_table(spark, {"a": make_workbook({"S": column | sum_cells})})
        )
    )
    totals = [
        sum(row for row in range(start, end + 1) if row // 100 != 3)
        for start, end in ranges
    ]
    assert_rows(
        find_stale_formula_cells(decoded).select("cell_ref", "recomputed"),
        zip(sum_cells, totals),
    )


def test_job_count_does_not_scale_with_dependency_depth(spark):
    def count_jobs(depth: int) -> int:
        sheet = {
            f"A{1000 * n + 1}": formula(f"A{1000 * n + 1001}+1") for n in range(depth)
        }
        decoded = decode_workbooks(
            FileTable(make_file_table(spark, {"a": make_workbook({"S": sheet})}))
        )
        spark.sparkContext.setJobGroup(f"chain of {depth}", "")
        assert (
            max(row.recomputed for row in find_stale_formula_cells(decoded).collect())
            == depth
        )
        spark.sparkContext.setJobGroup("", "")
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {depth}")
        )

    assert count_jobs(1000) <= count_jobs(10) + 2


class CircularReferenceError(Exception):
    pass


def is_supported_formula(formula_text: str | None) -> bool:
    return bool(formula_text) and not re.search('[*/&"]', formula_text)


def evaluate(
    sheets: dict, sheet_name: str, address: tuple, cache: dict, ancestors=()
) -> Decimal:
    """Evaluate a cell recursively, caching results and raising on circular references."""
    cell_type, saved_value, formula_text = sheets[sheet_name].get(
        address, (None, None, None)
    )
    if not is_supported_formula(formula_text):
        return Decimal(saved_value if cell_type == "number" else 0)
    if (sheet_name, address) in ancestors:
        raise CircularReferenceError
    if (sheet_name, address) not in cache:
        total, ancestors = Decimal(0), (*ancestors, (sheet_name, address))
        for sign, term in re.findall(r"([=+-])([^+-]+)", formula_text):
            ref_sheet, _, operand = (
                term.removeprefix("SUM(").removesuffix(")").rpartition("!")
            )
            if operand[0].isdigit():
                value = Decimal(operand)
            else:
                corners = operand.split(":")
                (top, left), (bottom, right) = place(corners[0]), place(corners[-1])
                value = sum(
                    evaluate(
                        sheets,
                        ref_sheet.strip("'") or sheet_name,
                        (r, c),
                        cache,
                        ancestors,
                    )
                    for r in range(top, bottom + 1)
                    for c in range(left, right + 1)
                )
            total += -value if sign == "-" else value
        cache[sheet_name, address] = total
    return cache[sheet_name, address]
