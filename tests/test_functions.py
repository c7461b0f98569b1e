import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from unicodedata import category

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom import functions as L
from ledgerloom.functions.text import NULL_TOKENS
from tests.support import assert_rows, make_df

LARGE_EXAMPLE_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def assert_cases(spark, function, cases: dict, dtype: str = "string"):
    input_df = make_df(spark, [(value,) for value in cases], f"`the.value` {dtype}")
    assert_rows(input_df.select("*", function("the.value")), cases.items())


def test_parse_amount(spark):
    valid = {
        "$1,234.50": "1234.5",
        "($1,000.00)": "-1000",
        "$(5)": "-5",
        "-$5": "-5",
        "(5": "-5",
        "5)": "5",
        "1.234,56": "1.23456",
        "(0.00)": "0",
        "1e3": "1000",
        "1.5E-2": "0.015",
        ".5": "0.5",
        "18.": "18",
        "+7": "7",
        "\xa0$ 3\t": "3",
        "0.004": "0.004",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "0e999": "0",
        "1e-99999999": "0",
        "9" * 22: "9" * 22,
    }
    invalid = [
        "(-5)",
        "100-",
        "1d",
        "inf",
        "NaN",
        "1 250",
        "€4",
        "٣",
        "\x015",
        "$",
        "-",
        ".",
        "",
        "1e22",
        "1e99999999999",
        "9" * 22 + ".9999995",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert_cases(spark, L.parse_amount, expected | dict.fromkeys(invalid))
    assert_cases(spark, L.parse_amount_or_zero, expected | dict.fromkeys(invalid, 0))


def reference_parse_amount(text: str) -> Decimal | None:
    cleaned = re.sub("[$,)]", "", text).replace("(", "-").strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return None
    if Decimal(cleaned).copy_abs() >= 10**22:
        return None
    return Decimal(cleaned).quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=40))


@LARGE_EXAMPLE_SETTINGS
@given(st.lists(st.text("0159..,$()-+e \xa0", max_size=8), min_size=200, max_size=200))
def test_parse_amount_matches_reference_implementation(spark, texts):
    assert_cases(
        spark, L.parse_amount, {text: reference_parse_amount(text) for text in texts}
    )


def test_parse_day(spark):
    same_day_variants = [
        "8/9/2025",
        "08/09/2025",
        "2025-8-9",
        " 8/9/2025 4:26\xa0",
        "2025-08-09 23:59:59",
    ]
    invalid = [
        "2/29/2025",
        "13/1/2025",
        "0/0/0000",
        "1/1/0000",
        "8/9/25",
        "2025/8/9",
        "8/9/2025 24:00",
        "8/9/2025 4:60",
        "8/9/2025 4",
        "2025-08-09T10:00",
        "2025-08",
        "45888",
        "",
        None,
    ]
    edge_cases = {"2/29/2024": date(2024, 2, 29), "11/4/2018 0:30": date(2018, 11, 4)}
    cases = (
        dict.fromkeys(same_day_variants, date(2025, 8, 9))
        | dict.fromkeys(invalid)
        | edge_cases
    )
    assert_cases(spark, L.parse_day, cases)


def test_parse_day_accepts_additional_formats(spark):
    cases = {
        "19.08.2025": date(2025, 8, 19),
        "8/9/2025": date(2025, 8, 9),
        "soon": None,
    }
    assert_cases(spark, lambda c: L.parse_day(c, ("dd.MM.yyyy",)), cases)


def test_weeks_start_on_monday(spark):
    mondays = {17: 11, 18: 18, 24: 18, 25: 25}
    cases = {
        date(2025, 8, day): date(2025, 8, monday) for day, monday in mondays.items()
    }
    assert_cases(spark, L.week_start, cases, "date")


def test_account_codes(spark):
    codes = {"21109 Accrued": 21109, "211090": 21109, "00123": 123, "\xa0 21110": 21110}
    assert_cases(
        spark,
        L.account_code,
        codes | dict.fromkeys(["2110", "AP 21110", "２１１１０", "", None]),
    )


def test_null_if_missing(spark):
    unchanged = {text: text for text in (" ", "na", "NONE", " NA", "Acme Supply")}
    assert_cases(
        spark, L.null_if_missing, unchanged | dict.fromkeys([*NULL_TOKENS, None])
    )


def test_unicode_whitespace_handling_matches_python(spark):
    # Python and Spark use different Unicode versions, so exclude unassigned code points.
    chars = [
        c for c in map(chr, range(1, 0x3100)) if not c.isalnum() and category(c) != "Cn"
    ]
    texts = [f"{c}A{c}{c}b{c}" for c in chars]
    assert_cases(spark, L.strip, {text: text.strip() for text in texts})
    assert_cases(
        spark,
        L.normalize_text,
        {text: " ".join(text.lower().split()) for text in texts},
    )


def test_comparisons_treat_missing_as_empty(spark):
    assert_cases(
        spark, lambda c: L.equals_exactly(c, ""), {None: True, "NA": True, " ": False}
    )
    assert_cases(spark, lambda c: L.equals_exactly(c, "NA"), {"NA": False})
    assert_cases(
        spark,
        lambda c: L.equals_folded(c, ""),
        {None: True, "NA": True, " ": True, "x": False},
    )
    assert_cases(
        spark,
        lambda c: L.equals_folded(c, " Garden"),
        {" Garden": False, "Garden": False},
    )
    assert_cases(
        spark,
        lambda c: L.equals_folded(c, "A B"),
        {"\ta b ": True, "a  b": False, None: False},
    )


def test_canonical_type(spark):
    cases = {
        "BILL ": "vendor bill",
        "Vendor  Bill": "vendor bill",
        "Journal\tEntry": "journal",
        "VendorPrepayment Application": "vendor prepayment application",
        "BillCredit": "billcredit",
        "JournalEntry": "journalentry",
        " ": "",
        "nan": None,
    }
    assert_cases(spark, L.canonical_type, cases)


def test_classify_every_account_and_type_combination(spark):
    accounts = (13150, 21109, 21110, 21117, 21142, 60000, None)
    class_matrix = {
        "vendor bill": "-ABBA--",
        "bill credit": "-ABBA--",
        "item receipt": "-A--A--",
        "vendor credit": "--BBB--",
        "journal": "JJBBBJJ",
        "bill payment": "P-PP---",
        "vendor prepayment": "P-PP---",
        "vendor prepayment application": "P-PP---",
        "check": "-------",
        None: "-------",
    }
    class_names = {
        "A": "accrued",
        "B": "bill",
        "J": "adjustments",
        "P": "payment",
        "-": "other",
    }
    cases = [
        (a, txn_type, class_names[symbol])
        for txn_type, row in class_matrix.items()
        for a, symbol in zip(accounts, row)
    ]
    input_df = make_df(spark, cases, "code int, kind string")
    assert_rows(input_df.select("*", L.classify("code", "kind")), cases)


def test_classify_with_custom_rules(spark):
    rules = (
        L.Rule("suspense", [915], ["journal"]),
        L.Rule("rest", [], ["journal"], negated=True),
    )
    cases = [
        (915, "journal", "suspense"),
        (None, "journal", "rest"),
        (915, "check", "other"),
    ]
    input_df = make_df(spark, cases, "code int, kind string")
    assert_rows(input_df.select("*", L.classify("code", "kind", rules)), cases)


def test_fiscal_period_and_next_week_label_for_every_week(spark):
    period_end_weeks = (4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48)
    for is_53_week in (False, True):
        periods = {
            w: 1 + sum(w > end for end in period_end_weeks)
            for w in range(1, 53 + is_53_week)
        }
        labels = {
            week - 1: f"Period {period}- Week {week}"
            for week, period in periods.items()
        }
        null_defaults = dict.fromkeys([-1, 0, 52, 53, 54, 2**31 - 1, None])
        assert_cases(
            spark,
            lambda c: L.fiscal_period(c, is_53_week),
            null_defaults | periods,
            "int",
        )
        assert_cases(
            spark,
            lambda c: L.next_week_label(c, is_53_week),
            null_defaults | labels,
            "int",
        )


def test_week_from_label(spark):
    cases = {
        "Period 5- Week 20": 20,
        "Total PERIOD99 - week022 (adj)": 22,
        "Period\xa01-\nWeek 3 to Period 2- Week 7": 3,
        "Period 1- Week 99999999999": 2**31 - 1,
        "Period 9 – Week 37": None,
        "Week 7": None,
        None: None,
    }
    assert_cases(spark, L.week_from_label, cases)


def test_snapshot_timestamp(spark):
    invalid_timestamps = [
        "20250231_000000",
        "20251301_000000",
        "20250825_240000",
        "20250825_000060",
    ]
    name = "AP_Analysis_Report_20181104_003001.csv"
    invalid_names = [
        f"old_{name}",
        f"{name}.bak",
        f"{name}\n",
        name.upper(),
        f"sub/{name}",
    ]
    cases = dict.fromkeys(
        [f"AP_Analysis_Report_{timestamp}.csv" for timestamp in invalid_timestamps]
        + invalid_names
    )
    assert_cases(
        spark, L.snapshot_timestamp, cases | {name: datetime(2018, 11, 4, 0, 30, 1)}
    )
