from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom import typed_ledger
from ledgerloom.operators import lump_payments
from ledgerloom.operators.bill_sets import Bill, Payment, allocate
from ledgerloom.operators.lump_payments import BLOCK_ITEMS, match_lump_payments
from ledgerloom.operators.settlements import IS_BILL_PAYMENT
from ledgerloom.plans import inputs
from tests.support import assert_rows, make_ledger


def bill(vendor: str, number: str, amount, day="7/1/2025", due="8/1/2025") -> dict:
    fields = {
        "doc_number": number,
        "amount": str(amount),
        "txn_date": day,
        "due_date": due,
    }
    return {"vendor_name": vendor, **fields}


def make_payment(
    vendor: str, line_id: int, amount, day="8/5/2025", **overrides
) -> dict:
    fields = {"txn_type": "Bill Payment", "amount": f"({amount})", "txn_date": day}
    return {"vendor_name": vendor, "line_id": line_id, **fields, **overrides}


def test_matches_payments_to_bills(spark):
    ledger_df = make_ledger(
        spark,
        bill("Rent", "june", 900, "6/1/2025"),
        make_payment("RENT ", 101, 900, "6/20/2025"),
        bill("Rent", "july", 900),
        make_payment("Rent", 102, 900),
        make_payment("Rent", 102, 900),
        make_payment("Rent", 103, 900),
        bill("Rent", "later", 900, "8/6/2025"),
        bill("Part", "part", 500),
        make_payment("Part", 104, 200, ref_doc="part"),
        make_payment("Part", 105, 300, ref_doc="N/A"),
        *[
            bill("Gaps", f"g{n}", amount)
            for n, amount in enumerate([101.01, 77, 202.02, 55, 404.04])
        ],
        make_payment("Gaps", 106, 707.07),
        make_payment("Gaps", 107, 707.07),
        *[bill("Bulk", f"b{n}", 10) for n in range(30)],
        make_payment("Bulk", 108, 300),
        make_payment("Nobody", 109, 77),
        *[
            bill("Nine", f"n{n}", amount)
            for n, amount in enumerate([101.01, *range(1, 8), 233.17])
        ],
        make_payment("Nine", 110, 334.18),
        *[
            bill("Twice", f"t{n}", amount)
            for n, amount in enumerate([100, 250, 100, 250])
        ],
        make_payment("Twice", 111, 350),
        make_payment("Twice", 112, 350),
        bill("Old", "old", 55.5, "1/2/2025", "2/1/2025"),
        make_payment("Old", 113, 55.5),
        *[
            bill("Either", f"e{n}", amount)
            for n, amount in enumerate([100, 250, 150, 200])
        ],
        make_payment("Either", 114, 350),
        *[bill("Many", f"m{n}", 10 + n) for n in range(30)],
        make_payment("Many", 115, 300.01),
    )
    matches_df = match_lump_payments(typed_ledger(ledger_df))
    assert_rows(
        matches_df.select("payment_line_id", "bill_doc_number", "match_kind"),
        [
            (101, "june", "single_bill"),
            (102, "july", "single_bill"),
            (105, "part", "single_bill"),
            *[(106, number, "combination") for number in ("g0", "g2", "g4")],
            *[(108, f"b{n}", "combination") for n in range(30)],
            *[(110, number, "combination") for number in ("n0", "n8")],
            *[(111 + n // 2, f"t{n}", "combination") for n in range(4)],
            (113, "old", "single_bill"),
            (114, None, "ambiguous"),
            (115, None, "undecided"),
            *[(line_id, None, "unmatched") for line_id in (103, 107, 109)],
        ],
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9),
    st.integers(1, 90),
    st.sampled_from([1, 9, 999]),
)
def test_unmatched_only_when_no_subset_sums_to_payment(amounts, target, max_candidates):
    bills = [Bill(n // 2, str(n), 0, amount) for n, amount in enumerate(amounts)]
    (outcome,) = allocate([Payment(0, 1, target, max_candidates)], bills).values()
    has_solution = any(
        sum(subset) == target for n in range(10) for subset in combinations(amounts, n)
    )
    expected = {"combination", "ambiguous"} if has_solution else {"unmatched"}
    assert (
        outcome.kind in expected or outcome.kind == "undecided" and max_candidates < 999
    )
    assert not outcome.bills or sum(bill.amount for bill in outcome.bills) == target


@pytest.mark.parametrize("block_items", [BLOCK_ITEMS, 200])
def test_precision_and_recall_for_high_volume_vendor(spark, block_items):
    rng, lines, expected = Random(3), [], set()
    for day in (f"7/{n}/2025" for n in range(1, 21)):
        cents_by_bill = {
            f"{day} {n}": rng.randrange(20_000, 400_000) for n in range(24)
        }
        lines += [
            bill("Busy", number, cents / 100, day, day)
            for number, cents in cents_by_bill.items()
        ]
        doc_numbers = rng.sample(sorted(cents_by_bill), 21)
        for start, end in pairwise([0, 2, 4, 7, 10, 13, 17, 21]):
            line_id, paid_bills = 10_000 + len(lines), doc_numbers[start:end]
            lines.append(
                make_payment(
                    "Busy", line_id, sum(map(cents_by_bill.get, paid_bills)) / 100, day
                )
            )
            expected |= {(line_id, number) for number in paid_bills}
    matches_df = match_lump_payments(
        typed_ledger(make_ledger(spark, *lines)), block_items=block_items
    )
    actual = {
        (row.payment_line_id, row.bill_doc_number)
        for row in matches_df.dropna().collect()
    }
    assert len(actual & expected) >= 0.95 * len(actual)
    assert len(actual & expected) >= 0.9 * len(expected)


def get_matches(spark, lines: list[dict], block_items: int = BLOCK_ITEMS):
    matches_df = match_lump_payments(
        typed_ledger(make_ledger(spark, *lines)), block_items=block_items
    )
    return matches_df.select("payment_line_id", "bill_doc_number", "match_kind")


def test_matches_old_bills_when_vendor_exceeds_block_size(spark):
    lines = [
        bill("Large", "first", 3000.01, "1/2/2025", "2/1/2025"),
        bill("Large", "second", 2000.02, "1/3/2025", "2/2/2025"),
        *[bill("Large", f"other {n}", 9000 + n) for n in range(BLOCK_ITEMS + 100)],
        make_payment("Large", 10_001, 5000.03),
        make_payment("Large", 10_002, 12.34),
    ]
    assert_rows(
        get_matches(spark, lines),
        [
            *[(10_001, number, "combination") for number in ("first", "second")],
            (10_002, None, "unmatched"),
        ],
    )


def test_ambiguity_is_detected_across_vendor_blocks(spark):
    lines = [
        *[
            bill("Either", f"early {amount}", amount, due="8/4/2025")
            for amount in (100, 250)
        ],
        *[
            bill("Either", f"late {amount}", amount, due="8/6/2025")
            for amount in (150, 200)
        ],
        make_payment("Either", 101, 350),
        make_payment("Either", 102, 1, "9/1/2025"),
    ]
    assert_rows(
        get_matches(spark, lines, 4),
        [(101, None, "ambiguous"), (102, None, "unmatched")],
    )


@pytest.mark.parametrize("block_items, is_hot", [(1, False), (25, False), (25, True)])
def test_results_do_not_depend_on_block_items(spark, request, block_items, is_hot):
    """Payments are sampled from overlapping bill sets, so some conflict and must be rematched."""
    rng, lines = Random(5), []
    for vendor, bill_count in (("Wide", 40), ("Narrow", 8)):
        bill_cents = [rng.randrange(20_000, 400_000) for _ in range(bill_count)]
        for n, cents in enumerate(bill_cents):
            lines.append(
                bill(vendor, f"{vendor} {n}", cents / 100, due=f"8/{1 + n // 2}/2025")
            )
        for _ in range(bill_count // 3):
            paid_cents = sum(rng.sample(bill_cents, 2))
            day = f"8/{rng.randint(1, 20)}/2025"
            lines.append(
                make_payment(vendor, 10_000 + len(lines), paid_cents / 100, day)
            )
    lines += [
        bill("Twice", f"t{n}", amount) for n, amount in enumerate([100, 250, 100, 250])
    ]
    lines += [
        make_payment("Twice", line_id, 350) for line_id in (20_001, 20_002, 20_003)
    ]
    expected = [tuple(row) for row in get_matches(spark, lines).collect()]
    if is_hot:
        request.getfixturevalue("as_if_large")
    assert_rows(get_matches(spark, lines, block_items), expected)


def test_thousands_of_equal_payments_match_within_two_passes(spark, monkeypatch):
    amounts = [1000.01, 2500.02] * 2000
    lines = [
        bill("Like", f"{n:04}", x, due=f"8/{1 + n // 200}/2025")
        for n, x in enumerate(amounts)
    ]
    lines += [
        make_payment("Like", 10_000 + n, 3500.03, f"8/{1 + n % 3}/2025")
        for n in range(2001)
    ]
    passes = []
    original_materialize = lump_payments.materialize_step
    monkeypatch.setattr(
        lump_payments,
        "materialize_step",
        lambda df, n: passes.append(n) or original_materialize(df, n),
    )
    matches = get_matches(spark, lines).collect()
    assert len(passes) <= 2
    assert Counter(row.match_kind for row in matches) == {
        "combination": 4000,
        "unmatched": 1,
    }
    assert len({row.bill_doc_number for row in matches}) == 4001
    assert_rows(get_matches(spark, lines, block_items=10_000), matches)


def test_substitute_bill_must_be_booked_by_payment_date():
    bills = [
        Bill(0, "a", 0, 1),
        Bill(0, "b", 0, 4),
        Bill(1, "c", 0, 1),
        Bill(1, "late", 9, 4),
    ]
    outcomes = allocate([Payment(0, 1, 5, 99), Payment(0, 2, 5, 99)], bills)
    assert [outcomes[payment].kind for payment in sorted(outcomes)] == [
        "combination",
        "unmatched",
    ]


def test_sums_beyond_64_bits_stay_exact():
    bills = [Bill(n, str(n), 0, 2**62 + n) for n in range(4)]
    (outcome,) = allocate([Payment(3, 1, 2**63 + 5, 999)], bills).values()
    assert sorted(outcome.bills) == bills[2:]


def test_recovers_masked_bill_references(spark, tables):
    """A sample of payments is aggregated into lump sums with their bill references removed."""
    typed_df = inputs.load_typed_ledger(spark, tables).distinct()
    is_masked = F.expr(
        f"({IS_BILL_PAYMENT} AND ref_doc > '' AND hash(doc_number) % 10 = 0) IS TRUE"
    )
    min_aggs = [
        F.min(name).alias(name) for name in typed_df.columns if name != "doc_number"
    ]
    lump_payments_df = (
        typed_df.where(is_masked)
        .groupBy("doc_number")
        .agg(
            *min_aggs,
            F.sum("amount_value").alias("total"),
            F.collect_set("ref_doc").alias("bills"),
        )
        .withColumns(
            {"amount_value": F.col("total"), "ref_doc": F.lit(None).cast("string")}
        )
        .checkpoint()
    )
    expected_bills = {
        row.line_id: set(row.bills)
        for row in lump_payments_df.select("line_id", "bills").collect()
    }
    masked_df = typed_df.where(~is_masked).unionByName(
        lump_payments_df.drop("total", "bills")
    )
    matches = match_lump_payments(masked_df).where("allocated IS NOT NULL").collect()

    assert max(Counter(row.bill_doc_number for row in matches).values()) == 1
    allocated = Counter()
    for row in matches:
        allocated[row.payment_line_id, row.payment_amount] += row.allocated
    assert all(total == amount for (_, amount), total in allocated.items())
    evaluated = [row for row in matches if row.payment_line_id in expected_bills]
    correct = [
        row
        for row in evaluated
        if row.bill_doc_number in expected_bills[row.payment_line_id]
    ]
    assert len(correct) > 0.95 * len(evaluated)
    assert len({row.payment_line_id for row in correct}) > 0.62 * len(expected_bills)
