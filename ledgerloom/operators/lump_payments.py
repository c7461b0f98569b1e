"""Match payments that have no bill reference to the open bills they settled.

A match must be exact: the same vendor, bills booked on or before the payment date, and open amounts
that sum to the payment. Each bill is used at most once. Single bills are matched first because they
are the most likely match; the remainder is then searched for combinations (see `bill_sets`). The
due date plus the vendor's median payment delay ranks candidate bills but never excludes any.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate
from ledgerloom.operators.bill_sets import (
    Bill,
    MatchResult,
    Payment,
    allocate,
    best_fits,
    resolve_claims,
)
from ledgerloom.operators.ledger import select_postings
from ledgerloom.operators.settlements import (
    IS_BILL_PAYMENT,
    IS_SETTLEMENT,
    aggregate_bills,
)
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.running import (
    KeyedWindows,
    apply_per_key,
    running_max,
    running_min,
    running_sum,
)
from ledgerloom.scaling.staging import (
    materialize,
    materialize_step,
    register_module_by_value,
    get_shuffle_partitions,
)

MAX_CHANCE = 0.05
MAX_RIVALS = 100_000
BLOCK_ITEMS = 4_000

_ROWS_PER_BATCH = 10_000

_MATCH_RESULT_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "rivals": pa.int64(),
        "day": pa.int64(),
        "line_id": pa.int64(),
        "doc_number": pa.string(),
        "allocated": pa.decimal128(38, 6),
        "kind": pa.string(),
        "is_final": pa.bool_(),
    }
)

register_module_by_value(__name__)


def match_lump_payments(
    typed_df: DataFrame,
    max_false_match_prob: float = MAX_CHANCE,
    max_candidates: int = MAX_RIVALS,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per lump payment and matched bill, or one row with a null bill if none match.

    `match_kind` is one of:

    - `single_bill` or `combination`;
    - `ambiguous`: several bill sets match equally well, or no match is better than chance;
    - `unmatched`: no subset of the vendor's remaining bills matches;
    - `undecided`: no match was found, but the search was not exhaustive.

    The number of subsets doubles with every bill. The search stops once the probability of a
    candidate matching to the cent by coincidence reaches `max_false_match_prob`, or there are
    `max_candidates` subsets of one size. If a vendor has more than `block_items` open bills and
    payments, its payments are sharded across tasks. Every shard receives all of the vendor's open
    bills, so sharding does not affect the result.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_payment_shard(shard, max_false_match_prob, max_candidates)

    lumps_df = typed_df.where(
        f"{IS_BILL_PAYMENT} AND ref_doc IS NULL AND amount_value < 0"
    )
    postings_df = select_postings(
        lumps_df, "vendor", "txn_day AS day", "-amount_value AS amount"
    ).withColumns({"name": L.normalize_text("vendor"), "expected": F.unix_date("day")})
    events_df = _get_open_bills(typed_df).unionByName(
        postings_df, allowMissingColumns=True
    )
    events_df = events_df.withColumn("is_payment", F.isnotnull("line_id"))
    paired_df = materialize(
        apply_per_key(events_df, ["name", "amount"], _match_equal_amounts)
    )
    unpaired_df = (
        paired_df.where("NOT is_paired").select(events_df.columns).drop("vendor")
    )
    combinations_df = _match_combinations(unpaired_df, search_shard, block_items)
    payments_df = paired_df.where("is_payment").drop("doc_number")
    return payments_df.join(combinations_df, "line_id", "left").selectExpr(
        "line_id AS payment_line_id",
        "vendor",
        "day AS payment_day",
        "amount AS payment_amount",
        "if(is_paired, bill.doc_number, doc_number) AS bill_doc_number",
        "if(is_paired, amount, allocated) AS allocated",
        "if(is_paired, 'single_bill', kind) AS match_kind",
    )


def _get_open_bills(typed_df: DataFrame) -> DataFrame:
    """Return open bills with their outstanding `amount` and `expected` payment date (epoch days)."""
    bills_df = aggregate_bills(typed_df, IS_SETTLEMENT).where("amount > 0")
    bills_df = materialize(bills_df.withColumn("name", L.normalize_text("vendor")))
    median_delay_sql = "int(median(datediff(first_settled, due_day))) AS delay"
    delays_df = aggregate(bills_df, ["name"], median_delay_sql)
    return salted_join(
        bills_df.where("amount + settled > 0"), delays_df, ["name"], "left"
    ).selectExpr(
        "doc_number",
        "vendor",
        "name",
        "bill_day AS day",
        "unix_date(coalesce(due_day, bill_day)) + zeroifnull(delay) AS expected",
        "amount + settled AS amount",
    )


def _match_equal_amounts(equal_amounts: DataFrame, windows: KeyedWindows) -> DataFrame:
    """Match each payment to the latest preceding unmatched `bill` of the same amount (LIFO).

    This works like bracket matching. A running count of bills minus payments gives a nesting level.
    Bills and payments alternate within a level, so matching rows are adjacent.
    """
    sort_keys = ["day", "is_payment", "doc_number", "line_id"]
    depth_df = windows.running(
        equal_amounts, sort_keys, depth=running_sum("if(is_payment, -1, 1)")
    )
    level_df = depth_df.selectExpr("*", "depth + int(is_payment) AS level")
    last_bill = running_max("if(is_payment, NULL, struct(day, doc_number))")
    next_payment = running_min("if(is_payment, day, NULL)")
    paired_df = windows.running(level_df, sort_keys, ["level"], bill=last_bill)
    paired_df = windows.running(
        paired_df, [*map(F.desc, sort_keys)], ["level"], paid_on=next_payment
    )
    return paired_df.selectExpr(
        "*", "paid_on IS NOT NULL AND bill IS NOT NULL AS is_paired"
    )


def _match_combinations(
    items_df: DataFrame, search_shard: Callable[[pa.Table], pa.Table], block_items: int
) -> DataFrame:
    """Match payments to combinations of bills, returning each payment's match `kind` and bills.

    Single-shard vendors finish in the first pass. For the rest, each pass is one iteration of the
    loop in `allocate`: shards find their payments' best matches, which are then resolved together.
    """

    def with_counts(df: DataFrame, windows: KeyedWindows) -> DataFrame:
        item_counts_df = windows.spread(df, "items", "count(1)")
        return windows.spread(item_counts_df, "payments", "count_if(is_payment)")

    num_partitions = get_shuffle_partitions(items_df.sparkSession)
    num_shards_sql = (
        f"int(least(ceil(items / {block_items}), payments, {num_partitions}))"
    )
    shard_ids_sql = (
        "if(is_payment, array(pmod(hash(line_id), shares)), sequence(0, shares - 1))"
    )
    schema = from_arrow_schema(_MATCH_RESULT_SCHEMA)
    results = []
    for step in count():
        counted_df = apply_per_key(items_df, ["name"], with_counts).where(
            "payments > 0"
        )
        counted_df = counted_df.selectExpr("*", f"{num_shards_sql} AS shares")
        sharded_df = counted_df.selectExpr("*", f"explode({shard_ids_sql}) AS share")
        claims_df = sharded_df.groupBy("name", "share").applyInArrow(
            search_shard, schema
        )
        grouped_bills = (
            counted_df.where("shares > 1 AND NOT is_payment")
            .toDF(*counted_df.columns)
            .groupBy("name")
        )
        resolved_df = (
            claims_df.groupBy("name")
            .cogroup(grouped_bills)
            .applyInArrow(_resolve_vendor_claims, schema)
        )
        matches_df = materialize(resolved_df)
        results.append(
            matches_df.where("is_final").select(
                "line_id", "doc_number", "allocated", "kind"
            )
        )
        if matches_df.where("NOT is_final").isEmpty():
            return reduce(DataFrame.unionByName, results)
        finalized_df = results[-1].selectExpr(
            "explode(array('p' || line_id, 'b' || doc_number)) AS item"
        )
        items_df = (
            counted_df.where("shares > 1")
            .withColumn(
                "item", F.expr("if(is_payment, 'p' || line_id, 'b' || doc_number)")
            )
            .join(finalized_df, "item", "left_anti")
            .select(items_df.columns)
            .transform(materialize_step, step)
        )


def _search_payment_shard(
    shard: pa.Table, max_false_match_prob: float, max_candidates: int
) -> pa.Table:
    """Match one shard of a vendor's payments. Results are final if it is the only shard."""
    payments, bills = [], []
    for row in _rows(shard):
        if row["is_payment"]:
            candidate_limit = min(
                max(max_false_match_prob * _amount_in_micros(row) / 10**4, 1),
                max_candidates,
            )
            payments.append(
                Payment(
                    row["expected"],
                    row["line_id"],
                    _amount_in_micros(row),
                    candidate_limit,
                )
            )
        else:
            bills.append(_row_to_bill(row))
    is_single_shard = shard["shares"][0].as_py() == 1
    results = (allocate if is_single_shard else best_fits)(payments, bills)
    return _found(shard["name"][0].as_py(), results, results if is_single_shard else ())


def _resolve_vendor_claims(found: pa.Table, open_bills: pa.Table) -> pa.Table:
    """Resolve a vendor's claims. Ungranted ones are final only if no later pass can change them."""
    if found["is_final"][0].as_py():
        return found
    bills = {row["doc_number"]: _row_to_bill(row) for row in _rows(open_bills)}
    claims = {}
    for row in _rows(found):
        # Resolving claims only needs a payment's day and sort order, so the other fields are zero.
        payment = Payment(row["day"], row["line_id"], 0, 0)
        claim = claims.setdefault(payment, MatchResult(row["kind"], row["rivals"], []))
        if row["doc_number"] is not None:
            claim.bills.append(bills[row["doc_number"]])
    granted = resolve_claims(claims, bills.values())
    unresolvable = (
        p for p, claim in claims.items() if not granted or claim.kind == "unmatched"
    )
    final_payments = {*granted, *unresolvable}
    return _found(found["name"][0].as_py(), claims | granted, final_payments)


def _rows(table: pa.Table) -> Iterator[dict]:
    return (
        row for batch in table.to_batches(_ROWS_PER_BATCH) for row in batch.to_pylist()
    )


def _amount_in_micros(row: dict) -> int:
    return int(Fraction(row["amount"]) * 10**6)


def _row_to_bill(row: dict) -> Bill:
    booked_day = (row["day"] - date(1970, 1, 1)).days
    return Bill(row["expected"], row["doc_number"], booked_day, _amount_in_micros(row))


def _found(
    name: str, results: dict[Payment, MatchResult], final_payments: Collection[Payment]
) -> pa.Table:
    rows = []
    for payment, result in results.items():
        claim_fields = name, result.rivals, payment.day, payment.line_id
        allocations = [
            (bill.doc_number, Decimal(f"{bill.amount}e-6")) for bill in result.bills
        ]
        for allocation in allocations or [(None, None)]:
            rows.append(
                (*claim_fields, *allocation, result.kind, payment in final_payments)
            )
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_MATCH_RESULT_SCHEMA)))
