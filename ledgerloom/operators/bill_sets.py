"""Subset-sum matching of one vendor's payments to its bills, run within a single task.

Given enough combinations, some will sum to any amount by chance. Each match therefore gets an
*ambiguity score* (`rivals`): the number of bill sets that are as simple and as close in date to the
payment. Lower is better. A set of s bills among the r nearest scores C(r, s), and a contiguous run
of bills scores about r.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import comb
from typing import NamedTuple

import numpy as np

from ledgerloom.scaling.staging import register_module_by_value

# Two matches are tied unless one's ambiguity score exceeds the other's by more than this factor.
_RIVAL_DOMINANCE_FACTOR = 3

register_module_by_value(__name__)


class Bill(NamedTuple):
    """A bill with integer dates and amount. `expected` is its expected payment date."""

    expected: int
    doc_number: str
    booked: int
    amount: int


class Payment(NamedTuple):
    """A payment to match. `max_rivals` is the highest ambiguity score accepted for a match."""

    day: int
    line_id: int
    amount: int
    max_rivals: float


class MatchResult(NamedTuple):
    kind: str
    rivals: int = 0
    bills: Sequence[Bill] = ()


def allocate(
    payments: Sequence[Payment], bills: Sequence[Bill]
) -> dict[Payment, MatchResult]:
    """Allocate bills to payments, retrying any payment that lost a candidate bill to another."""
    results = {}
    to_search = payments
    pending = set(payments)
    while to_search:
        claims = best_fits(to_search, bills)
        allocations = resolve_claims(claims, bills)
        results |= claims | allocations
        pending -= {
            *allocations,
            *(p for p, claim in claims.items() if claim.kind == "unmatched"),
        }
        allocated_bills = {
            bill for result in allocations.values() for bill in result.bills
        }
        bills = [bill for bill in bills if bill not in allocated_bills]
        to_search = _filter_matchable_payments(pending, allocated_bills)
    return results


def _filter_matchable_payments(
    payments: Iterable[Payment], bills: Iterable[Bill]
) -> list[Payment]:
    by_day = sorted((bill.booked, bill.amount) for bill in bills)
    days = [day for day, _ in by_day]
    prefix_min = list(
        accumulate((amount for _, amount in by_day), min, initial=float("inf"))
    )
    return [p for p in payments if prefix_min[bisect_right(days, p.day)] <= p.amount]


def best_fits(
    payments: Sequence[Payment], bills: Sequence[Bill]
) -> dict[Payment, MatchResult]:
    """Find each payment's best match independently. Identical payments share one search."""
    bills, results = sorted(bills), {}
    max_total = sum(bill.amount for bill in bills) + max(
        (p.amount for p in payments), default=0
    )
    amounts = np.array(
        [bill.amount for bill in bills], np.int64 if max_total < 2**63 else object
    )
    expected = np.array([bill.expected for bill in bills], np.int64)
    booked = np.array([bill.booked for bill in bills], np.int64)
    bill_array = np.fromiter(bills, object, len(bills))
    for payment in {payment._replace(line_id=0) for payment in payments}:
        eligible = (booked <= payment.day) & (amounts <= payment.amount)
        results[payment] = _match_payment(
            payment, bill_array[eligible], expected[eligible], amounts[eligible]
        )
    return {payment: results[payment._replace(line_id=0)] for payment in payments}


def resolve_claims(
    claims: Mapping[Payment, MatchResult], bills: Iterable[Bill]
) -> dict[Payment, MatchResult]:
    """Allocate bills to claims, lowest ambiguity score first, and return the satisfied claims.

    Bills of equal amount are interchangeable. Claims whose bills are all available get them first.
    Conflicting claims then get the nearest available bills of the same amounts, so any number of
    identical payments is resolved in one pass.
    """
    allocations = {}
    allocated_bills = set()
    conflicting = []
    for payment in sorted(
        claims, key=lambda payment: (claims[payment].rivals, payment)
    ):
        if not allocated_bills.isdisjoint(claims[payment].bills):
            conflicting.append(payment)
        elif claims[payment].bills:
            allocations[payment] = claims[payment]
            allocated_bills.update(claims[payment].bills)

    available = {
        bill.amount: [] for payment in conflicting for bill in claims[payment].bills
    }
    for bill in sorted(
        bill
        for bill in bills
        if bill.amount in available and bill not in allocated_bills
    ):
        available[bill.amount].append(bill)
    pools = {amount: _BillPool(pool_bills) for amount, pool_bills in available.items()}
    for payment in conflicting:
        required = Counter(pools[bill.amount] for bill in claims[payment].bills)
        candidates = {
            pool: pool.nearest(payment.day, count) for pool, count in required.items()
        }
        if all(len(candidates[pool]) == count for pool, count in required.items()):
            assigned = [
                bill
                for pool, indices in candidates.items()
                for bill in pool.take(indices)
            ]
            allocations[payment] = claims[payment]._replace(bills=assigned)
    return allocations


class _BillPool:
    """A pool of unallocated bills with the same amount."""

    def __init__(self, bills: list[Bill]) -> None:
        self._bills = bills
        self._is_free = np.ones(len(bills), bool)
        self._expected = np.array([bill.expected for bill in bills], np.int64)
        self._booked = np.array([bill.booked for bill in bills], np.int64)

    def nearest(self, day: int, count: int) -> np.ndarray:
        """Return indices of up to `count` available bills booked by `day` and expected nearest it."""
        eligible = np.flatnonzero(self._is_free & (self._booked <= day))
        return eligible[
            np.argsort(np.abs(self._expected[eligible] - day), kind="stable")[:count]
        ]

    def take(self, indices: np.ndarray) -> list[Bill]:
        self._is_free[indices] = False
        return [self._bills[index] for index in indices]


def _match_payment(
    payment: Payment, candidates: np.ndarray, expected: np.ndarray, amounts: np.ndarray
) -> MatchResult:
    """Match one payment to sorted `candidates`. `expected` and `amounts` are parallel arrays."""
    distances = np.abs(payment.day - expected)
    by_distance = np.argsort(distances, kind="stable")
    ranks = np.searchsorted(distances[by_distance], distances, side="right")
    matches = _find_contiguous_matches(candidates, ranks, amounts, payment.amount)
    max_score = min(
        [payment.max_rivals, *(score * _RIVAL_DOMINANCE_FACTOR for score, _ in matches)]
    )
    ranked_bills = ((candidates[i], int(ranks[i])) for i in by_distance)
    subset_matches, is_exhaustive = _find_subset_matches(
        ranked_bills, int(amounts.sum()), payment.amount, max_score
    )
    if not (matches := matches + subset_matches):
        return MatchResult("unmatched" if is_exhaustive else "undecided")
    best_score, best_bills = min(matches, key=lambda match: match[0])
    # Bills of equal amount are interchangeable, so only different amounts make a tie ambiguous.
    tied_matches = {
        tuple(sorted(bill.amount for bill in subset))
        for score, subset in matches
        if score <= best_score * _RIVAL_DOMINANCE_FACTOR
    }
    if len(tied_matches) > 1 or best_score > payment.max_rivals:
        return MatchResult("ambiguous")
    return MatchResult("combination", best_score, list(best_bills))


def _find_contiguous_matches(
    bills: np.ndarray, ranks: np.ndarray, amounts: np.ndarray, target: int
) -> list[tuple[int, np.ndarray]]:
    """Return (score, bills) for contiguous runs that sum to `target`, excluding dominated runs."""
    prefix_sums = np.concatenate([[0], np.cumsum(amounts)])
    candidate_ends = (
        np.searchsorted(prefix_sums, prefix_sums + target, side="right") - 1
    )
    starts = np.flatnonzero(prefix_sums[candidate_ends] == prefix_sums + target)
    if not starts.size:
        return []
    ends = candidate_ends[starts]
    scores = np.maximum(ranks[starts], ranks[ends - 1])
    best_indices = np.flatnonzero(scores <= scores.min() * _RIVAL_DOMINANCE_FACTOR)
    return [(int(scores[i]), bills[starts[i] : ends[i]]) for i in best_indices]


def _find_subset_matches(
    ranked_bills: Iterable[tuple[Bill, int]],
    remaining: int,
    target: int,
    max_score: float,
) -> tuple[list[tuple[int, list[Bill]]], bool]:
    """Return multi-bill matches scoring up to `max_score`, and whether the search was exhaustive.

    `ranked_bills` yields (bill, rank) pairs, nearest first, whose amounts sum to `remaining`.
    Partial subsets are stored as bitmasks keyed by size and sum, and extended in that order. Among
    bills of equal amount, a subset takes the nearer ones first.
    """
    partial: dict[int, dict[int, list[int]]] = {0: {0: [0]}}
    matches = []
    is_exhaustive = True
    last_index_by_amount = {}
    visited = []
    for i, (bill, rank) in enumerate(ranked_bills):
        required_bit = (
            1 << last_index_by_amount[bill.amount]
            if bill.amount in last_index_by_amount
            else 0
        )
        last_index_by_amount[bill.amount] = i
        remaining -= bill.amount
        for size in sorted(partial, reverse=True):
            if comb(rank, min(size + 1, i - size)) > max_score:
                is_exhaustive &= not partial.pop(size)
                continue
            for mask in partial[size].get(target - bill.amount, ()):
                if mask & required_bit == required_bit:
                    subset = [other for j, other in enumerate(visited) if mask >> j & 1]
                    matches.append((comb(rank, size + 1), [*subset, bill]))
                    max_score = min(max_score, matches[-1][0] * _RIVAL_DOMINANCE_FACTOR)
            if comb(rank, min(size + 2, i - size)) > max_score:
                is_exhaustive &= not (remaining and partial[size])
                continue
            larger_subsets = partial.setdefault(size + 1, defaultdict(list))
            for total, masks in partial[size].items():
                if target - remaining <= total + bill.amount < target:
                    if extended := [
                        mask | 1 << i
                        for mask in masks
                        if mask & required_bit == required_bit
                    ]:
                        larger_subsets[total + bill.amount] += extended
        # Once no subset can be started or extended, any further match is a single bill, which the
        # contiguous search already covers.
        if 1 not in partial and not any(
            subsets for size, subsets in partial.items() if size
        ):
            break
        visited.append(bill)
    return matches, is_exhaustive
