"""Blocking keys and word-level edit distance checks for near-duplicate line detection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from ledgerloom.scaling.staging import register_module_by_value

# Arbitrary odd constants: the polynomial hash base, and the placeholder hash for a masked word.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_GAP = np.uint64(0x2545F4914F6CDD1D)

Variants = Iterator[tuple[np.ndarray, int, int]]

register_module_by_value(__name__)


def compute_segment_keys(words: Sequence[bytes], max_edits: int) -> list[int]:
    """Return distinct segment hashes such that lines within `max_edits` share at least one.

    The shorter line of a pair determines the segment width. The first and last segments are
    anchored to the ends of both lines, while interior ones may shift by up to `max_edits` words.
    """
    keys = set()
    for width in {
        (len(words) - max_edits) // (max_edits + 1),
        len(words) // (max_edits + 1),
    } - {0}:
        starts = [(0, 0), (max_edits, len(words) - width)]
        for segment in range(1, max_edits):
            offsets = range(
                max(segment * width - max_edits, 0), segment * width + max_edits + 1
            )
            starts += [(segment, start) for start in offsets]
        for segment, start in starts:
            keys.add(
                xxh3_64_intdigest(b" ".join(words[start : start + width]), segment) >> 1
            )
    return list(keys)


def generate_variant_keys(words: Sequence[bytes], max_edits: int) -> Variants:
    """Yield hashes of the line and of every variant with up to `max_edits` words deleted or masked.

    Each batch is a tuple of the hashes, the number of words deleted (rather than masked), and the
    number of edits remaining.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    powers = np.cumprod(np.full(len(word_hashes), _BASE))
    yield (word_hashes * powers).sum(keepdims=True), 0, max_edits
    yield from _expand_deletions(word_hashes, powers, 0, 0, max_edits)


def _expand_deletions(
    word_hashes: np.ndarray,
    powers: np.ndarray,
    start: int,
    deletions: int,
    edits_left: int,
) -> Variants:
    """Delete or mask each word from `start` on, using prefix sums to hash all in one pass."""
    if not edits_left or start == len(word_hashes):
        return
    terms = word_hashes * powers
    deletion_hashes = np.cumsum(terms) - terms
    deletion_hashes[:-1] += np.cumsum((word_hashes[1:] * powers[:-1])[::-1])[::-1]
    yield deletion_hashes[start:], deletions + 1, edits_left - 1
    yield (terms.sum() - terms + _GAP * powers)[start:], deletions, edits_left - 1
    if edits_left > 1:
        for i in range(start, len(word_hashes)):
            masked = np.where(np.arange(len(word_hashes)) == i, _GAP, word_hashes)
            yield from _expand_deletions(
                np.delete(word_hashes, i), powers[:-1], i, deletions + 1, edits_left - 1
            )
            yield from _expand_deletions(
                masked, powers, i + 1, deletions, edits_left - 1
            )


def is_within_edit_distance(
    left: Sequence[bytes], right: Sequence[bytes], max_edits: int
) -> bool:
    """Return whether the word-level Levenshtein distance is at most `max_edits`."""
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + skip_left :], right[mismatch + skip_right :], max_edits - 1
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )
