"""A Bloom filter stored as a small table, used to drop non-matching rows before a shuffle.

Each hash selects one 64-bit word of the bitmap and three bits within it. Only nonzero words are
stored as rows, so the table is sparse for small sets and never exceeds a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate

# Gives a false positive rate of about 1% at ten million hashes. More hashes raise that rate but
# never cause false negatives.
BITMAP_WORDS = 2**21


def screened(
    rows: DataFrame, known: DataFrame, hashed: str, how: str = "left_semi"
) -> DataFrame:
    """Return the `rows` whose hash may occur in `known`, or all other rows with `left_anti`.

    `hashed` is a SQL expression for a 64-bit hash, evaluated against both DataFrames.
    """
    word_index = f"({hashed} & {BITMAP_WORDS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({hashed} >>> {shift}) & 63))" for shift in (46, 52, 58)
    )
    bitmap = aggregate(known, [f"{word_index} AS word"], f"bit_or({bitmask}) AS bits")
    return rows.join(
        F.broadcast(bitmap),
        F.expr(f"word = {word_index} AND (({bitmask}) & ~bits) = 0"),
        how,
    )
