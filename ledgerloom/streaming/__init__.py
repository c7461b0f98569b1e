"""Structured Streaming jobs. Each takes a stream and an output folder, and starts its queries.

Ledger lines can arrive months late, duplicates can arrive at any time, and no data may be lost. The
jobs therefore use no watermarks, and results are independent of batch order and size. Spark's state
store holds only aggregates, bounded by the number of vendors and days. Line-level state is kept in
the output tables.
"""
