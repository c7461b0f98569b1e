"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact copies costs the same as one document. `hamming` finds the edges with no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.functions.columns import aggregate, column
from ledgerloom.llm.batches import slice_text_batches
from ledgerloom.llm.hamming import FINGERPRINTS_PER_TASK, find_spanning_edges
from ledgerloom.llm.records import find_component_minimums, join_rows_by_key, text_key
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.staging import materialize, register_module_by_value

SEED = 42

# Matches up to 64 KiB of text, extended to the next whitespace so that no word is split.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")

register_module_by_value(__name__)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_bits: int = 2,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (a signed long) and `component_id`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if
    it is set in more than half of the XXH64 hashes of the text's shingles. Rows are connected if
    their fingerprints differ in at most `max_bits` bits, and `component_id` is the minimum id in
    the connected component.

    A text with fewer than `shingle_words` words forms a single shingle. A null or blank text has
    fingerprint 0 and is matched like any other. Duplicate rows are preserved. A row with a null id
    can connect other rows but never supplies the component id. Other columns are ignored, and empty
    input gives empty output.
    """
    groups = _groups(docs, shingle_words, max_bits, task_fingerprints, id_col, text_col)
    return groups.select(
        F.col("key.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("least.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_bits: int = 2,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the minimum id is kept, with nulls last. If it has duplicates, one copy is kept.
    """
    groups = _groups(docs, shingle_words, max_bits, task_fingerprints, id_col, text_col)
    canonical_keys = groups.where("key = least").select("key").distinct()
    return join_rows_by_key(docs, text_key(id_col, text_col), canonical_keys).select(
        "row.*"
    )


def _groups(
    docs: DataFrame,
    shingle_words: int,
    max_bits: int,
    task_fingerprints: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's `key`, its fingerprint as `node`, and its group's minimum key as `least`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        text_key(id_col, text_col), column(text_col).cast("binary").alias("text")
    )
    schema = texts.selectExpr("key", "0L AS node").schema
    fingerprints = materialize(
        texts.mapInArrow(partial(_fingerprint_rows, shingle_words), schema)
    )
    nodes = materialize(
        aggregate(fingerprints, ["node"], "min(key) AS first", "count(*) AS copies")
    )
    edges = find_spanning_edges(
        nodes.selectExpr("node AS bits"), max_bits, task_fingerprints
    )
    duplicate_nodes = (
        nodes.join(find_component_minimums(nodes, edges), "node", "left")
        .where("copies > 1 OR least IS NOT NULL")
        .selectExpr("node", "coalesce(least, first) AS least")
    )
    return lookup_join(
        fingerprints, materialize(duplicate_nodes), ["node"], "left"
    ).selectExpr("key", "node", "coalesce(least, key) AS least")


def _fingerprint_rows(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        fingerprints = [
            _compute_fingerprint(text or b"", shingle_words)
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"key": batch["key"], "node": np.array(fingerprints, np.int64)}
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        shingle_bytes = map(b" ".join, shingles)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingle_bytes, repeat(SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0]


def _iter_shingles(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles chunk by chunk, to avoid holding all of its words in memory."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        # On bytes, `lower` and `split` are ASCII-only.
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield zip(*(words[start:] for start in range(shingle_words)))
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if words and is_short:
        yield [words]
