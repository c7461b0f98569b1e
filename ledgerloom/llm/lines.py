"""Corpus-wide fuzzy line deduplication using a deletion-neighbourhood similarity join.

Two lines are within k edits only if deleting at most k words from each makes them equal, so each
line emits all such deletion variants as hashed join keys (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007). A word is either deleted outright, which models an
insertion in the other line, or replaced with a placeholder, which models a substitution. Lines that
share a key and whose combined deletions fit the edit budget are all near-duplicates of each other,
so each is paired only with the earliest one rather than with the whole group.

Three optimizations reduce the work without losing recall. Exact duplicates are collapsed first.
Next, a pigeonhole filter prunes lines: k edits leave at least one of k + 1 disjoint segments
intact, so a line that shares no segment with another has no near-duplicate and needs no variants.
Finally, text is fetched only for the remaining candidates; other lines are shuffled as hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerloom.functions.columns import aggregate, column
from ledgerloom.llm.batches import slice_text_batches
from ledgerloom.llm.bitmaps import screened
from ledgerloom.llm.records import pack_columns, text_key
from ledgerloom.llm.word_edits import (
    compute_segment_keys,
    generate_variant_keys,
    is_within_edit_distance,
)
from ledgerloom.scaling.joins import lookup_join, salted_join
from ledgerloom.scaling.running import row_number, with_running_aggregates
from ledgerloom.scaling.staging import (
    materialize,
    scratch_tables,
    register_module_by_value,
)

# Broadcast threshold for the per-document line number lists. Larger tables use a shuffle join.
BROADCAST_LINE_BYTES = 32 * 2**20

_VARIANTS_PER_BATCH = 2**17

Store = Callable[[DataFrame], DataFrame]

register_module_by_value(__name__)


def drop_repeated_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each document and list their 0-based numbers in `removed_lines`.

    Texts are split on line feeds, and lines are compared as sequences of words delimited by ASCII
    whitespace. A line is removed if it equals an earlier line in the corpus, ordered by id and then
    line number. It is also removed if an earlier line is within `max_edits` word insertions,
    deletions or substitutions and both have at least `min_words` words; in shorter lines a single
    word carries too much of the meaning. The earlier line may itself be removed. A line of n words
    generates about (2 n) ** max_edits variants, so keep `max_edits` small.

    Blank lines are always kept. Null text stays null, and a document whose lines are all removed is
    kept with empty text. Null ids sort last, and ties on id are broken by a hash of the text. Rows
    with the same id and text count as one document and get the same result. Other columns pass
    through, except an existing `removed_lines`, and empty input gives empty output. Texts are never
    truncated, and a task holds all lines of a document in memory at once.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0, and less than min_words")
    key = text_key(id_col, text_col)
    texts = docs.select(key, column(text_col).alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        removed, is_broadcast = _collect_per_document(
            _find_duplicate_lines(texts, max_edits, min_words, store)
        )

    retained_lines = F.filter(
        F.split(F.col("row")[text_col], "\n"),
        lambda _, i: ~F.array_contains("numbers", i),
    )
    cleaned_text = F.when(F.isnull("numbers"), F.col("row")[text_col]).otherwise(
        F.array_join(retained_lines, "\n")
    )
    rows = pack_columns(docs, key)
    if is_broadcast:
        joined = rows.join(removed, "key", "left")
    else:
        joined = salted_join(rows, removed, ["key"], "left")
    return joined.select(
        *(
            (cleaned_text if name == text_col else F.col("row")[name]).alias(name)
            for name in docs.columns
            if name.lower() != "removed_lines"
        ),
        F.expr("coalesce(numbers, array()) AS removed_lines"),
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_words: int, store: Store
) -> DataFrame:
    """Return the document `key` and `line` number of every line to remove."""
    lines = texts.selectExpr("key", "binary(text) AS text").mapInArrow(
        partial(_compute_line_signatures, max_edits, min_words),
        texts.selectExpr(
            "key", "0 AS line", "X'' AS digest", "array(0L) AS stretches"
        ).schema,
    )
    lines = store(lines)
    distinct_lines = aggregate(
        lines,
        ["digest"],
        "min(struct(key, line)) AS earliest",
        "first(stretches) AS stretches",
        "count(*) AS copies",
    ).transform(store)
    duplicate_digests = distinct_lines.where("copies > 1").select("digest", "earliest")
    exact_duplicates = (
        lookup_join(lines.drop("stretches"), duplicate_digests, ["digest"])
        .where("struct(key, line) != earliest")
        .select("key", "line")
    )
    if not max_edits:
        return exact_duplicates
    return exact_duplicates.unionByName(
        _near_repeats(
            _find_candidate_lines(texts, distinct_lines, store), max_edits, store
        )
    )


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, store: Store
) -> DataFrame:
    """Return the distinct lines that share a segment, with their `text` and corpus-order `rank`.

    Each line appears once; otherwise every copy of one document would be paired with every copy of
    another.
    """
    segments = distinct_lines.selectExpr("earliest.*", "explode(stretches) AS stretch")
    shared_segments = store(
        segments.groupBy("stretch").count().where("count > 1").select("stretch")
    )
    candidates = store(
        lookup_join(segments, shared_segments, ["stretch"])
        .select("key", "line")
        .distinct()
    )
    ranked = with_running_aggregates(candidates, [], ["key", "line"], rank=row_number())
    lines_by_doc, is_broadcast = _collect_per_document(ranked, "struct(line, rank)")
    if not is_broadcast:
        texts = screened(texts, candidates, "xxhash64(key)").dropDuplicates(["key"])
    return (
        texts.join(lines_by_doc, "key")
        .selectExpr("key", "numbers", r"explode(array(split(text, '\n'))) AS lines")
        .selectExpr("key", "lines", "inline(numbers)")
        .selectExpr("key", "line", "rank", "binary(get(lines, line)) AS text")
        .dropDuplicates(["rank"])
        .transform(store)
    )


def _near_repeats(suspects: DataFrame, max_edits: int, store: Store) -> DataFrame:
    variants = suspects.select("rank", "text").mapInArrow(
        partial(_generate_variants, max_edits),
        "variant long, rank long, deleted long, spare long",
    )
    min_rank_exprs = ", ".join(
        f"min(if(deleted <= {n}, rank, NULL))" for n in range(max_edits + 1)
    )
    variant_groups = aggregate(
        variants,
        ["variant"],
        f"array({min_rank_exprs}) AS earliest",
        "max(rank) AS latest",
    )
    # If two lines' combined deletions fit the edit budget, one of them uses at most half of it.
    shared_variants = variant_groups.where(
        f"earliest[{max_edits}] < latest AND earliest[{max_edits // 2}] IS NOT NULL"
    )
    candidate_pairs = (
        lookup_join(variants, store(shared_variants.drop("latest")), ["variant"])
        .selectExpr("rank", "get(earliest, int(spare)) AS earlier")
        .where("earlier < rank")
        .distinct()
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((a.as_py().split(), b.as_py().split()) for a, b in zip(left, right))
        return pa.array(
            [is_within_edit_distance(a, b, max_edits) for a, b in pairs], pa.bool_()
        )

    earlier_lines = suspects.selectExpr("rank AS earlier", "text AS earlier_text").hint(
        "merge"
    )
    return (
        salted_join(store(candidate_pairs), earlier_lines, ["earlier"])
        .join(suspects.hint("merge"), "rank")
        .select(
            "key",
            "line",
            F.explode(F.array(is_near_duplicate("text", "earlier_text"))).alias(
                "is_near"
            ),
        )
        .where("is_near")
        .select("key", "line")
    )


def _collect_per_document(
    lines: DataFrame, entry_expr: str = "line"
) -> tuple[DataFrame, bool]:
    """Return each document's sorted entries as `numbers`, and whether the result is broadcast."""
    lines_by_doc = materialize(
        aggregate(lines, ["key"], f"sort_array(collect_set({entry_expr})) AS numbers")
    )
    estimated_bytes = (
        lines_by_doc.selectExpr("sum(96L + 32L * size(numbers))").first()[0] or 0
    )
    is_broadcast = estimated_bytes <= BROADCAST_LINE_BYTES
    return lines_by_doc.hint("broadcast" if is_broadcast else "merge"), is_broadcast


def _compute_line_signatures(
    max_edits: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        row_indices = []
        line_numbers = []
        digests = []
        segment_keys = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for line_number, line in enumerate((text or b"").split(b"\n")):
                if words := line.split():
                    use_fuzzy_match = max_edits and len(words) >= min_words
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    digests.append(xxh3_128_digest(b" ".join(words)))
                    segment_keys.append(
                        compute_segment_keys(words, max_edits)
                        if use_fuzzy_match
                        else []
                    )
        yield pa.record_batch(
            {
                "key": batch["key"].take(pa.array(row_indices, pa.int32())),
                "line": pa.array(line_numbers, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
                "stretches": pa.array(segment_keys, pa.list_(pa.int64())),
            }
        )


def _generate_variants(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, metadata, num_buffered = [], [], 0
    for batch in slice_text_batches(batches):
        for rank, text in zip(batch["rank"].to_pylist(), batch["text"].to_pylist()):
            for hashes, num_deleted, remaining_edits in generate_variant_keys(
                text.split(), max_edits
            ):
                keys.append(hashes)
                metadata.append((rank, num_deleted, remaining_edits))
                num_buffered += len(hashes)
                if num_buffered >= _VARIANTS_PER_BATCH:
                    yield _build_variant_batch(keys, metadata)
                    keys, metadata, num_buffered = [], [], 0
    if keys:
        yield _build_variant_batch(keys, metadata)


def _build_variant_batch(
    keys: list[np.ndarray], metadata: list[tuple[int, int, int]]
) -> pa.RecordBatch:
    columns = np.repeat(np.array(metadata).T, [len(hashes) for hashes in keys], axis=1)
    names = ["variant", "rank", "deleted", "spare"]
    return pa.record_batch([np.concatenate(keys).view(np.int64), *columns], names=names)
