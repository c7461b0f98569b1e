"""Evaluate PII detection against labelled texts before redacting a corpus."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.columns import aggregate, column
from ledgerloom.llm.pii import find_personal_data
from ledgerloom.llm.tagger import Span, Tagger
from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)

_COUNT_COLUMNS = ("labelled", "found", "exact", "exposed")
_COUNTS_SCHEMA = pa.schema(
    {"kind": pa.string()} | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)


def evaluate_pii_detection(
    labelled_df: DataFrame,
    tagger: Tagger,
    *,
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Compare the spans from `find_personal_data` with the labels, returning metrics per `kind`.

    Counts the spans that are `labelled`, `found`, and both (`exact`), and derives `precision` and
    `recall`, which are null when the denominator is zero. A labelled span is `exposed` if any of
    its characters is not covered by a detected span of any kind, and so would survive redaction.

    Null texts and null lists are treated as empty. Labels with a null field or out-of-bounds
    offsets are skipped, and labels are deduplicated within a row. Duplicate rows are each counted,
    texts may have any length, and other columns are ignored. The result is empty if there are no
    spans. Only counts are shuffled.
    """
    text = F.make_valid_utf8(column(text_col))
    labels = F.struct(F.length(text).alias("chars"), column(spans_col).alias("spans"))
    texts = labelled_df.select(labels.alias("labels"), text.alias("text"))
    detections = find_personal_data(texts, tagger, id_col="labels")
    batch_counts = detections.mapInArrow(
        _count_span_matches, from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = aggregate(
        batch_counts,
        ["kind"],
        *(f"zeroifnull(sum({n})) AS {n}" for n in _COUNT_COLUMNS),
    )
    return totals.selectExpr(
        "*",
        "try_divide(exact, found) AS precision",
        "try_divide(exact, labelled) AS recall",
    )


def _count_span_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = defaultdict(Counter)
        for labels, detections in zip(*batch.columns):
            text_length = labels["chars"].as_py() or 0
            expected, found = _filter_valid_spans(
                text_length, labels["spans"]
            ), _filter_valid_spans(text_length, detections)
            is_redacted = bytearray(text_length)
            for _, start, end in found:
                is_redacted[start:end] = b"\1" * (end - start)
            exposed = [
                span for span in expected if not all(is_redacted[span.start : span.end])
            ]
            for name, spans in zip(
                _COUNT_COLUMNS, (expected, found, expected & found, exposed)
            ):
                for span in spans:
                    counts[span.kind][name] += 1
        rows = [{"kind": kind, **kind_counts} for kind, kind_counts in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)


def _filter_valid_spans(text_length: int, raw_spans: pa.ListScalar) -> set[Span]:
    spans = (
        Span(*itemgetter(*Span._fields)(span))
        for span in raw_spans.as_py() or ()
        if span
    )
    return {
        span
        for span in spans
        if None not in span and 0 <= span.start < span.end <= text_length
    }
