"""Detect and redact personal data (PII) using pattern matching and a trained tagger.

The patterns match email addresses, IP addresses, card numbers and phone numbers in standard
formats. The tagger also scans the full text and adds what the patterns miss, such as
`ann [at] example [dot] org`, a phone number without a country code, or any other entity type it
was trained on.

    tagger = train_tagger(generate_weak_labels(docs))  # or from manually labelled spans
    clean = redact_personal_data(docs, tagger)

Detection and redaction each take a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.functions.columns import column
from ledgerloom.llm.batches import slice_text_batches
from ledgerloom.llm.pii_patterns import is_plausible, find_pattern_spans
from ledgerloom.llm.tagger import Span, Tagger
from ledgerloom.llm.tagger_training import SPAN_TYPE
from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)

_FINDINGS_TYPE = pa.list_(
    pa.struct([*SPAN_TYPE, ("by_pattern", pa.bool_()), ("by_tagger", pa.bool_())])
)


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool
    by_tagger: bool


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and its detected PII `spans`, sorted by start offset.

    Each span has `kind`, `start`, `end`, `by_pattern` and `by_tagger`. Offsets are 0-based code
    point positions, and `end` is exclusive. Every valid pattern match is included, even if it
    overlaps a match of another kind; ties on `start` follow the order of `pii_patterns.KINDS`. A
    tagger span is added if it overlaps no pattern match and passes validation for its kind, such as
    a card's check digit.

    Null and empty texts have no spans. Texts are never truncated, and a task needs about 20 bytes
    of memory per character. Null ids and duplicate rows are preserved. Other columns are ignored,
    and empty input gives empty output.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [findings for _, findings in _scan_texts(tagger, texts)], _FINDINGS_TYPE
        )

    return docs.select(
        column(id_col), detect_spans(F.make_valid_utf8(column(text_col))).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, *, text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and labelled with the kind of the first. All rows and columns are
    preserved, and null text stays null.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [
            text and _redact(text, findings)
            for text, findings in _scan_texts(tagger, texts)
        ]
        return pa.array(redacted, pa.string())

    redacted_text = redact_texts(F.make_valid_utf8(column(text_col))).alias(text_col)
    return docs.select(
        *(redacted_text if name == text_col else column(name) for name in docs.columns)
    )


def _scan_texts(
    tagger: Tagger, texts: pa.Array
) -> Iterator[tuple[str | None, list[_Finding]]]:
    for batch in slice_text_batches([pa.record_batch({"text": texts})]):
        batch_texts = batch["text"].to_pylist()
        for text, tagger_spans in zip(
            batch_texts, tagger.spans([text or "" for text in batch_texts])
        ):
            yield text, _merge_findings(text or "", tagger_spans)


def _merge_findings(text: str, tagger_spans: list[Span]) -> list[_Finding]:
    matches = find_pattern_spans(text)
    tagger_span_set = set(tagger_spans)
    findings = [_Finding(*span, True, span in tagger_span_set) for span in matches]
    prefix_max_end = list(accumulate((span.end for span in matches), max, initial=0))
    for span in tagger_spans:
        num_preceding = bisect_left(matches, span.end, key=lambda match: match.start)
        is_disjoint = prefix_max_end[num_preceding] <= span.start
        if is_disjoint and is_plausible(span.kind, text[span.start : span.end]):
            findings.append(_Finding(*span, False, True))
    return sorted(findings, key=lambda finding: finding.start)


def _redact(text: str, findings: list[_Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
