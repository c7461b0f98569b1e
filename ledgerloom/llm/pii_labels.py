"""Weakly supervised PII labels for an unannotated corpus.

A sample of the corpus is labelled with regex patterns. A tagger trained on that alone would only
learn what the patterns already match, so the sample is augmented: synthetic values in many common
formats are inserted between words, along with unlabelled hard negatives such as dates and prices.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.columns import column
from ledgerloom.llm.batches import slice_text_batches
from ledgerloom.llm.pii_patterns import luhn_remainder, find_pattern_spans
from ledgerloom.llm.tagger import Span
from ledgerloom.llm.tagger_training import LABELLED_SCHEMA, Example, to_record_batch
from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)

# Formats per PII kind, with hard negatives under None. Placeholders: # is a digit, N a number up to
# 255, H a group of hex digits, W a word, M a mailbox and T a top-level domain.
VALUE_FORMATS = {
    "email": (
        "M@W.T",
        "M@W#.W.T",
        "M@W-W.T",
        "M @ W.T",
        "M [at] W [dot] T",
        "M[at]W[dot]T",
        "M[at]W.T",
        "M (at) W (dot) T",
        "M(at)W(dot)T",
        "M(at)W.T",
        "M [at] W.T",
        "M@W[.]T",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "N.N.N[.]N",
        "H:H:H:H:H:H:H:H",
        "2001:H:H::H:H",
        "fe80::H:H:H:H",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "5###/####/####/####",
        "37## ###### #####",
        "4### - #### - #### - ####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## (0)## ########",
        "(###) ###-####",
        "(###) ### ####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "20##-0#-1#",
        "1#/0#/20##",
        "2#.0#.19##",
        "1#:3#:2#",
        "20##-0#-2# 1#:4#",
        "19##-20##",
        "(19##)",
        "N",
        "####",
        "N.##",
        "$N,###.##",
        "N,###,###,###",
        "N%",
        "v#.N.#",
        "#.N.N",
        "#.##########",
        "N N N N N",
        "N, N, N",
        "[N]",
        "pp. N-N",
        "978-#-###-#####-#",
        "W-######",
        "1#########",
        "HHHHHHHHHH",
        "HH-H-H-H-HHH",
        "@W",
        "W.T",
        "www.W.T/W",
        "https://W.T/W/N",
        "at W.T",
        "W.W(W)",
        "W[W]",
        "(W)",
        "[W]",
        "W_W",
        "W::W",
        "N @ $N.##",
    ),
}
_MAILBOX_FORMATS = ("W", "W.W", "W_W", "WN", "W.##", "W+W")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "co.uk")
_CONTEXT_TEMPLATES = ("{} ",) * 6 + (
    "{}, ",
    "{}. ",
    "{}.\n",
    "{}\n",
    "\n{} ",
    "({}) ",
    "<{}> ",
    '"{}" ',
    "{}; ",
)

# Values are inserted roughly every 20 to 100 characters: after the next whitespace, or mid-word if
# there is none within 30 characters.
_TEXT_CHUNK_PATTERN = re.compile(r"\S{0,30}\s?")


def generate_weak_labels(
    docs: DataFrame,
    *,
    sample_docs: int = 1000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return augmented `text` and `spans` for a hash-based sample of about `sample_docs` documents.

    Null texts are treated as empty and duplicate rows are dropped. Empty input gives empty output.
    """
    row_hash = F.xxhash64(column(id_col), column(text_col), F.lit(seed))
    texts = docs.select(
        F.make_valid_utf8(column(text_col)).alias("text"), row_hash.alias("luck")
    )
    sampled = texts.where(
        F.pmod("luck", F.lit(max(docs.count(), 1))) < sample_docs
    ).distinct()
    return sampled.mapInArrow(_label_batches, from_arrow_schema(LABELLED_SCHEMA))


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rows = zip(*batch.to_pydict().values())
        yield to_record_batch(
            [augment_text(text or "", random.Random(seed)) for text, seed in rows]
        )


def augment_text(text: str, rng: random.Random) -> Example:
    """Insert random values into `text` and return it with the inserted and existing PII spans."""
    segments, pos = [], 0
    for span in [*find_pattern_spans(text), Span(None, len(text), len(text))]:
        if span.start < pos:
            continue
        while (
            end := _TEXT_CHUNK_PATTERN.match(text, pos + rng.randint(20, 100)).end()
        ) < span.start:
            kind = rng.choice([*VALUE_FORMATS, None, None])
            prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
            value = generate_random_value(kind, rng.choice(VALUE_FORMATS[kind]), rng)
            segments += [(None, text[pos:end] + prefix), (kind, value), (None, suffix)]
            pos = end
        segments += [
            (None, text[pos : span.start]),
            (span.kind, text[span.start : span.end]),
        ]
        pos = span.end
    spans, start = [], 0
    for kind, segment in segments:
        if kind:
            spans.append(Span(kind, start, start + len(segment)))
        start += len(segment)
    return "".join(segment for _, segment in segments), spans


def generate_random_value(
    kind: str | None, value_format: str, rng: random.Random
) -> str:
    """Generate a value in one of the `VALUE_FORMATS`. Card numbers get a valid Luhn check digit."""

    def generate_word() -> str:
        alphabet = string.ascii_lowercase + "aeinorst" * 4
        letters = "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        return letters.capitalize() if rng.random() < 0.15 else letters

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "H": lambda: f"{rng.randrange(2**16):x}",
        "W": generate_word,
        "M": lambda: generate_random_value(None, rng.choice(_MAILBOX_FORMATS), rng),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in value_format
    )
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(re.sub('[^0-9]', '', value[:-1]) + '0') % 10}"
    return value
