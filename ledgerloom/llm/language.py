"""Language identification using rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile ranks the most frequent character n-grams of a text or a language. The out-of-place
distance from a text to a language is the sum of the rank differences of the text's n-grams, with
the maximum penalty for any that the language's profile lacks. The nearest language is predicted.

Words are lowercased runs of letters and marks, padded with a space on each side. Their n-grams
have one to three characters, excluding a lone space. Frequency ties are broken by length and then
by code point. Long texts are counted in chunks, so a task holds a text's distinct n-grams in
memory rather than every occurrence.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, aggregate, column
from ledgerloom.llm.batches import slice_text_batches
from ledgerloom.scaling.staging import materialize, register_module_by_value

UNDETERMINED = "und"

# Profiles are serialized with the tasks. More labels than this suggest it isn't a language column.
MAX_LANGUAGES = 2_000

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_PIECE_CHARS = 2**16
_OCCURRENCES_HELD = 2**19
_MAX_BUFFERED_COUNTS = 1_000_000

register_module_by_value(__name__)


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` of the most frequent n-grams per language, in descending order of frequency.

    `coverage` is the fraction of each language's n-gram occurrences that its profile accounts for.
    """

    ngrams: Mapping[str, Sequence[str]]
    coverage: Mapping[str, float]
    size: int


def train_profiles(
    labelled_docs: DataFrame,
    size: int = 400,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Train language profiles from exact n-gram counts over the full text of every document.

    Rows with a null text or language are ignored, duplicate rows are counted each time, and empty
    input gives no profiles. Counts are pre-aggregated before the shuffle, so a dominant language
    does not become a hot key.
    """
    texts = labelled_docs.select(
        column(lang_col).cast("string").alias("lang"),
        column(text_col).cast("binary").alias("text"),
    )
    partial_counts = texts.dropna().mapInArrow(
        _count_ngrams, "lang string, ngram long, n long"
    )
    ngram_counts = materialize(
        aggregate(partial_counts, ["lang", "ngram"], "sum(n) AS n")
    )
    ranked = ngram_counts.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY n DESC, ngram) AS rank"
    )
    top_ngrams = aggregate(
        ranked.where(f"rank <= {size}"),
        ["lang"],
        "sort_array(collect_list(struct(rank, ngram))).ngram AS ngrams",
        "sum(n) AS listed",
    )
    language_totals = aggregate(ngram_counts, ["lang"], "sum(n) AS counted")
    profile_rows = (
        top_ngrams.join(language_totals, "lang").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col!r} holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        {
            row.lang: [_decode_ngram(code) for code in row.ngrams]
            for row in profile_rows
        },
        {row.lang: row.listed / row.counted for row in profile_rows},
        size,
    )


def detect_language(text: ColumnOrName, profiles: LanguageProfiles) -> Column:
    """Return a struct of the nearest language, `lang`, and its `score`, based on the full text.

    The score is 1 minus the normalized distance: 1 for an identical ranking, 0 for no n-grams in
    common. Ties go to the language that sorts first by code point. A text that is null or has no
    letters gets `und` and 0, as does every text if there are no profiles.
    """

    @F.arrow_udf("lang string, score double")
    def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank_table = _RankTable(profiles)
        encoder = _NgramEncoder()
        result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [rank_table.nearest(encoder.ngrams(t.as_py() or b"")) for t in texts],
                result_type,
            )

    return nearest_language(column(text).cast("binary"))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_fit: float = 0.3,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose text is in one of `languages`, preserving duplicates and all columns.

    `languages` defaults to every language with a profile. `und` is always rejected. Any other text
    has a nearest language, even base64 or a language without a profile, so a text must also score
    at least `min_fit` times the coverage of that language's profile. A fixed threshold would not
    work: in scripts with thousands of characters, coverage is low and even genuine texts score low.

    If there are no profiles and `languages` is not given, only texts without any letters are
    rejected.
    """
    if languages is None and not profiles.ngrams:
        return docs.where(column(text_col).rlike(r"\p{L}"))
    allowed_langs = set(profiles.ngrams if languages is None else languages) - {
        UNDETERMINED
    }
    min_scores = {
        lang: min_fit * coverage
        for lang, coverage in profiles.coverage.items()
        if lang in allowed_langs
    }
    min_score_map = F.from_json(F.lit(json.dumps(min_scores)), "map<string, double>")
    prediction = detect_language(text_col, profiles)
    return docs.where(
        prediction.score >= F.try_element_at(min_score_map, prediction.lang)
    )


class _NgramEncoder:
    """Encodes texts as n-gram codes, caching each character's normalized form on first use."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.int64)

    def ngrams(self, utf8: bytes) -> Iterator[np.ndarray]:
        """Yield one code per occurrence, in chunks. Codes pack code points, so never collide."""
        padded = f" {utf8.decode(errors='replace')}  "
        if any(map(str.isalpha, padded)):
            for start in range(0, len(padded) - 2, _PIECE_CHARS):
                yield self._starting_in(padded[start : start + _PIECE_CHARS + 2])

    def _starting_in(self, chunk: str) -> np.ndarray:
        """Encode the n-grams that start before the two-character overlap with the next chunk."""
        raw_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        code_points = self._folded[raw_points]
        if not code_points.all():
            for point in np.unique(raw_points[code_points == 0]):
                in_word = unicodedata.category(chr(point))[0] in "LM"
                self._folded[point] = (
                    ord(chr(point).lower()[0]) if in_word else _SPACE_CODE_POINT
                )
            code_points = self._folded[raw_points]
        in_word = code_points != _SPACE_CODE_POINT
        first_in_word = in_word[:-2]
        second_in_word = in_word[1:-1]
        bigrams = code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
        return np.concatenate(
            [
                code_points[:-2][first_in_word],
                bigrams[first_in_word | second_in_word],
                trigrams[second_in_word],
            ]
        )


class _RankTable:
    """Lookup table of every profiled n-gram's rank in every language."""

    def __init__(self, profiles: LanguageProfiles) -> None:
        self._size = profiles.size
        self._languages = sorted(profiles.ngrams)
        codes = [
            [_encode_ngram(ngram) for ngram in profiles.ngrams[lang]]
            for lang in self._languages
        ]
        # The last row is a sentinel for n-grams that are not in any profile.
        self._codes = np.array([*sorted(set().union(*codes)), np.iinfo(np.int64).max])
        self._ranks = np.full((len(self._codes), len(codes)), 2 * self._size, np.int32)
        for lang_index, lang_codes in enumerate(codes):
            self._ranks[np.searchsorted(self._codes, lang_codes), lang_index] = (
                np.arange(len(lang_codes))
            )

    def nearest(self, ngrams: Iterable[np.ndarray]) -> tuple[str, float]:
        codes, counts = _count_codes(ngrams)
        if not len(codes) or not self._languages:
            return UNDETERMINED, 0.0
        profile = codes[np.argsort(-counts, kind="stable")[: self._size]]
        rows = np.searchsorted(self._codes, profile)
        ranks = self._ranks[np.where(self._codes[rows] == profile, rows, -1)]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, self._size).sum(axis=0)
        best = distances.argmin()
        return self._languages[best], float(
            1 - distances[best] / (len(profile) * self._size)
        )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * i for i, char in enumerate(reversed(ngram))
    )


def _decode_ngram(code: int) -> str:
    code_points = (
        code >> _CODE_POINT_BITS * i & 2**_CODE_POINT_BITS - 1 for i in (2, 1, 0)
    )
    return "".join(chr(point) for point in code_points if point)


def _count_codes(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes across all chunks, and their counts."""
    codes = counts = np.empty(0, np.int64)
    for occurrences in _gathered(chunks):
        new_codes, new_counts = np.unique(occurrences, return_counts=True)
        if len(codes):
            new_codes, inverse = np.unique(
                np.concatenate([codes, new_codes]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        codes, counts = new_codes, new_counts
    return codes, counts


def _gathered(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= _OCCURRENCES_HELD:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, buffer = _NgramEncoder(), []
    for batch in slice_text_batches(batches):
        texts_by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang.setdefault(lang, []).append(text)
        for lang, texts in texts_by_lang.items():
            codes, counts = _count_codes(
                chain.from_iterable(map(encoder.ngrams, texts))
            )
            buffer.append(
                pa.table(
                    {"lang": pa.repeat(lang, len(codes)), "ngram": codes, "n": counts}
                )
            )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(counts).group_by(["lang", "ngram"], use_threads=False)
    return (
        groups.aggregate([("n", "sum")])
        .rename_columns(["lang", "ngram", "n"])
        .to_batches()
    )
