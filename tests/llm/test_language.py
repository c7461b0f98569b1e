import base64
import random
import unicodedata
import zlib
from collections import Counter

import pytest

from ledgerloom.llm import language
from ledgerloom.llm.language import filter_by_language, detect_language, train_profiles
from ledgerloom.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    make_documents,
    measure_peak_bytes,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

LABELLED_TEXTS = [
    ("en", "The weather in the north is rather wet, and the winters there are long."),
    ("en", "This is the house that they built with their own hands."),
    (
        "de",
        "Über den Wolken scheint die Sonne, und unten fährt ein Schiff durch die Nacht.",
    ),
    ("hi", "यह एक छोटा सा वाक्य है और यह हिन्दी में लिखा है"),
    ("en", None),
    (None, "zzz zzz zzz"),
    ("xx", "12345"),
]
TEXTS = [
    None,
    "",
    "12 %",
    "\u0301",
    "THE north",
    "die Nacht",
    "हिन्दी",
    "жжж",
    "the " * 50_000,
]


def counted(texts):
    counts = Counter()
    for text in texts:
        normalized = "".join(
            c.lower() if unicodedata.category(c)[0] in "LM" else " " for c in text
        )
        for word in (f" {word} " for word in normalized.split()):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return counts


def top_ngrams(texts, size):
    counts = counted(texts)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(text, profiles):
    if not any(char.isalpha() for char in text or ""):
        return "und", 0.0
    text_ngrams = top_ngrams([text], profiles.size)
    size = profiles.size
    distance, lang = min(
        (
            sum(
                abs(profile.index(g) - rank) if g in profile else size
                for rank, g in enumerate(text_ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.ngrams.items()
    )
    return lang, 1 - distance / (len(text_ngrams) * size)


@pytest.fixture(scope="module")
def profiles(spark):
    labelled_df = make_df(
        spark, LABELLED_TEXTS, "lang string, text string"
    ).repartition(3)
    return train_profiles(with_conflicting_columns(labelled_df), size=60)


def test_profiles_rank_ngrams_by_exact_count(profiles):
    assert profiles.ngrams == {
        lang: top_ngrams(
            [text for label, text in LABELLED_TEXTS if label == lang and text], 60
        )
        for lang in ("de", "en", "hi")
    }


@pytest.mark.parametrize("piece_chars", [1, 2, 3, 7, 1000])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, piece_chars):
    monkeypatch.setattr(language, "_PIECE_CHARS", piece_chars)
    monkeypatch.setattr(language, "_OCCURRENCES_HELD", 10)
    for text in ("a", "ab 😀 c", *(text for _, text in LABELLED_TEXTS[:4])):
        codes, counts = language._count_codes(
            language._NgramEncoder().ngrams(text.encode())
        )
        assert dict(zip(map(language._decode_ngram, codes), counts)) == counted([text])


def test_peak_memory_is_bounded_for_long_text():
    text = b"The winters there are long. " * 400_000
    encoder = language._NgramEncoder()
    assert measure_peak_bytes(
        lambda: language._count_codes(encoder.ngrams(text))
    ) < 4 * len(text)


def test_distances_match_brute_force(spark, profiles):
    rows = [*enumerate(TEXTS), (None, TEXTS[4]), (4, TEXTS[4])]
    result_df = make_documents(spark, rows).select(
        "doc_id", detect_language("text", profiles).alias("guess")
    )
    expected = [(doc_id, *nearest(text, profiles)) for doc_id, text in rows]
    assert [lang for _, lang, _ in expected[:8]] == ["und"] * 4 + [
        "en",
        "de",
        "hi",
        "de",
    ]
    assert_rows(result_df.select("doc_id", "guess.*"), expected)


def test_filter_drops_documents_outside_target_languages(spark, profiles):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(TEXTS), (4, TEXTS[4])])
    )
    filtered_df = filter_by_language(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [4, 4, 5, 6, 8]
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, profiles, ["de", "und"]).collect()
    ] == [5]


def test_filter_drops_noise_and_unknown_languages_in_known_script(spark, tables):
    corpus_df = read_table(spark, tables, "documents")
    noise = random.Random(2).randbytes(900)
    # Synthetic test data.
    invalid_rows = [
        (-1, base64.b64encode(noise).decode()),
        (-2, noise.hex()),
        (
            -3,
            "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby zobaczyć zachód słońca.",
        ),
    ]
    docs_df = corpus_df.select("doc_id", "text").union(
        make_documents(spark, invalid_rows)
    )
    filtered_df = filter_by_language(docs_df, train_profiles(corpus_df))
    assert_rows(
        filtered_df.select("doc_id"), read_table_rows(tables, "documents", "doc_id")
    )


def test_filter_keeps_low_scoring_language_with_large_character_set(spark):
    rng = random.Random(3)
    characters = [chr(0x4E00 + n) for n in range(5000)]
    frequencies = [1 / (rank + 10) for rank in range(5000)]
    rows = [
        ("zh", "".join(rng.choices(characters, frequencies, k=300))) for _ in range(200)
    ]
    docs_df = make_df(spark, rows, "lang string, text string")
    profiles = train_profiles(docs_df)
    scores = docs_df.select(detect_language("text", profiles).score).collect()
    assert all(score < 0.3 for (score,) in scores)
    assert_rows(filter_by_language(docs_df, profiles), rows)


def test_empty_training_set(spark):
    empty_profiles = train_profiles(make_df(spark, [], "lang string, text string"))
    assert empty_profiles.ngrams == {}
    prediction = (
        make_documents(spark, [(1, "words")])
        .select(detect_language("text", empty_profiles))
        .first()[0]
    )
    assert tuple(prediction) == ("und", 0.0)
    docs_df = make_documents(spark, [(1, "words"), (2, "12"), (3, None)])
    assert_rows(filter_by_language(docs_df, empty_profiles), [(1, "words")])


def test_held_out_accuracy(spark, tables):
    labels = dict(read_table_rows(tables, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, tables).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    rows = [(n, *LABELLED_TEXTS[n % 4]) for n in range(40)]
    held_out_ids = {n for n in range(40) if zlib.crc32(b"%d" % n) % 3 == 1}
    relabelled = [
        (n, "leak" if n in held_out_ids else lang, text) for n, lang, text in rows
    ]
    rewritten = [
        (n, lang, "zzz qqq " * 50 if n in held_out_ids else text)
        for n, lang, text in rows
    ]
    results = []
    for n, variant in enumerate([rows, relabelled, rewritten]):
        docs_df = make_df(spark, variant, "doc_id long, lang string, text string")
        docs_df.write.parquet(f"{tmp_path}/{n}/documents.parquet")
        results.append(sorted(document_languages(spark, f"{tmp_path}/{n}").collect()))
    assert results[1] == results[0]
    assert all(
        results[2][n] == results[0][n] for n in range(40) if n not in held_out_ids
    )
