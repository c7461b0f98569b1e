import random
import re

from ledgerloom.llm import licenses
from ledgerloom.llm.license_templates import BASE_PHRASES, NOTICES, Template
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.queries import license_notices
from ledgerloom.llm.specifications import BASE_LICENSE_PHRASES
from tests.llm.corpora import (
    assert_native,
    make_documents,
    get_physical_plan,
    capture_checkpoint_plans,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, create_duckdb_connection


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_exact_matches(text, templates):
    words = tokenize(text)
    phrases = [tokenize(template.text) for template in templates]
    return sorted(
        (start, start + len(phrase) - 1, template_id, templates[template_id].label, 1.0)
        for template_id, phrase in enumerate(phrases)
        for start in range(len(words))
        if phrase and words[start : start + len(phrase)] == phrase
    )


def test_finds_all_exact_matches_without_python_udfs(spark, monkeypatch):
    rng = random.Random(3)
    templates = [
        *BASE_PHRASES,
        Template("one word", "Copyleft"),
        Template("periodic", "cc by cc by cc"),
        Template("accents", "droits réservés"),
        Template("no words", "..."),
    ]
    fragments = "CC,by,cc-BY,all rights,reserved,general public,License,copyleft".split(
        ","
    )
    texts = [
        None,
        "",
        "...",
        "cc",
        "cc by",
        "DROITS RÉSERVÉS, Droits réservés",
        "cc\xa0by écc by",
    ]
    texts += [rng.choice(" _\n").join(rng.choices(fragments, k=40)) for _ in range(40)]
    texts += [
        "cc by " * 500,
        " ".join(random_words(rng, 40_000)) + " All rights reserved",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (4, "other"), (None, texts[9])]
    plans = capture_checkpoint_plans(spark, monkeypatch)
    result_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows)), templates
    )
    assert_rows(
        [
            (row.doc_id, row.n_words, list(map(tuple, row.spans)))
            for row in result_df.collect()
        ],
        [
            (doc_id, len(tokenize(text)), find_exact_matches(text, templates))
            for doc_id, text in rows
        ],
    )
    assert_native(*plans, get_physical_plan(result_df))


def test_finds_edited_notices_across_alignment_diagonals(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_TEMPLATE_CHARS", 0)
    # Synthetic notice with 40 distinct words.
    notice = [f"t{n}" for n in range(40)]
    cases = [
        (notice, [(2, 41, 1.0)]),
        (notice[:20] + ["acme", "inc"] + notice[20:], [(2, 43, 40 / 42)]),
        (notice[:10] + notice[12:25] + ["x"] + notice[25:], [(2, 40, 38 / 40)]),
        (notice[:15] + ["x"] + notice[16:], [(2, 41, 39 / 40)]),
        (notice[:32], [(2, 33, 0.8)]),
        (notice + notice, [(2, 41, 1.0), (42, 81, 1.0)]),
        (notice[:31], []),
        (notice[20:] + notice[:20], []),
        (notice[:20] + ["far"] * 30 + notice[20:], []),
        (
            [
                word
                for n in range(0, 40, 8)
                for word in notice[n + 4 : n + 8] + notice[n : n + 4]
            ],
            [],
        ),
    ]
    docs_df = make_documents(
        spark, [(n, " ".join(["a", "b", *words])) for n, (words, _) in enumerate(cases)]
    )
    for row in scan_licenses(
        docs_df, [Template("notice", " ".join(notice), 0.8)]
    ).collect():
        spans = [
            (span.first_word, span.last_word, span.similarity) for span in row.spans
        ]
        assert spans == cases[row.doc_id][1]


def best_alignment_score(words, notice):
    """Return the highest similarity of any chain of shared 3-grams, trying each one as the start."""
    hits = [
        (doc_pos, notice_pos)
        for doc_pos in range(len(words) - 2)
        for notice_pos in range(len(notice) - 2)
        if words[doc_pos : doc_pos + 3] == notice[notice_pos : notice_pos + 3]
    ]
    best_score = 0.0
    for n, first_hit in enumerate(hits):
        match_counts = {first_hit: 3}
        for doc_pos, notice_pos in hits[n + 1 :]:
            steps = (
                (min(3, doc_pos - i, notice_pos - j), count)
                for (i, j), count in match_counts.items()
            )
            if candidates := [count + step for step, count in steps if step > 0]:
                match_counts[doc_pos, notice_pos] = max(candidates)
        chains = (
            (count, doc_pos + 3 - first_hit[0])
            for (doc_pos, _), count in match_counts.items()
        )
        best_score = max(
            best_score, *(count / max(len(notice), length) for count, length in chains)
        )
    return best_score


def test_exact_and_edited_notices_among_fragments_match_brute_force(spark):
    rng, texts = random.Random(8), []
    templates = [template for template in NOTICES if template.min_similarity < 1]
    for n in range(400):
        notice = tokenize(rng.choice(templates).text)
        edited = list(notice)
        for pos in rng.sample(range(len(notice)), n % 4):
            edited[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(3))
        fragments = [
            notice[(pos := rng.randrange(len(notice))) : pos + rng.randint(3, 7)]
            + random_words(rng, n % 3)
            for _ in range(4)
        ]
        fragments.insert(rng.randrange(5), edited)
        texts.append([word for fragment in fragments for word in fragment])
    docs_df = make_documents(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    for row in scan_licenses(docs_df, templates).collect():
        for template_id, template in enumerate(templates):
            best_score = best_alignment_score(
                texts[row.doc_id], tokenize(template.text)
            )
            scores = [
                span.similarity for span in row.spans if span.template == template_id
            ]
            assert max(scores, default=0) == (
                best_score if best_score >= template.min_similarity else 0
            )
        assert row.doc_id % 4 or 1.0 in [span.similarity for span in row.spans]


def test_finds_notice_preceded_by_partial_match(spark):
    (mit,) = (
        template
        for template in NOTICES
        if template.text.startswith("Permission is hereby")
    )
    row = scan_licenses(
        make_documents(spark, [(1, f"Widget is free of charge. {mit.text}")])
    ).first()
    assert [(s.first_word, s.label, s.similarity) for s in row.spans] == [(5, "mit", 1)]


def test_finds_long_repetitive_license_at_end_of_large_document(spark):
    rng = random.Random(4)
    notice = random_words(rng, 3000, 12)
    words = ["filler"] * 1_000_000 + notice[:900] + ["acme", "inc"] + notice[901:]
    docs_df = make_documents(spark, [(1, " ".join(words))])
    row = scan_licenses(docs_df, [Template("long", " ".join(notice), 0.8)]).first()
    assert list(map(tuple, row.spans)) == [
        (1_000_000, 1_003_000, 0, "long", 2999 / 3001)
    ]


def test_finds_standard_notice_with_inserted_name(spark):
    text = """Redistribution and use of Widget in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:"""
    (span,) = scan_licenses(make_documents(spark, [(1, text)])).first().spans
    assert span.label == "bsd" and 0.8 < span.similarity < 1


def test_empty_documents_or_templates(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert_rows(scan_licenses(make_documents(spark, [(1, "cc by")]), []), [(1, 2, [])])


def test_query_matches_reference_sql_and_adds_labels(spark, tables):
    expected = create_duckdb_connection(tables).sql(BASE_LICENSE_PHRASES)
    result_df = license_notices(spark, tables)
    assert_rows(result_df.select(expected.columns), expected.fetchall())
    label_rows = set(result_df.select("base_labels", "labels", "score").collect())
    assert {
        ("", "", 0.0),
        ("", "mit", 1.0),
        ("cc-by", "cc-by,cc-by-nc", 1.0),
    } <= label_rows
