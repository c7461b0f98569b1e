"""Tests for PII patterns, the tagger and the two combined. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries, specifications
from ledgerloom.llm import tagger as tagging
from ledgerloom.llm.pii import find_personal_data, redact_personal_data
from ledgerloom.llm.pii_labels import augment_text, generate_weak_labels
from ledgerloom.llm.pii_patterns import find_pattern_spans
from ledgerloom.llm.pii_quality import evaluate_pii_detection
from ledgerloom.llm.tagger import (
    CORE,
    MARGIN,
    PADDING,
    Span,
    Tagger,
    Weights,
    allowed_transitions,
)
from ledgerloom.llm.tagger_training import (
    SNIPPET_CHARS,
    _crf_gradients,
    split_into_snippets,
    fit,
    initialize_weights,
    load_tagger,
    compute_loss_and_gradients,
    save_tagger,
    train_tagger,
)
from tests.llm.corpora import (
    make_documents,
    measure_peak_bytes,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_duckdb_connection, make_df

LABELLED_SCHEMA = (
    "text string, spans array<struct<end: long, kind: string, start: long>>"
)


@pytest.fixture(scope="module")
def tagger(spark, tables) -> Tagger:
    docs = queries.read_table(spark, tables, "documents")
    return train_tagger(generate_weak_labels(docs.where("doc_id % 4 != 0")))


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def reference_matches(text: str) -> list[tuple]:
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@@..+- (é😀a1", "@b.c", "0.0", "256", "4111111111111111", "55501"]
        )
    )
)
def test_patterns_match_backtracking_regex_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_matches(
        "".join(fragments)
    )


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "a@", "a.", "@a.b ", "+1", "("])
def test_patterns_run_in_linear_time_on_repetitive_input(piece):
    assert find_pattern_spans("+1" * (piece == "(") + piece * 500_000) == []


def test_crf_loss_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 5, 1))
    transitions = rng.normal(size=(5, 5))
    masked_transitions = np.where(allowed_transitions(5), transitions, -np.inf)

    def score_path(path: tuple) -> float:
        return scores[range(4), path, 0].sum() + sum(
            masked_transitions[step] for step in pairwise((0, *path))
        )

    expected = np.logaddexp.reduce(
        [*map(score_path, product(range(5), repeat=4))]
    ) - score_path((3, 4, 0, 1))
    loss, _, _ = _crf_gradients(scores, transitions, np.array([[3], [4], [0], [1]]))
    assert loss == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(w + rng.normal(0, 0.2, w.shape) for w in initialize_weights(5, 3, rng))
    )
    symbols = rng.integers(129, size=(5, 2))
    tags = np.array([[0, 1, 2, 0, 3], [3, 4, 4, 1, 0]]).T

    def evaluate(params: Weights):
        return compute_loss_and_gradients(
            params, symbols, tags, np.full((2, 2, 3, 2), 0.1)
        )

    for (name, param), gradient in zip(weights._asdict().items(), evaluate(weights)[1]):
        delta = rng.normal(0, 1e-6, param.shape)
        loss_plus, loss_minus = (
            evaluate(weights._replace(**{name: param + d}))[0] for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def whole_text_viterbi(model: Tagger, text: str) -> list[Span]:
    """Run one Viterbi pass over the concatenated window scores, one character at a time."""
    right_padding = MARGIN + -len(text) % CORE
    padded = np.pad(
        tagging.encode_symbols(text), (MARGIN, right_padding), constant_values=PADDING
    )
    windows = [padded[n : n + CORE + 2 * MARGIN] for n in range(0, len(text), CORE)]
    transitions = model.moves().astype(float)
    best_scores = np.where(np.arange(len(transitions)) == 0, 0, -np.inf)
    backpointers = []
    for emission in np.concatenate(
        model.scores(np.array(windows).T).transpose(2, 0, 1)
    ):
        backpointers.append(
            len(transitions) - 1 - (best_scores[:, None] + transitions)[::-1].argmax(0)
        )
        best_scores = (best_scores[:, None] + transitions).max(0) + emission
    path = [best_scores.argmax()]
    for backpointer in backpointers[:0:-1]:
        path.append(backpointer[path[-1]])
    tag_string = "".join(map(str, path[::-1]))[: len(text)]
    matches = re.finditer("12*|34*", tag_string)
    return [
        Span(model.kinds[int(match[0][0]) // 2], *match.span()) for match in matches
    ]


@pytest.mark.parametrize("stickiness", [0, 3, 40])
def test_windowed_decoding_matches_whole_text_viterbi(monkeypatch, stickiness):
    """With high self-transition scores, a tag at one end of a text affects distant windows."""
    monkeypatch.setattr(tagging, "_WINDOWS_AT_ONCE", 4)
    rng = np.random.default_rng(stickiness)
    weights = initialize_weights(5, 4, rng)
    weights.emission[:] *= 8 + stickiness
    weights.transitions[:] = rng.normal(size=(5, 5)) / (1 + stickiness**2) - stickiness
    weights.transitions[[0, 2, 4], [0, 2, 4]] += stickiness
    model = Tagger(("a", "b"), weights)
    texts = [
        "".join(rng.choice(list("a1 .@-"), n)) for n in (1, CORE, CORE + 1, 2500, 700)
    ]
    # Equalize the mean score of each tag so that no single tag dominates the text.
    sample = tagging.encode_symbols(texts[3])[:, None]
    weights.bias[:] = -model.scores(sample).mean(0) / (
        tagging._STEPS_PER_NAT << tagging._TAG_BITS
    )
    expected = [whole_text_viterbi(model, text) for text in texts]
    assert any(expected) and model.spans(["", *texts]) == [[], *expected]


def test_snippets_cover_text_and_valid_spans():
    text = "".join(chr(300 + n) for n in range(400))
    valid_spans = [Span("a", 70, 90), Span("b", 90, 95), Span("a", 200, 390)]
    snippets = list(
        split_into_snippets(
            text,
            [*valid_spans, Span("c", 80, 99), Span("c", 395, 401), Span("c", 5, 5)],
        )
    )
    assert "".join(snippet for snippet, _ in snippets) == text
    assert max(len(snippet) for snippet, _ in snippets) <= SNIPPET_CHARS
    labelled_chars = [
        (kind, c)
        for snippet, spans in snippets
        for kind, start, end in spans
        for c in snippet[start:end]
    ]
    assert labelled_chars == [
        (kind, c) for kind, start, end in valid_spans for c in text[start:end]
    ]


def test_held_out_precision_and_recall(spark, tables, tagger):
    rows = [
        row
        for row in read_table_rows(tables, "documents", "doc_id", "text")
        if row[0] % 4 == 0
    ]
    examples = {doc_id: augment_text(text, Random(doc_id)) for doc_id, text in rows}
    ground_truth = {
        (doc_id, *span) for doc_id, (_, spans) in examples.items() for span in spans
    }
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in examples.items()]
    )
    spans = (
        find_personal_data(docs, tagger).selectExpr("doc_id", "inline(spans)").collect()
    )
    predicted = {span[:4] for span in spans if span.by_tagger}
    assert len(predicted & ground_truth) > 0.97 * max(len(predicted), len(ground_truth))
    assert sum(span.by_pattern for span in spans) < 0.5 * len(ground_truth)


def test_redaction_handles_edge_cases(spark, tagger):
    filler = "the of and to in that was " * 40_000
    cases = {
        "😀 to ann.lee [at] example [dot] org or (555) 014-2398.": "😀 to [EMAIL] or [PHONE].",
        "10.0.0.1@example.com and 4111 1111 1111 1111": "[EMAIL] and [CARD]",
        "not 4111 1111 1111 1112 or 1.2.3.999 on 2024-05-17": None,
        f"{filler}on 192[.]0[.]2[.]17 {filler}+1 555 010 0000": f"{filler}on [IP] {filler}[PHONE]",
        "": None,
        None: None,
    }
    rows = [(None, text) for text in cases] * 2
    docs = with_conflicting_columns(make_documents(spark, rows))
    redacted = redact_personal_data(docs, tagger)
    assert redacted.columns == docs.columns
    assert_rows(
        redacted.select("doc_id", "text"),
        [(None, cases[text] or text) for _, text in rows],
    )
    kinds = find_personal_data(docs, tagger).selectExpr("array_join(spans.kind, ' ')")
    assert_rows(
        kinds, zip(["email phone", "email ip card", "", "ip phone", "", ""] * 2)
    )


def test_peak_memory_is_bounded_for_long_text(tagger):
    text = "word " * 600_000
    assert measure_peak_bytes(lambda: tagger.spans([text])) < 20 * len(text)


def test_tagger_learns_custom_entity_type_from_labelled_spans(spark):
    rng = Random(0)
    rows = [(None, None), ("odd", [None, {"kind": None, "start": 0, "end": 1}])]
    for _ in range(300):
        prefix = "so it is " * rng.randint(1, 4)
        badge = f"ID{rng.randrange(10**4, 10**5)}"
        span = {"kind": "badge", "start": len(prefix), "end": len(prefix + badge)}
        rows.append((f"{prefix}{badge} of {rng.randrange(10**5)} here", [span]))
    model = train_tagger(make_df(spark, rows, LABELLED_SCHEMA), steps=100)
    redacted = redact_personal_data(
        make_documents(spark, [(1, "it is ID40404 of 40404 here")]), model
    )
    assert redacted.first().text == "it is [BADGE] of 40404 here"


def test_empty_training_corpus_falls_back_to_patterns(spark):
    empty_df = make_documents(spark, [])
    model = train_tagger(generate_weak_labels(empty_df))
    assert find_personal_data(empty_df, model).isEmpty()
    detections = find_personal_data(make_documents(spark, [(1, "a@b.c")]), model)
    assert_rows(detections.selectExpr("inline(spans)"), [("email", 0, 5, True, False)])


def test_save_tagger_round_trips_and_overwrites(spark, tagger, output):
    texts = ["write to ann.lee [at] example [dot] org or call (555) 014-2398"]
    for model in (fit([], 0, 2, 0), tagger):
        save_tagger(spark, model, output)
        loaded = load_tagger(spark, output)
        assert loaded.kinds == model.kinds and loaded.spans(texts) == model.spans(texts)
        assert all(map(np.array_equal, loaded.weights, model.weights))


def test_evaluation_counts_exact_matches_and_unredacted_spans(spark):
    def make_row(text: str | None, *spans: tuple) -> tuple:
        return text, [dict(zip(Span._fields, span)) for span in spans]

    rows = [
        *[make_row("😀 a@b.c", ("email", 2, 7), ("email", 2, 7))] * 2,
        make_row("ann lee@b.c", ("email", 0, 11)),
        make_row("ann@b.c 10.0.0.1", ("name", 0, 3)),
        make_row("word " * 50_000 + "Ann", ("name", 250_000, 250_003)),
        make_row("odd", (None, 0, 1), ("name", 2, 4), ("name", -1, 1), ("name", 1, 1)),
        make_row(None, ("name", 0, 1)),
        ("", None),
        ("odd", [None]),
    ]
    patterns_only = fit([], 0, 2, 0)
    labelled = with_conflicting_columns(
        make_df(spark, rows, LABELLED_SCHEMA).toDF("text", "labels")
    )
    assert_rows(
        evaluate_pii_detection(
            labelled.repartition(3), patterns_only, spans_col="labels"
        ),
        [
            ("email", 3, 4, 2, 1, 2 / 4, 2 / 3),
            ("ip", 0, 1, 0, 0, 0.0, None),
            ("name", 2, 0, 0, 1, None, 0.0),
        ],
    )
    assert evaluate_pii_detection(
        make_df(spark, [], LABELLED_SCHEMA), patterns_only
    ).isEmpty()


def test_personal_data_query_keeps_pattern_matches_with_few_false_positives(
    spark, tables
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, tables).collect()
    }
    expected_counts = (
        create_duckdb_connection(tables)
        .sql(specifications.PERSONAL_DATA_COUNTS)
        .fetchall()
    )
    assert_rows([row[:5] for row in rows_by_id.values()], expected_counts)
    extra_span_count = 0
    for doc_id, text in read_table_rows(tables, "documents", "doc_id", "text"):
        pattern_spans = ["{}:{}:{}".format(*span) for span in reference_matches(text)]
        assert (
            rows_by_id[doc_id].base_sha256
            == sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert set(pattern_spans) <= set(rows_by_id[doc_id].spans.split(","))
        extra_span_count += rows_by_id[doc_id].n_spans - len(pattern_spans)
    assert extra_span_count <= len(rows_by_id) / 200
