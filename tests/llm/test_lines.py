import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import lines
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.queries import deduplicated_lines
from ledgerloom.llm.word_edits import (
    compute_segment_keys,
    generate_variant_keys,
    is_within_edit_distance,
)
from tests.llm.corpora import (
    make_documents,
    edit_distance,
    read_table_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows

SHORT_LINES = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=4, max_size=9)


def brute_force(rows, max_edits, min_words):
    """Deduplicate lines by comparing each with every earlier line whose length could allow a match."""
    seen_by_length, result = defaultdict(dict), []
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = tuple(line.encode().split())
            word_set, allowed_edits = set(words), (
                max_edits if len(words) >= min_words else 0
            )
            is_duplicate = words in seen_by_length[len(words)] or any(
                len(word_set - seen_word_set) <= allowed_edits
                and edit_distance(words, seen_words) <= allowed_edits
                for length in range(
                    max(len(words) - allowed_edits, min_words),
                    len(words) + allowed_edits + 1,
                )
                for seen_words, seen_word_set in seen_by_length[length].items()
            )
            seen_by_length[len(words)][words] = word_set
            if words and is_duplicate:
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
        result.append((doc_id, "\n".join(kept_lines), removed_indices))
    return result


@settings(max_examples=300, deadline=None)
@given(SHORT_LINES, SHORT_LINES, st.integers(1, 3))
def test_variant_keys_match_iff_lines_are_within_edit_distance(left, right, max_edits):
    is_near_duplicate = edit_distance(left, right) <= max_edits
    min_deletions = {}
    for keys, deletions, _ in generate_variant_keys(left, max_edits):
        min_deletions |= dict.fromkeys(keys.tolist(), deletions)
    keys_match = any(
        min_deletions.get(key, max_edits + 1) <= edit_budget
        for keys, _, edit_budget in generate_variant_keys(right, max_edits)
        for key in keys.tolist()
    )
    assert (
        keys_match
        == is_within_edit_distance(left, right, max_edits)
        == is_near_duplicate
    )
    assert not is_near_duplicate or set(compute_segment_keys(left, max_edits)) & set(
        compute_segment_keys(right, max_edits)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_random_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    short_lines = [" ".join(random_words(rng, rng.randrange(9), 3)) for _ in range(360)]
    rows = [(n, "\n".join(short_lines[n::60])) for n in range(60)]
    deduped_df = drop_repeated_lines(
        make_documents(spark, rows), max_edits=max_edits, min_words=4
    )
    assert_rows(deduped_df, brute_force(rows, max_edits, 4))


def test_breaks_id_ties_by_text_hash_and_does_not_truncate_long_text(spark):
    long_text = "\n".join(f"line {n}" for n in range(300_000))
    rows = [(7, f"shared\nown {n}") for n in range(6)] + [
        (8, long_text + "\nshared\nline 5")
    ]
    docs_df = make_documents(spark, rows)
    min_hash_text = (
        docs_df.where("doc_id = 7")
        .selectExpr("min_by(text, xxhash64(text))")
        .first()[0]
    )
    expected = [
        (7, text, []) if text == min_hash_text else (7, text[7:], [0])
        for _, text in rows[:6]
    ]
    assert_rows(
        drop_repeated_lines(docs_df), [*expected, (8, long_text, [300_000, 300_001])]
    )


def test_handles_edge_cases_and_skewed_near_duplicates(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(lines, "BROADCAST_LINE_BYTES", -1)
    long_line = random_words(random.Random(6), 20_000)
    cases = [
        (1, None, None, []),
        (2, "", "", []),
        (3, "Home\n\nHome\n \nHelp\n", "Home\n\n \nHelp\n", [2]),
        (3, "Home\n\nHome\n \nHelp\n", "Home\n\n \nHelp\n", [2]),
        (None, "only here\n Help\r", "only here", [1]),
        (4, " ".join(long_line), " ".join(long_line), []),
        (5, " ".join(long_line[:-1]), "", [0]),
        (6, " ".join(["x", *long_line[1:-3]]), " ".join(["x", *long_line[1:-3]]), []),
        (7, "posted by user 0 on Monday", "posted by user 0 on Monday", []),
        *(
            (n, f"posted by user {n} on Monday\nre {n}", f"re {n}", [0])
            for n in range(8, 900)
        ),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in cases])
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        [(n, *expected) for n, _, *expected in cases],
    )


def test_verifies_lines_of_duplicate_documents_once(spark, monkeypatch):
    verified_counts = []
    original_verify = lines._near_repeats

    def verify_spy(*args):
        near_duplicates_df = original_verify(*args)
        verified_counts.append(near_duplicates_df.count())
        return near_duplicates_df

    monkeypatch.setattr(lines, "_near_repeats", verify_spy)
    rows = [(1, "a b c d e f"), (2, "a b c d e g")] * 200
    deduped_df = drop_repeated_lines(make_documents(spark, rows))
    assert_rows(deduped_df, [(1, "a b c d e f", []), (2, "", [0])] * 200)
    assert verified_counts == [1]


def test_empty_input(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tables):
    expected = brute_force(read_table_rows(tables, "documents", "doc_id", "text"), 1, 5)
    assert_rows(
        deduplicated_lines(spark, tables),
        [
            (doc_id, text, len(removed), ",".join(map(str, removed)))
            for doc_id, text, removed in expected
        ],
    )
