import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from ledgerloom.llm import bitmaps, decontamination
from ledgerloom.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
)
from ledgerloom.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    assert_native,
    make_documents,
    get_physical_plan,
    capture_checkpoint_plans,
    read_table_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, make_df

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def make_overlap_finder(items):
    """Return a brute-force matcher that maps each overlapping word position in a text to item IDs."""
    max_mismatches = [SpacedSeeds().tolerance(length) for length in range(14)]
    windows_by_word = defaultdict(list)
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 12, 1)):
            window = tuple(item_words[start : start + 13])
            for offset, word in enumerate(window[:3]):
                windows_by_word[word].append((window, offset, item_id))

    def find_overlaps(text):
        overlaps, words = defaultdict(set), tokenize(text)
        for position, word in enumerate(words):
            for window, offset, item_id in windows_by_word.get(word, ()):
                start, size = position - offset, len(window)
                if 0 <= start <= len(words) - size and (
                    size >= 4 or size == len(words)
                ):
                    if (
                        sum(map(str.__ne__, window, words[start : start + size]))
                        <= max_mismatches[size]
                    ):
                        for matched_position in range(start, start + size):
                            overlaps[matched_position].add(item_id)
        return overlaps

    return find_overlaps


def assert_matches_brute_force(result_df, rows, items):
    def summarize_overlaps(overlaps):
        return tuple(sorted(overlaps)), frozenset().union(*overlaps.values()) - {None}

    def get_item_ids(spans):
        return frozenset(item_id for span in spans for item_id in span.item_ids)

    find_overlaps = make_overlap_finder(items)
    assert_rows(
        [
            (row.doc_id, get_word_positions(row.spans), get_item_ids(row.spans))
            for row in result_df.collect()
        ],
        [(doc_id, *summarize_overlaps(find_overlaps(text))) for doc_id, text in rows],
    )


def get_word_positions(spans):
    return tuple(
        n for span in spans for n in range(span.first_word, span.last_word + 1)
    )


@pytest.fixture(scope="module")
def odd_case():
    rng = random.Random(2)
    passages = [
        random_words(rng, length, 60)
        for length in (40, 25, 13, 12, 10, 8, 7, 6, 4, 3, 1)
    ]
    items = [(n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, ""),
        (None, " ".join(random_words(rng, 20))),
    ]
    texts = [None, "", "?!", items[-1][1], items[1][1].upper().replace(" ", ",\n")]
    for _ in range(120):
        passage = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :]
        mutated = [word if rng.random() < 0.85 else "other" for word in passage]
        prefix = random_words(rng, rng.choice([0, 9]), 60)
        suffix = random_words(rng, len(texts) % 3)
        texts.append(" ".join(prefix + mutated + suffix))
    texts.append(" ".join(random_words(rng, 40_000) + passages[2]))
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[4],
        rows[0],
        (None, items[0][1]),
        (None, "clean"),
        (4, "clean"),
    ], items


@pytest.fixture(params=[decontamination.CROWDED_ABOVE, 0], ids=["plain", "crowded"])
def any_crowding(request, monkeypatch):
    monkeypatch.setattr(decontamination, "CROWDED_ABOVE", request.param)


def test_matches_with_two_substitutions_but_not_three(spark, any_crowding):
    item = random_words(random.Random(1), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in indices else word for n, word in enumerate(item))
        for indices in substitutions
    ]
    result_df = find_benchmark_overlaps(
        make_documents(spark, [(n, f"a b {text} c") for n, text in enumerate(texts)]),
        make_df(spark, [(9, " ".join(item)), (5, " ".join(item))], ITEMS_SCHEMA),
    )
    for row in result_df.collect():
        expected = [(2, 14, 2, [5, 9])] if len(substitutions[row.doc_id]) == 2 else []
        assert list(map(tuple, row.spans)) == expected and row.contaminated == bool(
            expected
        )


def test_edge_cases_match_brute_force_without_python_udfs(
    spark, odd_case, monkeypatch, any_crowding
):
    rows, items = odd_case
    plans = capture_checkpoint_plans(spark, monkeypatch)
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result_df = find_benchmark_overlaps(
        docs_df, with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    )
    assert_matches_brute_force(result_df, rows, items)
    assert_native(*plans, get_physical_plan(result_df))


def test_detects_short_items_and_scripts_without_spaces(spark):
    problem = "小明有五个苹果，他给了小红两个，又从商店买了三个。请问小明现在一共有多少个苹果？"
    items = [
        (1, "Who wrote the novel Moby Dick?"),
        (2, problem),
        (3, "Define entropy."),
    ]
    cases = {
        "Who wrote the novel Moby Dick?": [1],
        "word " * 1_000_000 + "Quiz: who wrote the novel 'Moby-Dick'? Melville.": [1],
        "Who wrote the novel Middlemarch?": [],
        f"今天的作业：{problem.replace('五', '六')}答案见下页": [2],
        "小明今天去商店买了很多东西": [],
        "define ENTROPY": [3],
        "We define entropy as follows.": [],
    }
    result_df = find_benchmark_overlaps(
        make_documents(spark, enumerate(cases)), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows(
        result_df.selectExpr("doc_id", "flatten(spans.item_ids)"),
        enumerate(cases.values()),
    )


def test_boilerplate_phrases_cause_no_false_negatives_or_positives(spark):
    rng = random.Random(5)
    phrases = [random_words(rng, length) for length in (9, 10, 11, 20)]

    def pad_with_random_words(phrase):
        return " ".join(random_words(rng, 4, 150) + phrase + random_words(rng, 4, 150))

    items = [(n, pad_with_random_words(phrases[n % 4])) for n in range(320)]
    rows = [(n, pad_with_random_words(phrases[n % 4])) for n in range(60)] + [
        (60, items[0][1])
    ]
    result_df = find_benchmark_overlaps(
        make_documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert_matches_brute_force(result_df, rows, items)


@pytest.mark.parametrize("size", [1, bitmaps.BITMAP_WORDS])
def test_keeps_clean_rows_regardless_of_bitmap_saturation(
    spark, odd_case, as_if_large, monkeypatch, size
):
    monkeypatch.setattr(bitmaps, "BITMAP_WORDS", size)
    rows, items = odd_case
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    find_overlaps = make_overlap_finder(items)
    clean_df = drop_contaminated(docs_df, make_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not find_overlaps(row[1])],
    )


def test_empty_tables(spark):
    one_row, no_rows = [(1, "some text")], []
    assert (
        find_benchmark_overlaps(
            make_documents(spark, no_rows), make_df(spark, one_row, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_benchmark_overlaps(
        make_documents(spark, one_row), make_df(spark, no_rows, ITEMS_SCHEMA)
    )
    assert_rows(result_df, [(1, False, [])])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("11111",))
    assert [SpacedSeeds().tolerance(length) for length in (0, 6, 7, 10, 13)] == [
        -1,
        0,
        0,
        1,
        2,
    ]


def test_query_matches_brute_force(spark, tables):
    find_overlaps = make_overlap_finder(
        read_table_rows(tables, "benchmark", "item_id", "text")
    )
    overlap_sizes = {
        n: len(find_overlaps(text))
        for n, text in read_table_rows(tables, "documents", "doc_id", "text")
    }
    assert 0 < sum(map(bool, overlap_sizes.values())) < len(overlap_sizes) / 10
    assert_rows(
        benchmark_contamination(spark, tables).select(
            "doc_id", "contaminated", "overlap_words"
        ),
        [(doc_id, size > 0, size) for doc_id, size in overlap_sizes.items()],
    )
