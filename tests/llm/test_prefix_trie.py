"""Test the prefix trie against a brute-force dictionary of all prefixes. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.prefix_trie import build_prefix_trie
from ledgerloom.llm.range_minima import SparseTable
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [
    ("user", "hi"),
    ("bot", "hi"),
    ("userh", "i"),
    ("", ""),
    ("user", "déjà 😀"),
]


def reference_trie(conversations: dict) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    min_ids = {
        prefix: min(set(conv_ids) - {None}, default=None)
        for prefix, conv_ids in members.items()
    }
    parents = [prefix[:-1] for prefix in members if prefix]
    nodes = []
    for prefix, conv_ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        terminal_ids = [
            conv_id
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        joined_ids = ",".join(map(str, sorted(set(terminal_ids) - {None})))
        saved_chars = sum(
            (len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node
        )
        counts = (
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            saved_chars,
        )
        node_key = (
            min_ids[prefix],
            len(prefix),
            min_ids[prefix[:-1]] if prefix else None,
        )
        nodes.append(
            (
                *node_key,
                *counts,
                sha256(joined_ids.encode()).hexdigest(),
                len(terminal_ids),
            )
        )
    return nodes


def build_trie(spark, conversations: dict, id_type: str = "long", **trie_options):
    rows = [
        (c, 3 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns = make_df(spark, rows, TURNS_SCHEMA.replace("long", id_type, 1)).repartition(
        3
    )
    ids = make_df(spark, zip(conversations), f"conv_id {id_type}")
    return build_prefix_trie(with_conflicting_columns(turns), ids, **trie_options)


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(1, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    positions = np.arange(len(values) + 1)
    below_threshold = [n for n, value in enumerate(values) if value < threshold]
    right_bounds = [
        min((n for n in below_threshold if n >= pos), default=len(values))
        for pos in positions
    ]
    left_bounds = [
        max((n + 1 for n in below_threshold if n < pos), default=0) for pos in positions
    ]
    assert table.reach_right(positions, threshold).tolist() == right_bounds
    assert table.reach_left(positions, threshold).tolist() == left_bounds
    starts, stops = np.triu_indices(len(positions), 1)
    minima = [min(values[start:stop]) for start, stop in zip(starts, stops)]
    assert table.minimum(starts, stops).tolist() == minima


@pytest.mark.parametrize(
    "page_turns, block_pages, is_hot", [(32, 4096, False), (2, 1, False), (3, 1, True)]
)
def test_nodes_match_reference_across_page_and_block_sizes(
    spark, request, page_turns, block_pages, is_hot
):
    if is_hot:
        request.getfixturevalue("as_if_large")
    rng, turn_lists = Random(page_turns), [[]]
    for _ in range(150):
        base_turns = rng.choice(turn_lists)
        turn_lists.append(
            base_turns[: rng.randint(0, 12)]
            + rng.choices(SAMPLE_TURNS, k=rng.randint(0, 4))
        )
    long_conv = rng.choices(SAMPLE_TURNS, k=70)
    turn_lists += [SAMPLE_TURNS[:3]] * 120 + [
        long_conv,
        long_conv[:64],
        long_conv[:33] + SAMPLE_TURNS,
        [("user", "x" * 10**6)] * 2,
    ] * 2
    ids = [None, *rng.sample(range(-50, 2000), len(turn_lists) - 1)]
    rng.shuffle(ids)
    conversations = dict(zip(ids, turn_lists))
    trie = build_trie(
        spark, conversations, page_turns=page_turns, block_pages=block_pages
    )
    nodes = trie.nodes.collect()
    id_by_rank = dict(trie.members.collect())
    assert_rows([node[:-2] for node in nodes], reference_trie(conversations))
    for node in nodes:
        prefix = conversations[node.conv_id][: node.depth]
        members = {
            c for c, turns in conversations.items() if turns[: node.depth] == prefix
        }
        assert {
            id_by_rank[rank] for rank in range(node.first_rank, node.last_rank + 1)
        } == members


def test_supports_string_and_null_ids(spark):
    conversations = {
        "b": SAMPLE_TURNS[:2],
        "a": SAMPLE_TURNS[:2],
        None: SAMPLE_TURNS[:2],
        "c": [],
    }
    nodes = build_trie(spark, conversations, "string").nodes.drop(
        "first_rank", "last_rank"
    )
    assert_rows(nodes, reference_trie(conversations))


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, None, None),
        (1, "a", "xx"),
        (1, "b", "yy"),
        (2, "a", "z"),
        (2, "a", "z"),
    ]
    rows = (
        [(1, *turn) for turn in turns]
        + [(2, *turn) for turn in turns[:0:-1]]
        + [(2, 0, "", "")]
    )
    nodes = build_prefix_trie(make_df(spark, rows, TURNS_SCHEMA)).nodes
    expected = [(0, 2, 6), (1, 2, 6), (2, 2, 6), (3, 2, 4), (4, 2, 2), (5, 2, 1)]
    assert_rows(nodes.select("depth", "n_convs", "saved_chars"), expected)


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(make_df(spark, [], TURNS_SCHEMA)).nodes.isEmpty()
