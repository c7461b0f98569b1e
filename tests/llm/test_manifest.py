"""Compare the manifest with reference Merkle trees built level by level. All rows are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import manifest as merkle
from ledgerloom.llm.manifest import (
    Manifest,
    _build_postorder_log,
    build_manifest,
    compute_root_from_proof,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, make_df

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_levels(nodes: list[str]) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *build_merkle_levels(
            [digest(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)]
        ),
    ]


def get_sibling_hashes(levels: list[list[str]], index: int) -> list[str]:
    siblings = ((nodes, index >> level ^ 1) for level, nodes in enumerate(levels))
    return [
        nodes[sibling_index]
        for nodes, sibling_index in siblings
        if sibling_index < len(nodes)
    ]


def postorder(levels: list[list[str]], index: int = 0) -> list[tuple[int, str]]:
    if not levels or index >= len(levels[-1]):
        return []
    descendants = postorder(levels[:-1], 2 * index) + postorder(
        levels[:-1], 2 * index + 1
    )
    return [*descendants, (len(levels) - 1, levels[-1][index])]


def assert_matches_reference_trees(manifest: Manifest, rows: list[tuple]) -> None:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        groups[row[2]].append(row)
    group_names = sorted(
        groups, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [
        build_merkle_levels(list(map(leaf_of, groups[name]))) for name in group_names
    ]
    top_tree = build_merkle_levels([tree[-1][0] for tree in subtrees])
    assert manifest.root == top_tree[-1][0]

    expected_proofs = []
    expected_log = [
        (True, None, n, *node) for n, node in enumerate(postorder(top_tree))
    ]
    for group_index, (name, tree) in enumerate(zip(group_names, subtrees)):
        expected_log += [
            (False, name, n, *node) for n, node in enumerate(postorder(tree))
        ]
        for n, row in enumerate(groups[name]):
            path = "".join(
                get_sibling_hashes(tree, n) + get_sibling_hashes(top_tree, group_index)
            )
            expected_proofs.append(
                (row[0], name, n, tree[0][n], tree[-1][0], path, manifest.root)
            )
    path = F.expr("array_join(transform(proof, step -> step.before || step.after), '')")
    columns = (
        "entry.doc_id",
        "group",
        "index",
        "leaf",
        "subroot",
        path,
        compute_root_from_proof("leaf"),
    )
    assert_rows(manifest.proofs().select(*columns), expected_proofs)
    assert_rows(manifest.log(), expected_log)


@pytest.mark.parametrize("count", range(1, 35))
def test_log_lists_nodes_in_postorder(count):
    levels = build_merkle_levels([digest(str(n)) for n in range(count)])
    assert _build_postorder_log(levels[0], len(levels) - 1) == [
        node for _, node in postorder(levels)
    ]


@pytest.mark.parametrize("block_levels, is_hot", [(2, True), (8, False)])
def test_proofs_and_log_match_reference_for_varied_group_sizes(
    spark, request, block_levels, is_hot
):
    if is_hot:
        request.getfixturevalue("as_if_large")
    group_sizes = {
        None: 5,
        "": 1,
        "Z": 2,
        "de": 4,
        "en": 300,
        "é": 16,
        "￿": 17,
        "😀": 3,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    Random(1).shuffle(langs)
    rows = [(n - 20, "web", lang, n, f"text {n} ü") for n, lang in enumerate(langs)]
    rows += [
        (None,) * 5,
        (7, None, "en", None, ""),
        (7, "", "en", -1, "long " * 400_000),
    ]
    rows += [(9, "web", "en", 1, "again")] * 40
    docs_df = with_conflicting_columns(make_df(spark, rows, SCHEMA)).repartition(3)
    assert_matches_reference_trees(
        build_manifest(docs_df, block_levels=block_levels), rows
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = (1, "web", "en", 2, "hi")
    manifest = build_manifest(make_df(spark, [row], SCHEMA))
    assert manifest.root == leaf_of(row)
    assert_rows(manifest.proofs().select("proof"), [([],)])
    empty_manifest = build_manifest(make_df(spark, [], SCHEMA))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert empty_manifest.proofs(make_df(spark, [row], SCHEMA)).isEmpty()
    assert_rows(
        empty_manifest.differences(make_df(spark, [row], SCHEMA)),
        [(1, leaf_of(row), 0, 1)],
    )


def test_saved_manifest_audits_modified_dataset(spark, output):
    rows = [(n, "web", "ab"[n % 2], n, f"text {n}") for n in range(5)] + [(None,) * 5]
    build_manifest(make_df(spark, rows, SCHEMA), keep=["source"]).save(output)
    manifest = Manifest.load(spark, output)
    assert_rows(manifest.subroots().drop("subroot"), [("a", 3), ("b", 2), (None, 1)])
    modified_rows = [
        (1, "web", "b", 1, "edited"),
        *rows[2:],
        rows[2],
        (9, "web", "a", 0, ""),
    ]
    intact = [(n, "intact") for n in (2, 2, 3, 4, None)]
    audit_df = manifest.audit(make_df(spark, modified_rows, SCHEMA))
    assert_rows(audit_df, [(0, "removed"), (1, "altered"), (9, "added"), *intact])


@pytest.mark.parametrize("is_hot", [False, True])
def test_append_matches_full_rebuild_and_reprocesses_only_affected_leaves(
    spark, output, request, monkeypatch, is_hot
):
    def make_rows(lang: str | None, ids) -> list[tuple]:
        return [(n, "web", lang, n, f"text {n}") for n in ids]

    # Per group: existing IDs, appended IDs, and the number of existing leaves that must be reprocessed.
    groups = {
        "after": (range(62), range(62, 70), 2),
        "full": (range(16), [16], 0),
        "within": (range(0, 40, 2), [17, 99], 12),
        "again": (range(8), [3, 3], 4),
        "lone": ([1], [2], 1),
        "still": (range(6), [], 0),
        "new": ([], range(5), 0),
        None: (range(5), [None], 5),
    }
    old_rows = [
        row for lang, (ids, _, _) in groups.items() for row in make_rows(lang, ids)
    ]
    new_rows = [
        row for lang, (_, ids, _) in groups.items() for row in make_rows(lang, ids)
    ]
    build_manifest(
        make_df(spark, old_rows, SCHEMA), keep=["source"], block_levels=2
    ).save(output)
    if is_hot:
        request.getfixturevalue("as_if_large")
    captured_dfs, original_grow = [], merkle._grow
    monkeypatch.setattr(
        merkle,
        "_grow",
        lambda *args: captured_dfs.append(args[0]) or original_grow(*args),
    )
    manifest = Manifest.load(spark, output).appended(
        with_conflicting_columns(make_df(spark, new_rows, SCHEMA))
    )
    assert_matches_reference_trees(manifest, old_rows + new_rows)
    assert captured_dfs[0].count() == len(new_rows) + sum(
        reprocessed for *_, reprocessed in groups.values()
    )


def test_append_with_empty_manifest_or_empty_batch(spark):
    row = (1, "web", "en", 2, "hi")
    empty_df = make_df(spark, [], SCHEMA)
    manifest = build_manifest(empty_df).appended(make_df(spark, [row], SCHEMA))
    assert manifest.root == manifest.appended(empty_df).root == leaf_of(row)


def test_proofs_for_requested_ids_match_unfiltered_proofs(spark, request):
    rows = [(n, "web", "en" if n % 9 else None, n, f"text {n}") for n in range(70)]
    rows += [
        (None,) * 5,
        (70, "web", "lone", 0, ""),
        (5, "web", "de", 1, "other"),
        rows[5],
    ]
    manifest = build_manifest(make_df(spark, rows, SCHEMA), block_levels=2)
    requested_ids = [None, 0, 5, 5, 69, 70, 999]
    expected = [
        row for row in manifest.proofs().collect() if row.entry.doc_id in requested_ids
    ]
    assert len(expected) == 7
    ids_df = with_conflicting_columns(
        make_df(spark, [(n,) for n in requested_ids], "doc_id long")
    )
    assert sorted(manifest.proofs(ids_df).collect(), key=str) == sorted(
        expected, key=str
    )
    request.getfixturevalue("as_if_large")
    assert sorted(manifest.proofs(ids_df).collect(), key=str) == sorted(
        expected, key=str
    )


def test_differences_count_duplicate_rows_and_duplicate_ids(spark):
    row_a = (1, "web", "en", 1, "a")
    row_b = (1, "web", "en", 1, "b")
    null_row = (None,) * 5
    duplicate_row = (2, "web", None, 0, "")
    rows = [row_a, row_b, null_row, duplicate_row, duplicate_row, duplicate_row]
    manifest = build_manifest(make_df(spark, rows, SCHEMA))
    assert manifest.differences(
        with_conflicting_columns(make_df(spark, rows[::-1], SCHEMA))
    ).isEmpty()
    modified_df = make_df(
        spark, [row_a, null_row, null_row, duplicate_row, duplicate_row], SCHEMA
    )
    counts_by_row = {row_b: (1, 0), null_row: (1, 2), duplicate_row: (3, 2)}
    expected = [
        (row[0], leaf_of(row), *counts) for row, counts in counts_by_row.items()
    ]
    assert_rows(manifest.differences(modified_df), expected)
