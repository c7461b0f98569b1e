"""Build a trie of shared conversation prefixes using range minimum queries over an LCP array.

Once conversations are sorted by their turns, those that share a prefix are contiguous. Each row
stores the number of leading turns it shares with the previous row (its longest common prefix, or
LCP). A sparse table over the LCPs gives both ends of every prefix's interval by binary search,
independently of other prefixes and without a stack. Node statistics are then range minima and sums.

Two levels of chunking keep rows and tasks small without affecting the result:

- Conversations are split into *pages* of a few turns for sorting, each starting with a digest of
  all earlier turns. A page overlaps the next by two turns, so it includes its nodes' children.
- The sorted pages are searched in *blocks*. An interval that reaches a block boundary is extended
  using a second sparse table over the per-block minima, and its partial results are merged.

Texts are hashed map-side, so only their 128-bit digests and lengths are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate, column, fence
from ledgerloom.llm.range_minima import SparseTable
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.running import (
    KeyedWindows,
    preceding_max,
    apply_per_key,
    row_number,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.scaling.staging import materialize, register_module_by_value

register_module_by_value(__name__)

_TOKEN_BYTES = 16
_SUM_COLUMNS = ("n_convs", "n_children", "n_ends", "forks", "saved_chars")


class PrefixTrie(NamedTuple):
    """Trie `nodes` and ranked `members`. A node's members span `first_rank` to `last_rank`."""

    nodes: DataFrame
    members: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    page_turns: int = 32,
    block_pages: int = 64,
) -> PrefixTrie:
    """Build a trie with one node per distinct turn prefix, rooted at the empty prefix (`depth` 0).

    A node is identified by its `depth` and its smallest member id, `conv_id`, and references its
    parent by `parent_conv_id`. It counts its members (`n_convs`), its children (`n_children`), the
    leaves in its subtree (`n_leaves`) and the members that end at it (`n_ends`). `ends_sha256` is
    the hash of those terminal members' ids, sorted ascending and comma-separated. `saved_chars` is
    what prefix sharing saves in the subtree: the length in code points of each node's last text,
    counted for all but one of that node's members.

    Ids may be integers or strings, and ids in `conversations` are included even if they have no
    turns. Turns are ordered by number, nulls first, with ties broken by a digest of role and text
    so that identical conversations sort identically. Duplicate rows count as separate turns, and a
    null role or text is treated as empty. Rows with a null id form one conversation, which is
    counted but left out of `conv_id` and `ends_sha256`. Texts and conversations may have any
    length. Other columns are ignored. Empty input gives no nodes, not even a root.

    `page_turns` and `block_pages` only affect performance. The block size grows with the square
    root of the page count, which also bounds the broadcast table of per-block minima.
    """
    if page_turns < 2 or block_pages < 1:
        raise ValueError("a page needs two turns, and a block one page")
    tokens = _tokenize_turns(turns, conversations, id_col, turn_col, role_col, text_col)
    pages = materialize(_paginate_tokens(tokens, page_turns))
    num_pages, max_page = pages.selectExpr("count(*)", "max(page)").first()
    ranked = _rank_pages(
        _with_prefix_digests(pages, page_turns) if max_page else pages, page_turns
    )
    ranked = materialize(
        ranked.selectExpr("*", f"rank div {max(block_pages, isqrt(num_pages))} block")
    )
    partial_nodes = materialize(
        _search_blocks(ranked, _with_suffix_sums(ranked, bool(max_page)), page_turns)
    )
    return PrefixTrie(
        _merge_partial_nodes(partial_nodes), ranked.selectExpr("rank", "id AS conv_id")
    )


def _tokenize_turns(
    turns: DataFrame,
    conversations: DataFrame | None,
    id_col: str,
    turn_col: str,
    *content_cols: str,
) -> DataFrame:
    """Return each turn's `token`, `chars` and `depth`, plus an all-zero root token at depth 0."""

    def add_depth(df: DataFrame, windows: KeyedWindows) -> DataFrame:
        return windows.running(df, ["turn", "token", "arrival"], depth=row_number())

    role, text = (
        F.coalesce(column(name).cast("string"), F.lit("")) for name in content_cols
    )
    serialized = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    hashed = turns.select(
        column(id_col).alias("id"),
        column(turn_col).alias("turn"),
        F.substring(F.sha2(serialized, 256), 1, 2 * _TOKEN_BYTES).alias("token"),
        F.length(text).alias("chars"),
        # Identical turns can go in any order; this tiebreaker lets multiple tasks number them.
        F.monotonically_increasing_id().alias("arrival"),
    )
    hashed = materialize(hashed)
    ids = hashed.select("id")
    if conversations is not None:
        ids = ids.union(conversations.select(column(id_col)))
    roots = ids.distinct().selectExpr("id", "0L", f"repeat('00', {_TOKEN_BYTES})", "0")
    numbered = apply_per_key(hashed, ["id"], add_depth, is_stored=True)
    return numbered.select("id", "depth", "token", "chars").union(roots)


def _paginate_tokens(tokens: DataFrame, page_turns: int) -> DataFrame:
    """Return one row per conversation `page`, with its concatenated tokens (`key`) and `chars`."""
    page_index = f"depth div {page_turns}"
    is_overlap = f"depth >= {page_turns} AND depth % {page_turns} < 2"
    exploded = tokens.selectExpr(
        "*", f"explode(sequence({page_index} - int({is_overlap}), {page_index})) page"
    )
    sorted_turns = "sort_array(collect_list(struct(depth, token, chars))) AS turns"
    return aggregate(exploded, ["id", "page"], sorted_turns).selectExpr(
        "id",
        "page",
        "unhex(array_join(turns.token, '')) AS key",
        "turns.chars AS chars",
        f"page > 0 OR size(turns) > {page_turns} AS is_of_several",
    )


def _with_prefix_digests(pages: DataFrame, page_turns: int) -> DataFrame:
    """Hash all earlier turns into the first token of every page after a conversation's first."""
    page_digest = f"sha2(concat(page, ':', hex(substr(key, 1, {page_turns * _TOKEN_BYTES}))), 256)"
    halves = {
        name: f"CAST(conv(substr({page_digest}, {start}, 16), 16, 10) AS decimal(20, 0))"
        for name, start in (("high", 1), ("low", 17))
    }
    sums = {name: running_sum(half) for name, half in halves.items()}
    preceding_sums = ", ".join(f"{name} - {half}" for name, half in halves.items())
    prefix_digest = f"sha2(concat_ws(':', page, {preceding_sums}, hex(substr(key, 1, {_TOKEN_BYTES}))), 256)"
    key = f"if(page = 0, key, overlay(key, substr(unhex({prefix_digest}), 1, {_TOKEN_BYTES}), 1))"
    multi_page = with_running_aggregates(
        pages.where("is_of_several"), ["id"], ["page"], **sums
    )
    return pages.where("NOT is_of_several").unionByName(
        multi_page.withColumn("key", F.expr(key)).drop(*halves)
    )


def _rank_pages(pages: DataFrame, page_turns: int) -> DataFrame:
    """Add each page's `rank`, `lcp`, characters `shared` with the previous page, and `fork`.

    `fork` is 1 if the two pages diverge at a node of this page. A tree has forks + 1 leaves.
    """
    ranked = with_running_aggregates(
        pages, [], ["key", "id"], rank=row_number(), prior=preceding_max("key")
    )
    token_range = f"n * {_TOKEN_BYTES} + 1, {_TOKEN_BYTES}"
    tokens_match = f"n < size(chars) AND substr(key, {token_range}) <=> substr(prior, {token_range})"
    lcp = f"int(array_position(transform(sequence(0, size(chars)), n -> {tokens_match}), false) - 1)"
    shared_lengths = f"slice(chars, 2, least(greatest(lcp - 1, 0), {page_turns}))"
    return fence(ranked.selectExpr("*", f"{lcp} AS lcp"), ["lcp"]).selectExpr(
        "* EXCEPT (key, prior, rank)",
        "rank - 1 AS rank",
        f"aggregate({shared_lengths}, 0L, (total, n) -> total + n) AS shared",
        f"if(lcp > least(page, 1) AND lcp * {_TOKEN_BYTES} < length(prior), 1L, 0L) AS fork",
    )


def _with_suffix_sums(ranked: DataFrame, has_multi_page: bool) -> DataFrame:
    """Add the sums of `shared` and `fork` over the later pages of the same conversation."""
    single_page = ranked.where("NOT is_of_several").selectExpr(
        "*", "0L later_shared", "0L later_forks"
    )
    if not has_multi_page:
        return single_page
    sums = {"later_shared": running_sum("shared"), "later_forks": running_sum("fork")}
    multi_page = with_running_aggregates(
        ranked.where("is_of_several"), ["id"], [F.desc("page")], **sums
    )
    exclusive_sums = {
        name: F.col(name) - F.col(total.value) for name, total in sums.items()
    }
    return single_page.unionByName(multi_page.withColumns(exclusive_sums))


def _search_blocks(ranked: DataFrame, pages: DataFrame, page_turns: int) -> DataFrame:
    """Apply `_search_block` to every block and return the partial nodes."""
    block_stats = aggregate(
        ranked, ["block"], "min(lcp) AS least", "min_by(lcp, rank) AS first"
    )
    block_stats = block_stats.toArrow().sort_by("block")
    broadcast_lcps = ranked.sparkSession.sparkContext.broadcast(
        (block_stats["least"].to_numpy(), np.append(block_stats["first"].to_numpy(), 0))
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block.sort_by("rank"), *broadcast_lcps.value, page_turns)

    id_fields = (
        f"{name} {dict(pages.dtypes)['id']}" for name in ("conv_id", "parent_conv_id")
    )
    long_fields = (
        f"{name} long"
        for name in ("depth", "home", "parent_home", "first_rank", *_SUM_COLUMNS)
    )
    schema = ", ".join([*id_fields, *long_fields, "ends string", "is_echo boolean"])
    return pages.groupBy("block").applyInArrow(search, schema)


def _search_block(
    pages: pa.Table, min_lcps: np.ndarray, first_lcps: np.ndarray, page_turns: int
) -> pa.Table:
    """Compute partial aggregates for each node that has members in this block.

    For a node that spans multiple blocks, `home` is the block where it starts. `is_echo` marks the
    head of a continuation page, which duplicates a node of the previous page and is only needed as
    a parent.
    """
    lcp, page, shared, fork = (
        pages[n].to_numpy() for n in ("lcp", "page", "shared", "fork")
    )
    block = pages["block"][0].as_py()
    ids = pages["id"].combine_chunks()
    lengths = pc.list_value_length(pages["chars"]).to_numpy()
    offsets = _prefix_sums(lengths)

    # Candidate nodes: each row's prefixes of `depth` + 1 tokens, shortest first.
    row = np.repeat(np.arange(len(pages)), lengths)
    depth = np.arange(len(row)) - offsets[row]
    lcp_table = SparseTable(lcp[1:])
    first = lcp_table.reach_left(row, depth + 1)
    last = lcp_table.reach_right(row, depth + 1)
    spans_previous = lcp[first] > depth
    spans_next = (last == len(pages) - 1) & (first_lcps[block + 1] > depth)
    start_block = np.where(spans_previous | spans_next, block, -1)
    start_block[spans_previous] = (
        SparseTable(min_lcps).reach_left(
            start_block[spans_previous], depth[spans_previous] + 1
        )
        - 1
    )

    id_order = pc.sort_indices(ids).to_numpy()
    min_id_row = id_order[SparseTable(np.argsort(id_order)).minimum(first, last + 1)]
    representative = offsets[first] + depth
    new_node_parents = representative[
        np.flatnonzero((lcp[row] <= depth) & (depth > 0)) - 1
    ]
    child_counts = np.bincount(new_node_parents, minlength=len(row))
    terminal_counts = np.bincount(representative[offsets[1:] - 1], minlength=len(row))

    is_duplicate = (depth == 0) & (page[row] > 0)
    node = np.flatnonzero(
        (row == first) & (depth <= page_turns) & (~is_duplicate | (start_block >= 0))
    )
    is_root = depth[node] == 0
    start = first[node]
    stop = last[node] + 1
    shared_start = start + ~spans_previous[node]
    char_sums = _prefix_sums(pc.list_flatten(pages["chars"]).to_numpy() * (depth > 0))
    ancestor_chars = char_sums[node] - char_sums[offsets[start]]

    def sum_per_node(page_values: np.ndarray, suffix_col: str) -> np.ndarray:
        page_sums = _prefix_sums(page_values)
        later_sums = _prefix_sums(pages[suffix_col].to_numpy())
        return (
            page_sums[stop]
            - page_sums[shared_start]
            + later_sums[stop]
            - later_sums[start]
        )

    return pa.table(
        {
            "conv_id": ids.take(min_id_row[node]),
            "parent_conv_id": ids.take(pa.array(min_id_row[node - 1], mask=is_root)),
            "depth": page[start] * page_turns + depth[node],
            "home": pa.array(start_block[node], mask=start_block[node] < 0),
            "parent_home": pa.array(
                start_block[node - 1], mask=is_root | (start_block[node - 1] < 0)
            ),
            "first_rank": pages["rank"].take(start),
            "n_convs": stop - start,
            "n_children": child_counts[node],
            "n_ends": terminal_counts[node],
            "forks": sum_per_node(fork, "later_forks"),
            "saved_chars": sum_per_node(shared, "later_shared")
            - (stop - shared_start) * ancestor_chars,
            "ends": _concat_id_runs(ids, start, terminal_counts[node]),
            "is_echo": is_duplicate[node],
        }
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _concat_id_runs(ids: pa.Array, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join each run of ids with commas. A node's terminal members sort first, ordered by id."""
    has_null_id = ids.is_null().to_numpy(zero_copy_only=False)[starts] & (counts > 0)
    starts = starts + has_null_id
    counts = counts - has_null_id
    offsets = _prefix_sums(counts)
    indices = np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
    runs = pa.LargeListArray.from_arrays(offsets, ids.take(indices).cast(pa.string()))
    return pc.binary_join(runs, ",")


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the nodes that span multiple blocks, and resolve their children's `parent_conv_id`."""
    keys = ["home", "depth"]
    multi_block = partial_nodes.where("home IS NOT NULL")
    min_exprs = (
        f"min({n}) AS {n}" for n in ("conv_id", "parent_home", "first_rank", "is_echo")
    )
    hashes = (
        multi_block.where("ends != ''")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "first_rank")
        .select(*keys, "ends")
        .mapInArrow(_hash_terminal_ids, "home long, depth long, ends_sha256 string")
    )
    totals = aggregate(
        multi_block,
        keys,
        *min_exprs,
        *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS),
    )
    merged = materialize(totals.join(hashes, keys, "left"))
    single_block = partial_nodes.where("home IS NULL").withColumn(
        "ends_sha256", F.sha2("ends", 256)
    )
    nodes = (
        single_block.drop("ends")
        .unionByName(merged, allowMissingColumns=True)
        .where("NOT is_echo")
    )
    parents = merged.selectExpr(
        "home AS parent_home", "depth + 1 depth", "conv_id AS parent_conv_id"
    )
    unresolved = nodes.where("parent_home IS NOT NULL").drop("parent_conv_id")
    resolved = lookup_join(unresolved, parents, ["parent_home", "depth"])
    return resolved.unionByName(nodes.where("parent_home IS NULL")).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "forks + 1 AS n_leaves",
        "saved_chars",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
        "n_ends",
        "first_rank",
        "first_rank + n_convs - 1 AS last_rank",
    )


def _hash_terminal_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each node's per-block id strings through SHA-256, as partial hashes can't be merged."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (start_block, depth), group in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        digest = sha256()
        for i, (_, _, terminal_ids) in enumerate(group):
            digest.update(b"," * (i > 0) + terminal_ids.as_buffer())
        node_key = {"home": [start_block], "depth": [depth]}
        yield pa.record_batch(node_key | {"ends_sha256": [digest.hexdigest()]})
