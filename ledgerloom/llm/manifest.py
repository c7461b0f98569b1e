"""Merkle tree manifest of a dataset, stored as a postorder append log.

Each row is a leaf. The leaves of each group form a binary tree, and the groups' subroots form a
top-level tree whose root hash covers the whole dataset. A parent is the SHA-256 of its children's
hex digests, and a trailing node with no sibling is hashed on its own.

Trees are built in tiers. Each aligned block of leaves is hashed independently, appending nodes as
they are completed, which yields postorder. The next tier does the same with the block roots. The
log needs no pointers: the complete subtrees before leaf m contain 2m - popcount(m) nodes, and a
node's offset from its last leaf equals its height. This closed form locates a proof's siblings.

Texts are hashed map-side and never shuffled. Each build step needs only one block regardless of
group size, and the leaves of a block share the upper part of their inclusion proofs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, aggregate, column, fence
from ledgerloom.scaling.joins import broadcast_if_small, lookup_join, salted_join
from ledgerloom.scaling.running import group_sum, row_number, with_running_aggregates
from ledgerloom.scaling.staging import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)
from ledgerloom.sources.store import Store

register_module_by_value(__name__)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCKS_PER_BATCH = 64
_PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<UTF-8 length>:<text>`, or `-` if null."""
    texts = [column(field).cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*(F.coalesce(text, F.lit("-")) for text in length_prefixed)), 256
    )


def compute_root_from_proof(
    leaf: ColumnOrName, proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. Only the original row reproduces the root."""
    return F.aggregate(
        column(proof),
        column(leaf),
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


@dataclass(frozen=True)
class _MerkleForest:
    """Postorder logs of a set of Merkle trees, stored in `segments` with one row per block.

    Each segment has its `tree`, that tree's number of `leaves`, its `tier` and `block`, its `width`
    (input count) and `height` (level count), the `entries` of its inputs, and its `nodes`.
    """

    segments: DataFrame
    tiers: int
    block_levels: int

    def roots(self) -> DataFrame:
        root_segments = self.segments.where(
            f"{_tier_input_count('tier + 1', self.block_levels)} = 1"
        )
        return root_segments.selectExpr(
            "tree", "leaves", "element_at(nodes, -1) AS digest"
        )

    def log(self) -> DataFrame:
        """Return one row per node, with its `position` in the full log of its tree."""
        level = f"tier * {self.block_levels} + up"
        max_index = "shiftright(width - 1, up)"
        index = f"shiftleft(block, {self.block_levels} - up) + n"
        return (
            self.segments.selectExpr(
                "*", "explode(sequence(least(tier, 1), height)) AS up"
            )
            .selectExpr("*", f"explode(sequence(0, {max_index})) AS n")
            .selectExpr(
                "tree",
                f"{_postorder_position(level, index, 'leaves')} AS position",
                f"{level} AS level",
                f"{_node_expr('up', 'n')} AS digest",
            )
        )

    def leaves(self) -> DataFrame:
        """Return each leaf's `tree`, `entry`, `index` and digest (`leaf`)."""
        leaf_entries = self.segments.where("tier = 0").selectExpr(
            "*", "posexplode(entries) (n, entry)"
        )
        index = f"shiftleft(block, {self.block_levels}) + n AS index"
        return leaf_entries.selectExpr(
            "tree", "entry", index, f"{_node_expr('0', 'n')} AS leaf"
        )

    def paths(
        self, upper_proofs: DataFrame | None = None, requested: DataFrame | None = None
    ) -> DataFrame:
        """Return each leaf's `entry`, `index`, digest (`leaf`), tree `subroot` and `proof`.

        `upper_proofs` holds the `proof` that continues from the root of each `tree`. If `requested`
        gives the `tree` and `index` of specific leaves, only the segments on their paths to the
        root are expanded.
        """
        paths = self.roots().selectExpr("tree", "0L AS index", "digest AS subroot")
        if upper_proofs is None:
            paths = paths.selectExpr("*", f"CAST(array() AS {_PROOF_TYPE}) AS proof")
        else:
            paths = paths.join(upper_proofs.hint("merge"), "tree")
        steps = ", ".join(_proof_step_expr(level) for level in range(self.block_levels))
        num_partitions = get_shuffle_partitions(self.segments.sparkSession)
        for tier in reversed(range(self.tiers)):
            blocks = paths.selectExpr("tree", "index AS block", "subroot", "proof")
            # A tree that ends below this tier has no segment in it, and passes through unchanged.
            segments = self.segments.where(f"tier = {tier}")
            if requested is not None:
                block = f"shiftright(index, {min((tier + 1) * self.block_levels, 63)}) AS block"
                path_blocks = broadcast_if_small(
                    requested.selectExpr("tree", block).distinct()
                )
                blocks = blocks.join(path_blocks, ["tree", "block"], "left_semi")
                segments = segments.join(path_blocks, ["tree", "block"], "left_semi")
            segments = segments.repartition(num_partitions, "tree", "block")
            paths = (
                blocks.join(segments.hint("merge"), ["tree", "block"], "left")
                .selectExpr("*", "posexplode_outer(entries) AS (n, entry)")
                .selectExpr(
                    "tree",
                    "entry",
                    f"shiftleft(block, {self.block_levels}) + nvl(n, 0) AS index",
                    f"{_node_expr('0', 'n')} AS leaf",
                    "subroot",
                    f"concat(slice(array({steps}), 1, nvl(height, 0)), proof) AS proof",
                )
            )
        if requested is not None:
            paths = paths.join(
                broadcast_if_small(requested), ["tree", "index"], "left_semi"
            )
        return fence(paths, ["leaf", "proof"])

    def extended(self, new_leaves: DataFrame, id_col: str) -> _MerkleForest:
        """Return the forest with leaves added, reusing full blocks before a tree's first new leaf."""

        def sort_key(entry: str, digest: str) -> Column:
            return F.struct(
                F.expr(entry)[id_col].alias("id"), F.expr(digest).alias("digest")
            )

        first_new = F.min(sort_key("entry", "digest")).alias("first_new")
        new_leaf_stats = materialize(
            aggregate(new_leaves, ["tree"], "count(*) AS added", first_new)
        )
        is_full = F.col("width") == 2**self.block_levels
        precedes_new = sort_key(
            "element_at(entries, -1)", _node_expr("0", "width - 1")
        ) <= F.col("first_new")
        is_reusable = F.isnull("added") | is_full & precedes_new
        leaf_segments = lookup_join(
            self.segments.where("tier = 0"), new_leaf_stats, ["tree"], "left"
        )
        reused = leaf_segments.where(is_reusable).withColumn(
            "leaves", F.expr("leaves + zeroifnull(added)")
        )
        reused = materialize(reused.drop("tier", "added", "first_new"))

        to_rebuild = _MerkleForest(
            leaf_segments.where(~is_reusable), 1, self.block_levels
        ).leaves()
        # Existing leaves keep their order and sort before identical new ones.
        to_rebuild = to_rebuild.selectExpr(
            "tree", "entry", "leaf AS digest", f"index - {2**62} AS arrival"
        )
        indexed = _index_leaves(
            materialize(to_rebuild.unionByName(new_leaves)), _leaf_order(id_col)
        )
        offsets = materialize(aggregate(reused, ["tree"], "sum(width) AS skipped"))
        shifted_cols = {
            name: F.expr(f"{name} + zeroifnull(skipped)")
            for name in ("index", "leaves")
        }
        inputs = lookup_join(indexed, offsets, ["tree"], "left").withColumns(
            shifted_cols
        )
        return _grow(inputs, self.block_levels, reused)


@dataclass(frozen=True)
class Manifest:
    """The result of `build_manifest`. `root` is None for an empty dataset."""

    root: str | None
    fields: tuple[str, ...]
    group_col: str
    _rows: _MerkleForest
    _groups: _MerkleForest

    def appended(self, rows: DataFrame) -> Manifest:
        """Return a manifest with `rows` added, identical to a full rebuild with `build_manifest`.

        The original texts are not needed. If the new ids sort after a group's existing ids, only
        its last block and the tiers above the block roots are rebuilt. A smaller id also rebuilds
        every block from its position onward. `rows` must contain the `keep` columns under their
        stored names. A row already in the manifest gets another leaf, and empty input is a no-op.
        """
        id_col, *keep = self._entry_names
        new_leaves = _build_leaves(rows, self.fields, id_col, self.group_col, keep)
        return _finalize_manifest(
            self._rows.extended(new_leaves, id_col), self.fields, self.group_col
        )

    def subroots(self) -> DataFrame:
        """Return each `group` with its number of `leaves` and its `subroot`."""
        return self._rows.roots().selectExpr(
            "tree.group", "leaves", "digest AS subroot"
        )

    def log(self) -> DataFrame:
        """Return each node's `position`, `level` and `digest` in its `group` or top-level log."""
        group_logs = self._rows.log().selectExpr(
            "false AS is_top", "tree.group", "* EXCEPT (tree)"
        )
        top_log = self._groups.log().selectExpr("true AS is_top", "* EXCEPT (tree)")
        return group_logs.unionByName(top_log, allowMissingColumns=True)

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return each row's `entry`, `group`, in-group `index`, `leaf`, `subroot`, `root` and `proof`.

        The entry holds the row's id and `keep` columns. A proof has one step per level up to the
        root, with the sibling digest in `before` or `after`. The other field is empty, and both are
        empty if there is no sibling.

        If `ids` is given, using the original id column name, only the matching rows get proofs and
        only their blocks are shuffled. Matching is null-safe, requested ids are deduplicated, and
        ids that are not in the manifest produce no row.
        """
        requested = None
        if ids is not None:
            requested_keys = materialize(
                ids.select(self._key(column(self._id_col))).distinct()
            )
            leaves = self._rows.leaves().select("*", self._key())
            matched = leaves.join(
                broadcast_if_small(requested_keys), "key", "left_semi"
            )
            requested = materialize(matched.select("tree", "index"))
        upper_proofs = self._groups.paths().selectExpr("entry AS tree", "proof")
        root = F.lit(self.root).cast("string").alias("root")
        paths = self._rows.paths(upper_proofs, requested)
        return paths.select(
            "entry", "tree.group", "index", "leaf", "subroot", root, "proof"
        )

    def audit(self, rows: DataFrame) -> DataFrame:
        """Verify `rows` against the manifest, returning `id` and `status` per row and missing id.

        A row is `intact` if its leaf has a valid proof, `altered` if only its id is in the
        manifest, and `added` otherwise. An id missing from `rows` is `removed`. Duplicates of an
        intact row are also intact; use `differences` to count them.
        """
        proofs = self.proofs().select("*", self._key())
        verified = proofs.select(
            "key",
            "leaf",
            (compute_root_from_proof("leaf") == F.col("root")).alias("holds"),
        )
        leaves = materialize(
            aggregate(verified, ["key", "leaf"], "every(holds) AS holds")
        )
        ids = aggregate(leaves, ["key"], "true AS is_listed")
        key = self._key(column(self._id_col))
        actual = materialize(rows.select(key, leaf_digest(self.fields).alias("leaf")))
        with_id_match = materialize(
            salted_join(actual, ids.hint("merge"), ["key"], "left")
        )
        statuses = salted_join(
            with_id_match, leaves.hint("merge"), ["key", "leaf"], "left"
        ).selectExpr(
            "key.id", "if(holds, 'intact', if(is_listed, 'altered', 'added')) AS status"
        )
        missing_ids = ids.join(
            actual.select("key").distinct().hint("merge"), "key", "left_anti"
        )
        return statuses.union(missing_ids.selectExpr("key.id", "'removed'"))

    def differences(self, rows: DataFrame) -> DataFrame:
        """Return each `id` and `leaf` whose count in `rows` (`found`) differs from its `listed` count.

        An empty result means `rows` matches the manifest exactly, ignoring order. This also detects
        a row that was duplicated, or dropped while another with the same id remained. It trusts the
        stored leaves without verifying proofs, and needs a single shuffle of counts.
        """
        expected = self._rows.leaves().select(
            self._key(), "leaf", F.lit(True).alias("is_listed")
        )
        actual = rows.select(
            self._key(column(self._id_col)), leaf_digest(self.fields), F.lit(False)
        )
        count_exprs = (
            "count_if(is_listed) AS listed",
            "count_if(NOT is_listed) AS found",
        )
        counts = aggregate(expected.union(actual), ["key", "leaf"], *count_exprs)
        return counts.where("listed != found").select(
            "key.id", "leaf", "listed", "found"
        )

    def save(self, path: str) -> None:
        """Write the manifest to `path` in a single commit, overwriting any existing manifest."""
        spark = self._rows.segments.sparkSession
        metadata = spark.range(1).select(
            F.lit(self.root).cast("string").alias("root"),
            F.lit(list(self.fields)).alias("fields"),
            F.lit(self.group_col).alias("group_col"),
            F.lit([self._rows.tiers, self._groups.tiers]).alias("tiers"),
            F.lit(self._rows.block_levels).alias("block_levels"),
        )
        with Store(spark, path).commit() as txn:
            txn.replace("head", metadata)
            txn.replace("rows", self._rows.segments, partition_by=["tier"])
            txn.replace("groups", self._groups.segments)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the manifest most recently saved to `path`."""
        store = Store(spark, path)
        root, fields, group_col, tiers, block_levels = store.read("head").first()
        logs = zip(map(store.read, ("rows", "groups")), tiers)
        return cls(
            root,
            tuple(fields),
            group_col,
            *(_MerkleForest(*log, block_levels) for log in logs),
        )

    @property
    def _entry_names(self) -> list[str]:
        return self._rows.segments.schema["entries"].dataType.elementType.names

    @property
    def _id_col(self) -> str:
        return self._entry_names[0]

    def _key(self, row_id: Column | None = None) -> Column:
        """Wrap an id (by default the `entry` id) in a struct to make a null-safe join key."""
        row_id = F.col("entry")[self._id_col] if row_id is None else row_id
        return F.struct(row_id.alias("id")).alias("key")


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    id_col: str = "doc_id",
    group_col: str = "lang",
    keep: Sequence[ColumnOrName] = (),
    block_levels: int = 8,
) -> Manifest:
    """Build a Merkle manifest over the `fields` of all rows, storing `keep` columns with each id.

    Leaves are sorted by id within each group, and subroots by group. Nulls sort first in both, and
    strings sort by their UTF-8 bytes. Ties on id are broken by leaf digest, and duplicate rows each
    get a leaf. A single leaf is its group's subroot, and a single subroot is the root. Null and
    empty strings hash differently, and texts are never truncated. Other columns are ignored, and
    empty input has no root. The block size, `2 ** block_levels`, does not affect the result.
    """
    if not fields or not 1 <= block_levels <= 16:
        raise ValueError("a manifest needs a field, and block_levels from 1 to 16")
    leaves = _index_leaves(
        _build_leaves(rows, fields, id_col, group_col, keep), _leaf_order(id_col)
    )
    return _finalize_manifest(_grow(leaves, block_levels), fields, group_col)


def _build_leaves(
    rows: DataFrame,
    fields: Sequence[str],
    id_col: str,
    group_col: str,
    keep: Sequence[ColumnOrName],
) -> DataFrame:
    leaves = rows.select(
        F.struct(column(group_col).alias("group")).alias("tree"),
        F.struct(column(id_col), *map(column, keep)).alias("entry"),
        leaf_digest(fields).alias("digest"),
        # Identical leaves can be in any order; this tiebreaker spreads their numbering over tasks.
        F.monotonically_increasing_id().alias("arrival"),
    )
    return materialize(leaves)


def _leaf_order(id_col: str) -> list[Column | str]:
    return [F.col("entry")[id_col], "digest", "arrival"]


def _finalize_manifest(
    group_trees: _MerkleForest, fields: Sequence[str], group_col: str
) -> Manifest:
    """Build the top-level tree over the groups' subroots and return the manifest."""
    subroots = group_trees.roots().selectExpr("0 AS tree", "tree AS entry", "digest")
    top_tree = _grow(_index_leaves(subroots, ["entry"]), group_trees.block_levels)
    root = top_tree.roots().agg(F.max("digest")).first()[0]
    return Manifest(root, tuple(fields), group_col, group_trees, top_tree)


def _postorder_position(level: str, index: str, leaves: str) -> str:
    """Return SQL for a node's position in the postorder log of a tree with the given leaf count."""
    last_leaf = f"(least(shiftleft(bigint({index}) + 1, {level}), {leaves}) - 1)"
    return f"(2 * {last_leaf} - bit_count({last_leaf}) + {level})"


def _node_expr(level: str, index: str) -> str:
    return f"get(nodes, int({_postorder_position(level, index, 'width')}))"


def _proof_step_expr(level: int) -> str:
    """Return SQL for the sibling, if any, of the ancestor at `level` of a segment's input `n`."""
    sibling_index = f"(shiftright(n, {level}) ^ 1)"
    sibling = f"if(shiftleft({sibling_index}, {level}) < width, {_node_expr(str(level), sibling_index)}, '')"
    return (
        f"named_struct('before', if({sibling_index} % 2 = 0, {sibling}, ''), "
        f"'after', if({sibling_index} % 2 = 1, {sibling}, ''))"
    )


def _tier_input_count(tier: str, block_levels: int) -> str:
    """Return SQL for the number of input nodes a tree has at the given tier."""
    return f"(shiftright(leaves - 1, least(({tier}) * {block_levels}, 63)) + 1)"


def _index_leaves(leaves: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each leaf's 0-based `index` within its tree and the tree's total number of `leaves`."""
    numbered = with_running_aggregates(
        leaves, ["tree"], order_by, index=row_number(), leaves=group_sum("1L")
    )
    return numbered.selectExpr(
        "tree", "leaves", "index - 1 AS index", "digest", "entry"
    )


def _grow(
    inputs: DataFrame, block_levels: int, finished: DataFrame | None = None
) -> _MerkleForest:
    """Build each `tree` bottom-up from its indexed leaves, one tier at a time.

    `finished` holds prebuilt tier-0 segments, whose leaves must not be included in `inputs`.
    """
    tiers = []
    while not tiers or not inputs.isEmpty():
        blocks = aggregate(
            inputs,
            ["tree", "leaves", f"shiftright(index, {block_levels}) AS block"],
            "array_sort(collect_list(struct(index, digest, entry)), "
            "(a, b) -> int(a.index - b.index)) AS inputs",
        )
        input_count = _tier_input_count(str(len(tiers)), block_levels)
        block_inputs = blocks.selectExpr(
            "* EXCEPT (inputs)",
            "size(inputs) AS width",
            f"if({input_count} = 1, 0, least(length(bin({input_count} - 1)), {block_levels})) AS height",
            "inputs.entry AS entries",
            "inputs.digest AS nodes",
        )
        segments = materialize(
            block_inputs.mapInArrow(_build_block_logs, block_inputs.schema.toNullable())
        )
        if finished is not None and not tiers:
            segments = segments.unionByName(finished)
        tiers.append(segments.withColumn("tier", F.lit(len(tiers))))
        non_root_segments = tiers[-1].where(
            f"{_tier_input_count('tier + 1', block_levels)} > 1"
        )
        inputs = non_root_segments.selectExpr(
            "tree",
            "leaves",
            "block AS index",
            "element_at(nodes, -1) AS digest",
            "entries[0] AS entry",
        )
    return _MerkleForest(reduce(DataFrame.union, tiers), len(tiers), block_levels)


def _build_block_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the input digests in each block's `nodes` with the block's full postorder log."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCKS_PER_BATCH):
            blocks = batch.slice(start, _BLOCKS_PER_BATCH)
            logs = map(
                _build_postorder_log,
                blocks["nodes"].to_pylist(),
                blocks["height"].to_pylist(),
            )
            nodes = pa.array(logs, pa.list_(pa.string()))
            yield blocks.drop_columns("nodes").append_column("nodes", nodes)


def _build_postorder_log(inputs: list[str], height: int) -> list[str]:
    """Return the digests of the Merkle tree over `inputs` in postorder, up to `height`."""
    log = []
    for i, node in enumerate(inputs):
        log.append(node)
        for level in range(height):
            is_right = i >> level & 1
            if not is_right and i < len(inputs) - 1:
                break
            last_left_leaf = (i >> level << level) - 1
            left = (
                log[2 * last_left_leaf - last_left_leaf.bit_count() + level]
                if is_right
                else ""
            )
            log.append(sha256((left + log[-1]).encode()).hexdigest())
    return log
