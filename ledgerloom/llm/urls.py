"""URL allowlist and blocklist filtering using a trie of reversed host labels and path segments.

The rule for `example.com` and `/en/` is stored under com, example, /, en. A single traversal of a
URL's labels and segments finds every matching rule, so the cost per URL is independent of the
number of rules. The trie is broadcast, so pages are matched map-side without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, column
from ledgerloom.llm.records import pack_columns
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.staging import materialize, register_module_by_value

ALLOW, BLOCK = "allow", "block"

# Maximum characters per broadcast trie. Larger rule lists are split into chunks, each applied in
# turn to the distinct (host, path) pairs; pages are then shuffled once to join the verdicts back.
MAX_TRIE_CHARS = 4 * 2**20

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_MATCH_FIELDS = {
    "length": pa.int32(),
    "host_length": pa.int32(),
    "verdict": pa.string(),
    "rule": pa.string(),
}

register_module_by_value(__name__)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: ColumnOrName, bare: bool = False) -> Column:
    """Extract the host: the text after the first `://`, up to `/`, `?` or `#`.

    ASCII letters are lowercased, and the result is empty if there is no host. `bare` also strips
    the user info, port and trailing dot, which could otherwise be used to bypass a rule.
    """
    host = F.regexp_extract(F.coalesce(column(url), F.lit("")), r"://([^/?#]*)", 1)
    if bare:
        host = F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the raw path after the host, up to `?` or `#`, or an empty string if it has none."""
    return F.regexp_extract(
        F.coalesce(column(url), F.lit("")), r"://[^/?#]*([^?#]*)", 1
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    *,
    default: str = ALLOW,
    bare_hosts: bool = True,
    trie_chars: int = MAX_TRIE_CHARS,
    url_col: str = "url",
) -> DataFrame:
    """Match each URL against `rules` and add `host`, `path`, `rule` and `verdict` columns.

    The longest matching rule (host plus path) wins. Ties go to the longer host, then to block over
    allow. If no rule matches, or the URL is null, empty or lacks `://`, `rule` is null and the
    verdict is `default`. See `url_host` for the effect of `bare_hosts`.

    Rows are evaluated independently of their other columns, duplicates are preserved, and empty
    input gives empty output. URLs are never truncated. Existing columns with any of the four
    output names are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    rows = pack_columns(
        pages,
        url_host(url_col, bare_hosts).alias("host"),
        url_path(url_col).alias("path"),
    )
    chunks = _chunk_rules(rules, trie_chars)
    first, second = next(chunks), next(chunks, None)
    if second is None:
        rows = rows.withColumn("best", _best_match(pages.sparkSession, first))
    else:
        matched = _match_in_passes(
            rows.select("host", "path"), chain([first, second], chunks)
        )
        rows = salted_join(rows, matched.hint("merge"), ["host", "path"], "left")
    passthrough_cols = [
        name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _chunk_rules(rules: Iterable[UrlRule], trie_chars: int) -> Iterator[list[UrlRule]]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    chunk, chunk_chars = [], 0
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"not a verdict, a host and a path: {verdict!r}, {host!r}, {path!r}"
            )
        if chunk and chunk_chars + len(host + path) > trie_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append(UrlRule(verdict, host.translate(lowercase_table), path))
        chunk_chars += len(host + path)
    yield chunk


def _match_in_passes(urls: DataFrame, chunks: Iterable[Sequence[UrlRule]]) -> DataFrame:
    """Return the distinct (host, path) pairs that match a rule, each with its `best` match.

    Chunks are applied sequentially, so executors hold only one trie at a time.
    """
    matched = urls.distinct().withColumn("best", F.lit(None))
    for chunk in chunks:
        best = F.greatest("best", _best_match(urls.sparkSession, chunk))
        matched = materialize(matched.withColumn("best", best))
    return matched.where("best IS NOT NULL")


def _best_match(spark: SparkSession, rules: Sequence[UrlRule]) -> Column:
    """Return the best rule for each row's `host` and `path` as a struct ordered by precedence."""
    broadcast_trie = spark.sparkContext.broadcast(_build_trie(rules))

    @F.arrow_udf("length int, host_length int, verdict string, rule string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best = [
            max(_iter_matching_rules(*broadcast_trie.value, *url), default=None)
            for url in urls
        ]
        return pa.array(best, pa.struct(_MATCH_FIELDS))

    return find_best_rule(F.make_valid_utf8("host"), F.make_valid_utf8("path"))


def _build_trie(rules: Sequence[UrlRule]) -> tuple[dict, dict]:
    """Build the trie as two flat dicts, so it can be pickled regardless of depth.

    Nodes are integer IDs and the root is 0. `children` maps (node, label or segment) to a child
    node, with a "/" edge separating a host from its paths. `rules_by_node` indexes each node's
    rules by the length and text of the part after their last slash, which is prefix-matched
    against the URL's next segment.
    """
    children, rules_by_node = {}, {}
    for verdict, host, path in rules:
        *segments, prefix = path.split("/")
        node = 0
        for edge in (*reversed(host.split(".")), "/", *segments):
            node = children.setdefault((node, edge), len(children) + 1)
        by_prefix = rules_by_node.setdefault(node, {}).setdefault(len(prefix), {})
        match = (len(host + path), len(host), verdict, host + path)
        by_prefix[prefix] = max(match, by_prefix.get(prefix, match))
    return children, rules_by_node


def _iter_matching_rules(
    children: dict, rules_by_node: dict, host: str, path: str
) -> Iterator[tuple]:
    host_node, segments = 0, path.split("/")
    for label in reversed(host.split(".")):
        host_node = children.get((host_node, label))
        if host_node is None:
            return
        node = children.get((host_node, "/"))
        for segment in segments:
            if node is None:
                break
            for length, by_prefix in rules_by_node.get(node, {}).items():
                if match := by_prefix.get(segment[:length]):
                    yield match
            node = children.get((node, segment))
