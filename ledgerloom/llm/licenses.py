"""License scanning by diagonal voting, using only built-in Spark functions.

Every word k-gram of a document is hashed and joined to an index of template k-grams. Each hit
votes for its diagonal: its position in the document minus its offset in the template. A verbatim
notice puts all its votes on one diagonal, while an inserted or deleted word shifts the remaining
votes to an adjacent one, so nearby diagonals are merged into bands. Bands with enough votes are
then verified: hits are merged into runs of matching words, and the best chain of runs is computed
from each starting run.

The corpus is tokenized once, and only hits are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate, column, fence
from ledgerloom.llm.license_templates import STANDARD_TEMPLATES, Template
from ledgerloom.llm.records import text_key
from ledgerloom.scaling.joins import salted_join
from ledgerloom.scaling.staging import materialize

# Word separators, applied after lowercasing A-Z: every non-alphanumeric ASCII character.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The k-gram index is broadcast if the templates total at most this size, and shuffled otherwise.
BROADCAST_TEMPLATE_CHARS = 4 * 2**20

_EPSILON = 1e-9

# The minimum number of shared words in a match, and the maximum number of words it can span.
_MIN_MATCHED_WORDS = f"(template.length * template.min_similarity - {_EPSILON})"
_MAX_SPAN_WORDS = f"(template.length / template.min_similarity + {_EPSILON})"
_BAND_PARTITION = "PARTITION BY key, template, band"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    *,
    gram_words: int = 3,
    max_drift: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its `n_words`, and the sorted `spans` that match a license template.

    A span has a zero-based `first_word` and `last_word`, the index of its `template` in
    `templates`, that template's `label`, and a `similarity`. Similarity is the number of words that
    span and template share in order, in runs of at least `gram_words`, divided by the length of the
    longer of the two. A template shorter than `gram_words` is a single run. Up to `max_drift`
    consecutive words may be inserted or deleted, subject to the template's `min_similarity`. Every
    verbatim occurrence of a template is reported, including overlapping ones. Among other
    overlapping spans of the same template, only the best is kept.

    Words are runs of digits, ASCII letters of either case and non-ASCII characters. Null text is
    treated as empty. Texts are never truncated, and a task needs about 100 bytes per word. Null ids
    are treated like any other id, and duplicate rows are preserved. Other columns are ignored, and
    empty input gives empty output.
    """
    template_index = _build_template_index(docs.sparkSession, templates, gram_words)
    gram_sizes = sorted(
        size for (size,) in template_index.select("k").distinct().collect()
    ) or [gram_words]
    can_broadcast = (
        sum(len(template.text) for template in templates) <= BROADCAST_TEMPLATE_CHARS
    )
    template_index = (
        F.broadcast(template_index) if can_broadcast else template_index.hint("merge")
    )

    tokenized_docs = docs.select(
        text_key(id_col, text_col), _tokenize(column(text_col)).alias("words")
    )
    hits = materialize(_find_kgram_hits(tokenized_docs, template_index, gram_sizes))
    bands = _find_candidate_bands(hits.where("position >= 0"), max_drift)
    spans = _resolve_overlaps(_find_best_chains(_find_matching_runs(bands, max_drift)))
    spans_by_doc = aggregate(spans, ["key"], "sort_array(collect_list(span)) AS spans")
    word_counts = hits.where("position < 0").select("key", "n_words")
    return salted_join(word_counts, spans_by_doc.hint("merge"), ["key"], "left").select(
        F.col("key.id").alias(id_col),
        "n_words",
        F.expr("coalesce(spans, array()) AS spans"),
    )


def _tokenize(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    # `lower` is much faster, but would also change non-ASCII letters.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _run(size: int, start: str) -> str:
    return ", ".join(f"get(words, {start} + {i})" for i in range(size))


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Return one row per template k-gram, with its hash (`gram`), `offset` and `expected` words."""
    if gram_words < 1 or not all(
        0 < template.min_similarity <= 1 for template in templates
    ):
        raise ValueError(
            "gram_words must be positive, and similarities above 0 and at most 1"
        )
    field_types = {
        "number": pa.int32(),
        "label": pa.string(),
        "text": pa.string(),
        "min_similarity": pa.float64(),
    }
    rows = [{"number": i, **template._asdict()} for i, template in enumerate(templates)]
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(field_types)))
        .withColumn("words", _tokenize(F.col("text")))
        .where("size(words) > 0")
        .selectExpr("*", f"least(size(words), {gram_words}) AS k")
        .selectExpr("*", "explode(sequence(0, size(words) - k)) AS offset")
        .selectExpr(
            # Out-of-range words are null, and nulls do not affect the hash.
            f"xxhash64({_run(gram_words, 'offset')}) AS gram",
            "k",
            "offset",
            "slice(words, offset + 1, k) AS expected",
            "struct(number, label, k, size(words) AS length, min_similarity) AS template",
        )
    )


def _find_kgram_hits(
    tokenized_docs: DataFrame, template_index: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Find exact k-gram matches, plus a sentinel row at -1 with each document's word count."""
    hashes = ", ".join(f"xxhash64({_run(size, 'position')})" for size in gram_sizes)
    last_position = f"size(words) - {gram_sizes[0]}"
    kgrams = (
        fence(tokenized_docs, ["key", "words"])
        .selectExpr(
            "*", f"explode(sequence(-1, greatest({last_position}, -1))) AS position"
        )
        .selectExpr(
            "*",
            f"posexplode(if(position < 0, array(xxhash64(key)), array({hashes}))) AS (which, gram)",
        )
        .selectExpr(
            "key",
            "bigint(size(words)) AS n_words",
            "position",
            "gram",
            f"get(array({', '.join(map(str, gram_sizes))}), which) AS size",
            f"slice(words, greatest(position, 0) + 1, {gram_sizes[-1]}) AS written",
        )
    )
    return (
        kgrams.join(template_index, "gram", "left")
        .where("position < 0 OR k IS NOT NULL")
        .transform(fence, ["written"])
        .where("position < 0 OR size = k AND slice(written, 1, k) = expected")
        .select("key", "n_words", "position", "template", "offset")
    )


def _find_candidate_bands(hits: DataFrame, max_drift: int) -> DataFrame:
    """Return each diagonal and its `votes`, keeping only bands with enough votes for a match."""
    diagonals = aggregate(
        hits,
        ["key", "template", "position - offset AS diagonal"],
        "sort_array(collect_set(offset)) AS votes",
    ).repartition("key")
    diagonal_window = "OVER (PARTITION BY key, template ORDER BY diagonal)"
    max_gap = f"least(floor({_MAX_SPAN_WORDS}) - template.length, {max_drift})"
    return (
        diagonals.selectExpr(
            "*", f"diagonal - lag(diagonal) {diagonal_window} > {max_gap} AS is_apart"
        )
        .selectExpr("*", f"count_if(is_apart) {diagonal_window} AS band")
        .selectExpr("*", f"sum(size(votes)) OVER ({_BAND_PARTITION}) AS band_votes")
        .where(f"band_votes * template.k >= {_MIN_MATCHED_WORDS}")
    )


def _find_matching_runs(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Return each contiguous `run` of matching words, with its `length` and end in both texts.

    Long templates repeat their own phrases, so a match produces thousands of redundant runs, each
    contained in a longer run on a distant diagonal. These are dropped, since the longer run already
    covers their words.
    """
    first_offsets = "filter(votes, (vote, n) -> NOT get(votes, n - 1) <=> vote - 1)"
    last_offsets = "filter(votes, (vote, n) -> NOT get(votes, n + 1) <=> vote + 1)"
    run_expr = """struct(diagonal + last + template.k AS stop, last - first + template.k AS length,
        last + template.k AS template_stop)"""
    is_redundant = f"""cover.length > run.length
        AND abs(cover.stop - cover.template_stop - diagonal) > {max_drift}"""
    return (
        diagonals.selectExpr(
            "*",
            f"zip_with({first_offsets}, {last_offsets}, (first, last) -> {run_expr}) AS runs",
        )
        .withColumn("run", F.explode("runs"))
        .selectExpr(
            "key",
            "template",
            "band",
            "diagonal",
            "run",
            "run.stop - run.length AS start",
        )
        .selectExpr("*", f"max(run) OVER ({_BAND_PARTITION} ORDER BY start) AS cover")
        .where(f"NOT ({is_redundant})")
    )


def _find_best_chains(runs: DataFrame) -> DataFrame:
    """Return the most similar `span` starting at each run, if it meets the minimum similarity.

    Later runs are processed in order of end position. Each extends the chain that gives it the
    highest shared word count, adding only the words that are new in both texts.
    """
    lookahead_window = f"OVER ({_BAND_PARTITION} ORDER BY start / {_MAX_SPAN_WORDS} RANGE BETWEEN CURRENT ROW AND 1 FOLLOWING)"
    template_segments = (
        "array_distinct(transform(near, r -> struct(r.template_stop, r.length)))"
    )
    gain = "least(next.length, next.stop - chain.stop, next.template_stop - chain.template_stop)"
    best_chain = f"""aggregate(
        filter(sort_array(near), next -> next.stop > run.stop),
        array(struct(run.stop, run.template_stop, run.length AS shared)),
        (chains, next) -> array_append(chains, struct(next.stop, next.template_stop,
            array_max(transform(chains, chain -> if({gain} > 0, chain.shared + {gain}, NULL)))
                AS shared)),
        chains -> array_max(transform(chains, chain -> struct(
            chain.shared / greatest(template.length, chain.stop - start) AS similarity,
            -chain.stop AS earliness))))"""
    span_expr = """struct(start AS first_word, -best.earliness - 1 AS last_word,
        template.number AS template, template.label, best.similarity)"""
    return (
        runs.selectExpr("*", f"collect_list(run) {lookahead_window} AS near")
        .where(
            f"template.length - run.template_stop + run.length >= {_MIN_MATCHED_WORDS}"
        )
        .where(
            f"aggregate({template_segments}, 0, (words, piece) -> words + piece.length) >= {_MIN_MATCHED_WORDS}"
        )
        .selectExpr("key", "template", "start", f"explode(array({best_chain})) AS best")
        .where(f"best.similarity + {_EPSILON} >= template.min_similarity")
        .selectExpr("key", "template", f"{span_expr} AS span")
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Drop non-verbatim spans that overlap a more similar one. Ties go to the later start."""
    neighbour_window = f"""OVER (PARTITION BY key, template ORDER BY span.first_word / {_MAX_SPAN_WORDS}
        RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""
    is_better_overlap = """other.first_word <= span.last_word AND other.last_word >= span.first_word
        AND (other.similarity, other.first_word) > (span.similarity, span.first_word)"""
    return spans.selectExpr(
        "key", "span", f"collect_list(span) {neighbour_window} AS others"
    ).where(f"span.similarity = 1 OR NOT exists(others, other -> {is_better_overlap})")
