"""Queries that run each operator over a full input table with production settings.

Tables are read from `<folder>/<name>.parquet`:

- `documents` (doc_id, text, lang, source)
- `benchmark` (item_id, text)
- `embeddings` (vec_id, embedding)
- `pages` (page_id, url)
- `conversations` (conv_id, turn, role, text)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.chat import render_perspectives
from ledgerloom.llm.decontamination import find_benchmark_overlaps
from ledgerloom.llm.embeddings import find_near_duplicate_vectors
from ledgerloom.llm.language import detect_language, train_profiles
from ledgerloom.llm.license_templates import BASE_PHRASES, NOTICES
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.mixing import MixConfig, plan_mix
from ledgerloom.llm.pii import find_personal_data
from ledgerloom.llm.pii_labels import generate_weak_labels
from ledgerloom.llm.pii_patterns import KINDS
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.tagger_training import train_tagger
from ledgerloom.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from ledgerloom.sources.filesystem import literal_path

SHINGLE_WORDS, MAX_BITS = 3, 2
MIN_COSINE = 0.95
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
NUM_SHARDS = 40
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with its loss spans."""
    examples = render_perspectives(read_table(spark, folder, "conversations"))
    return examples.selectExpr(
        "* EXCEPT (loss_spans)",
        "array_join(transform(loss_spans, s -> s.start || '-' || s.end), ',') AS loss_spans",
        "aggregate(loss_spans, 0L, (chars, s) -> chars + s.end - s.start) AS loss_chars",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_bits=MAX_BITS,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the overlapping word ranges."""
    overlaps = find_benchmark_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlaps.selectExpr(
        "doc_id",
        "contaminated",
        "aggregate(spans, 0L, (n, s) -> n + s.last_word - s.first_word + 1) AS overlap_words",
        "array_join(transform(spans, s -> s.first_word || '-' || s.last_word), ',') AS spans",
        "concat_ws(',', cast(sort_array(array_distinct(flatten(spans.item_ids))) AS array<string>))"
        " AS items",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    prediction = detect_language("text", train_profiles(docs.where(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr("doc_id", "held_out", "guess.lang AS lang_pred", "guess.score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base phrase positions and all detected licenses for each document."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents"), (*BASE_PHRASES, *NOTICES)
    )
    base_spans = F.filter("spans", lambda span: span.template < len(BASE_PHRASES))
    return scanned.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by bytes."""
    docs = read_table(spark, folder, "documents")
    checksummed = docs.selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(checksummed, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word from each document."""
    cleaned = drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "concat_ws(',', cast(removed_lines AS array<string>)) AS removed_lines",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Hosts are matched as written."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES, bare_hosts=False).drop("url")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and the first vector in its group."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), MIN_COSINE
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the regex matches."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, folder, "documents")
    detections = find_personal_data(docs, train_tagger(generate_weak_labels(docs)))
    return detections.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )
