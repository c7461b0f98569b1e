"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of name. Every stage tolerates
nulls, duplicate rows and empty tables; see each operator for how it handles them. No stage
truncates text, regardless of length.

    spark-submit corpus_pipeline.py /data/tables /data/out/corpus
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.language import filter_by_language, train_profiles
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.queries import (
    MAX_BITS,
    MIX_CONFIG,
    NUM_SHARDS,
    SHINGLE_WORDS,
    read_table,
)
from ledgerloom.llm.sharding import assign_shards, sort_by_slot
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.scaling.staging import new_staging_path
from ledgerloom.session import build_session
from ledgerloom.sources.store import Store


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match none.

    Unlabelled documents are filtered the same way. Documents with no letters are dropped, as are
    poor matches for the closest profile, such as encoded data and unknown languages.
    """
    return filter_by_language(docs, train_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single copy of the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source meets its target share of the word count."""
    return mix_sources(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, spreading copies of the same document apart."""
    return assign_shards(docs, NUM_SHARDS, scatter=True)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to `output` as Parquet.

    `output` defaults to a new path in the shared staging directory. Use
    `Store(spark, output).folder(name)` to locate a stage's files. The final stage is partitioned
    into `shard=N` directories and sorted by slot. Rerunning with the same `output` resumes after
    the last completed stage, so use a different `output` for different input documents.
    """
    store = Store(spark, output or new_staging_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            result_df = stage(spark, docs, sf_dir)
            with store.commit() as stage_run:
                if stage is shard:
                    stage_run.replace(
                        name, sort_by_slot(result_df), partition_by=["shard"]
                    )
                else:
                    stage_run.replace(name, result_df)
        docs = store.read(name)
    return docs


def main() -> None:
    """Run the pipeline and print each stage's row count and output path."""
    parser = ArgumentParser(
        description="Turn a table of documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; name it again to resume"
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.tables, args.output)
    store = Store(spark, args.output)
    for name, _ in STAGES:
        print(name, store.read(name).count(), store.folder(name), sep="\t")


if __name__ == "__main__":
    main()
