import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_text(rng, num_words):
    """Generate text in a synthetic language from random three-syllable words."""
    syllables = ["ta", "ri", "mo", "sel", "un", "ka", "the", "po", "li", "ver"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def write_benchmark(spark, data_dir, text):
    items = make_df(spark, [(1, text)], "item_id long, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    question = random_text(rng, 30)
    write_benchmark(spark, tmp_path, question)
    clean_rows = [(n, random_text(rng, 80), "xx", f"s{n % 3}", None) for n in range(90)]
    clean_rows += [
        (90, random_text(rng, 20_000), None, None, None),
        (None, random_text(rng, 80), "xx", "s0", 1),
    ]
    rows_to_drop = [
        clean_rows[5],
        (100, None, "xx", "s0", None),
        (101, "", "xx", "s0", 0),
        (102, "1234 5678", "xx", "s0", 9),
        (103, "совсем другой язык", None, "s0", 18),
        (104, clean_rows[7][1].upper(), "xx", "s1", None),
        (105, clean_rows[90][1] + " tarimo", "xx", "s1", None),
        (
            106,
            f"{random_text(rng, 60)} {question} {random_text(rng, 60)}",
            "xx",
            "s2",
            None,
        ),
    ]
    docs = with_conflicting_columns(make_df(spark, clean_rows + rows_to_drop, SCHEMA))
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    clean_ids = Counter(row[0] for row in clean_rows)
    assert ids_by_stage["language_id"] == clean_ids + Counter([5, 104, 105, 106])
    assert ids_by_stage["simhash_near_dedup"] == clean_ids + Counter([106])
    assert ids_by_stage["benchmark_decontamination"] == clean_ids
    assert (
        set(ids_by_stage["source_mixing"]) <= set(clean_ids)
        and max(ids_by_stage["source_mixing"].values()) == 2
    )
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"]
    assignments = docs.select("shard", "slot").collect()
    assert len(set(assignments)) == len(assignments) and {
        row.shard for row in assignments
    } == set(range(40))


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    rows = [(n, "words", "xx", "s0", 5) for n in range(20)]
    make_df(spark, rows, SCHEMA).repartition(4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    calls = []
    conditions = ["assert_true(doc_id != 13, 'stopped') IS NULL", "doc_id < 15"]

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id >= 10")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.where(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output)
    assert_rows(corpus_pipeline.run(spark, str(tmp_path), output), rows[10:15])
    assert calls == ["first", "second", "second"]


def test_run_partitions_output_by_shard_and_scatters_duplicates(
    spark, tmp_path, output, monkeypatch
):
    rng = random.Random(1)
    rows = [(n, random_text(rng, 20), "xx", "s0", 5) for n in range(600)] * 2
    rows += [(600, "hot", None, "", 3)] * 40
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    result = corpus_pipeline.run(spark, str(tmp_path), output)
    assert_rows(result.drop("size", "shard", "slot"), rows)

    ordered_ids, shard_counts = [], Counter()
    for shard in range(40):
        files = [
            *map(pq.read_table, Path(output).glob(f"sharding/*/shard={shard}/part*"))
        ]
        files.sort(key=lambda file: file["slot"][0].as_py())
        slots, ids = (
            [n for f in files for n in f[c].to_pylist()] for c in ("slot", "doc_id")
        )
        assert slots and slots == list(range(len(slots)))
        ordered_ids += ids
        shard_counts.update(set(ids))
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(ordered_ids)) < 10
    assert shard_counts.pop(600) > 15 and list(shard_counts.values()).count(2) > 570


def test_run_handles_empty_corpus(spark, tmp_path):
    write_benchmark(spark, tmp_path, None)
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[-2:] == ["shard", "slot"]
