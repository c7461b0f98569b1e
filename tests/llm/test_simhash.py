import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm import simhash
from ledgerloom.llm.hamming import find_spanning_edges
from ledgerloom.llm.queries import simhash_groups
from ledgerloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    connected_components,
    make_documents,
    min_id,
    measure_peak_bytes,
    read_table_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, make_df


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (row[0], bits, min_id(rows, group))
        for row, bits, group in zip(rows, fingerprints, groups)
    ]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    base_words = random_words(rng, 900)
    variants = [
        " ".join([*base_words[:n], "changed", *base_words[n + 1 :]])
        for n in range(0, 900, 30)
    ]
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE two",
        "one\x0btwo",
        "É a\xa0b c",
        "é a\xa0b c",
        *variants,
    ]
    texts += [" ".join(random_words(rng, 30_000)), *["the very same text"] * 20]
    rows = list(enumerate(texts, -3))
    return [*rows, rows[3], rows[0], (None, variants[0]), (None, "all on its own")]


@pytest.mark.parametrize("gap", [65_530, 65_534, 65_535, 65_536, 200_000])
@pytest.mark.parametrize("count", [1, 2, 3, 4, 7])
def test_shingles_span_chunk_boundaries(gap, count):
    words = random_words(random.Random(count), count)
    for text in (
        ("\n" * gap).join(words),
        " ".join(word + "É" * (gap // 2) for word in words),
    ):
        assert simhash._compute_fingerprint(text.encode(), 3) == to_signed_int64(
            fingerprint(text)
        )


def test_fingerprint_peak_memory_is_below_text_size():
    text = b"The winters there are long. " * 150_000
    assert measure_peak_bytes(lambda: simhash._compute_fingerprint(text, 3)) < len(text)


@pytest.mark.parametrize(
    ("max_bits", "capacity"), [(0, 1000), (2, 1000), (3, 400), (2, 90)]
)
def test_trie_join_preserves_connected_components(spark, max_bits, capacity):
    rng, values = random.Random(max_bits), {0, 1, 2**64 - 1, 2**63}
    for _ in range(150):
        value = rng.getrandbits(64) >> rng.choice([0, 0, 8])
        for _ in range(4):
            values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    values = sorted(values)
    fingerprints_df = make_df(
        spark, [(to_signed_int64(value),) for value in values], "bits long"
    )
    edge_rows = find_spanning_edges(fingerprints_df, max_bits, capacity).collect()
    edges = {frozenset(vertex % 2**64 for vertex in edge) for edge in edge_rows}
    assert connected_components(
        len(values), lambda a, b: {values[a], values[b]} in edges
    ) == connected_components(
        len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= max_bits
    )


def test_dense_cluster_yields_linear_edge_count(spark):
    hypercube_df = spark.range(2**11).select(F.col("id").alias("bits"))
    assert 2**11 - 1 <= find_spanning_edges(hypercube_df, 2).count() < 2 * 2**11


def test_edge_cases_match_brute_force(spark, odd_rows, as_if_large):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, odd_rows))
    )
    assert_rows(
        groups,
        [
            (doc_id, to_signed_int64(bits), group_id)
            for doc_id, bits, group_id in brute_force(odd_rows)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs = with_conflicting_columns(make_documents(spark, odd_rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = {group_id for *_, group_id in brute_force(odd_rows)}
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(doc_id, dict(odd_rows)[doc_id]) for doc_id in expected_ids],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, tables):
    expected = brute_force(read_table_rows(tables, "documents", "doc_id", "text"))
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    expected_hex = [
        (doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in expected
    ]
    assert_rows(simhash_groups(spark, tables), expected_hex)
