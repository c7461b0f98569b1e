from math import inf, nan

import numpy as np
import pytest

from ledgerloom.llm.cosine_tiles import link_blocks
from ledgerloom.llm.embeddings import find_near_duplicate_vectors
from ledgerloom.llm.queries import embedding_groups
from tests.llm.corpora import (
    connected_components,
    min_id,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

SCHEMA = "vec_id long, embedding array<double>"


def build_adjacency_matrix(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )


def brute_force(rows, threshold):
    adjacency = build_adjacency_matrix(
        np.array([vector for _, vector in rows]), threshold
    )
    group_ids = [
        min_id(rows, group)
        for group in connected_components(len(rows), lambda a, b: adjacency[a, b])
    ]
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (n, degree, group_id, n == group_id)
        for (n, _), degree, group_id in zip(rows, degrees, group_ids)
    ]


def make_clustered_vectors(count, dims, seed):
    """Generate clustered vectors of varying magnitude, with many cosine similarities close to 0.95."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 8, dims)) * np.linspace(1.6, 0.2, dims)
    cluster_ids = np.where(
        rng.random(count) < 0.33, 0, rng.integers(len(centroids), size=count)
    )
    return (centroids[cluster_ids] + rng.normal(0, 0.22, (count, dims))) * rng.uniform(
        0.1, 9, (count, 1)
    )


@pytest.mark.parametrize("dims", [1, 2, 7, 64])
def test_early_stopping_finds_all_pairs(dims):
    vectors = make_clustered_vectors(1500, dims, dims)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, dims))).Q
    adjacency = build_adjacency_matrix(vectors, 0.95)
    ones = np.ones(1500, np.int64)
    assert (
        link_blocks(vectors, ones, 1500, basis, 0.95)[0] == adjacency.sum(axis=1)
    ).all()
    cross_block_degrees = np.concatenate(
        [adjacency[:700, 700:].sum(axis=1), adjacency[:700, 700:].sum(axis=0)]
    )
    assert (
        link_blocks(vectors, ones, 700, basis, 0.95)[0] == cross_block_degrees
    ).all()


def test_many_blocks_in_batches_match_brute_force(spark, as_if_large):
    vectors = make_clustered_vectors(600, 10, 8).tolist()
    rows = list(enumerate(vectors + vectors[:5] * 30))
    result_df = find_near_duplicate_vectors(
        make_df(spark, rows, SCHEMA), block_values=80
    )
    assert_rows(result_df, brute_force(rows, 0.95))


def test_high_dimensional_vectors_match_brute_force(spark):
    rows = list(enumerate(make_clustered_vectors(40, 20_000, 3).tolist()))
    expected = brute_force(rows, 0.95)
    assert {row[3] for row in expected} == {True, False}
    assert_rows(find_near_duplicate_vectors(make_df(spark, rows, SCHEMA)), expected)


def test_edge_case_vectors(spark):
    def make_rotated_vector(cosine):
        return [0.0, cosine, (1 - cosine**2) ** 0.5]

    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    cases = [
        *((n, vector, 0, n, True) for n, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 0.0], 4, 20, True),
        (20, [1.0, 0.0], 4, 20, True),
        (21, [1e300, 1e290], 4, 20, False),
        (22, [1e-320, 0.0], 4, 20, False),
        (None, [3.0, 0.1], 4, 20, False),
        (None, [-1.0, 0.0], 0, None, False),
        (23, [1.0, 0.0, 0.0], 0, 23, True),
        (24, [0.0, 1.0, 0.0], 1, 24, True),
        (25, make_rotated_vector(0.95 + 1e-12), 1, 24, False),
        (26, [0.0, 0.95 - 1e-12, -make_rotated_vector(0.95 - 1e-12)[2]], 0, 26, True),
        (27, [1.0] * 20_000, 0, 27, True),
    ]
    input_df = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases], SCHEMA)
    )
    assert_rows(
        find_near_duplicate_vectors(input_df),
        [(vec_id, *expected) for vec_id, _, *expected in cases],
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, tables, tmp_path):
    rows = read_table_rows(tables, "embeddings", "vec_id", "embedding")
    rows += [(-1 - vec_id, [0.0] * 6 + vector[6:]) for vec_id, vector in rows[:100]]
    embeddings_df = make_df(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force(rows, 0.95)
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_rows(embedding_groups(spark, str(tmp_path)), expected)
