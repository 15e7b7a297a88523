import math

import numpy as np
import pytest

from seatwise.llm import neighbours
from seatwise.llm.neighbours import nearest_neighbours
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return with_clashing_columns(df.coalesce(3))


def brute_force_neighbours(queries, candidates, k: int) -> list[tuple]:
    def cosine(a, b) -> float:
        return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))

    result = []
    for query_id, query_vector in queries:
        ranked = sorted(
            (-cosine(query_vector, v), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_cosine)
            for rank, (neg_cosine, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


@pytest.mark.parametrize("block_values", [400, 1 << 20])
def test_full_recall_with_near_identical_and_duplicate_vectors(spark, block_values):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(200, 12))
    centre = rng.normal(size=12)
    # Vectors in the second group differ by less than the 8-bit quantisation step; those in the third are identical.
    matrix = np.vstack(
        [
            random_vectors,
            centre + rng.normal(size=(60, 12)) / 1000,
            [random_vectors[0]] * 100,
        ]
    )
    rows = list(zip(rng.permutation(360).tolist(), matrix.tolist()))
    actual = nearest_neighbours(
        make_vectors_df(spark, rows[::4]), make_vectors_df(spark, rows), 5, block_values
    )
    assert_same_rows(actual, brute_force_neighbours(rows[::4], rows, 5))


def test_similarity_bounds_prune_most_candidate_pairs():
    block = neighbours._QuantisedVectors(
        np.arange(2000), np.random.default_rng(1).normal(size=(2000, 64))
    )
    assert (
        sum(len(rows) for rows, _ in neighbours._iter_candidate_pairs(block, block, 5))
        < 2000 * 15
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1e200, 0.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    rows += [(11, [3.0, 4.0])] * 2 + [(13, [0.0, 1e-200]), (13, [-1.0, 0.0])]
    expected = [(10, 1, 11, 0.6), (10, 2, 13, 0.0), (11, 1, 13, 0.8), (11, 2, 10, 0.6)]
    expected += [(13, 1, 11, 0.8), (13, 2, 10, 0.0)]
    assert_same_rows(
        nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5
        ),
        expected,
    )


def test_empty_tables(spark):
    single_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    for queries, candidates in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(queries, candidates, 3).collect() == []
