"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithwork.llm.vectors.approximation import ApproximationFile
from kithwork.llm.vectors.search import to_fixed_point, top_k_by_inner_product
from kithwork.workspace import create_small_df
from tests.support import assert_rows, get_final_plan


def create_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id long, vector array<long>").withColumn(
        "block", F.lit("extra")
    )


def brute_force_top_k(queries, vectors, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    def score(left, right):
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    results = []
    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in filter_valid(vectors)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_rows", [5, 30, 8192])
def test_top_k_is_exact_with_ties_skew_and_edge_cases(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.integers(-90, 90, (150, 8)).tolist(),
        *rng.integers(-1, 2, (50, 8)).tolist(),
        *[[80] * 8] * 100,
    ]
    edge_cases = [
        None,
        [1, None],
        [],
        [0] * 8,
        [5, -7],
        [3] * 11,
        [2**63 - 1] * 8,
        [-(2**63)] * 8,
        [2**40 + 1, 2**40],
    ]
    rows = [
        *zip(rng.permutation(300).tolist(), vectors),
        *enumerate(edge_cases, -20),
        (None, [9] * 8),
    ]
    rows += [(777, [99] * 8)] * 2
    queries = rows[:300:4] + rows[300:-2]
    result_df = top_k_by_inner_product(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        5,
        block_rows=block_rows,
    )
    assert_rows(result_df, brute_force_top_k(queries, rows, 5))
    assert not any(
        operator in get_final_plan(result_df)
        for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-2])]])
def test_handles_fewer_than_k_vectors(spark, rows):
    assert_rows(
        top_k_by_inner_product(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows), 5
        ),
        brute_force_top_k(rows, rows, 5),
    )


def test_allows_self_match_when_skip_own_id_is_false(spark):
    vectors_df = create_vectors_df(spark, [(0, [2]), (1, [1])])
    assert_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 1, skip_own_id=False),
        [(0, 1, 0, 4), (1, 1, 0, 2)],
    )


def test_search_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(2).normal(0, 32, (8000, 64)).astype(np.int64)
    approx_file = ApproximationFile.of(np.arange(8000), vectors)
    results = list(approx_file.search(vectors[:20], 5, np.eye(20, 8000, dtype=bool)))
    scores = np.where(np.eye(20, 8000), -math.inf, vectors[:20] @ vectors.T)
    assert np.array_equal(
        [result.ids for result in results], np.argsort(-scores, kind="stable")[:, :5]
    )
    assert np.mean([result.reads for result in results]) < 0.05 * len(vectors)


def test_previous_results_reduce_reads_in_later_files():
    vectors = np.random.default_rng(3).normal(0, 32, (8000, 64)).astype(np.int64)
    queries, exclusion_mask, results, independent_reads = (
        vectors[:20],
        np.zeros((20, 1000), bool),
        [],
        0,
    )
    for ids in np.arange(8000).reshape(8, 1000)[::-1]:
        approx_file = ApproximationFile.of(ids, vectors[ids])
        results = list(approx_file.search(queries, 5, exclusion_mask, results))
        independent_reads += sum(
            result.reads for result in approx_file.search(queries, 5, exclusion_mask)
        )
    assert np.array_equal(
        [result.ids for result in results],
        np.argsort(-queries @ vectors.T, kind="stable")[:, :5],
    )
    assert sum(result.reads for result in results) < 0.75 * independent_reads


def test_top_k_is_exact_at_integer_type_boundaries(spark):
    boundary_values = [
        sign * 2**bits + offset
        for bits in (7, 15, 31)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    rows = [(vec_id, [value]) for vec_id, value in enumerate(boundary_values)]
    queries = [(-1, [1])]
    result_df = top_k_by_inner_product(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        len(rows),
        block_rows=1,
    )
    assert_rows(result_df, brute_force_top_k(queries, rows, len(rows)))


def test_fixed_point_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = create_small_df(
        spark, enumerate(rows), "vec_id long, embedding array<float>"
    )
    fixed_point_df = embeddings_df.select("vec_id", to_fixed_point(F.col("embedding")))
    assert_rows(
        fixed_point_df,
        [(0, [128, -1, 255]), (1, []), *((vec_id, None) for vec_id in range(2, 6))],
    )
