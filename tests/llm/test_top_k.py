"""Tests for top-k search against a brute-force inner product ranking."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from sightmill.common.sizing import create_small_df
from sightmill.llm import top_k
from sightmill.llm.top_k import quantize, top_k_search
from tests.llm.corpus import with_conflicting_columns


def make_vector_table(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in sorted(queries.items()):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("n_lists, spread", [(2, 1000), (3, 2), (1, 1000), (9, 2**29)])
def test_multi_block_search_handles_ties_duplicates_and_negative_scores(
    spark, monkeypatch, n_lists, spread
):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_BLOCK", 400)
    matrix = np.random.default_rng(0).integers(-spread, spread, (400, 7))
    matrix[:, 0] = spread
    matrix[100:240], matrix[5], matrix[10] = matrix[100], 0, [-spread, 0, 0, 0, 0, 0, 1]
    vectors = dict(enumerate(matrix.tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 400, 5)}
    input_dfs = (
        make_vector_table(spark, vectors_by_id.items())
        for vectors_by_id in (queries, vectors)
    )
    assert sorted(top_k_search(*input_dfs, 10, n_lists).collect()) == brute_force_top_k(
        queries, vectors, 10
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, 5, 9]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (2, [0, 7]),
        (None, [1]),
        (5, None),
        (6, [1, None]),
    ]
    vectors_df = with_conflicting_columns(
        make_vector_table(spark, rows), "score", "part", "cutoff"
    )
    assert sorted(top_k_search(vectors_df, vectors_df).collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert top_k_search(vectors_df.limit(0), vectors_df).collect() == []
    assert top_k_search(vectors_df, vectors_df.limit(0)).collect() == []


def test_clamps_scores_to_bigint_range(spark):
    vectors_df = make_vector_table(
        spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [3])]
    )
    hits = (
        top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, 3)
        .orderBy("rank")
        .collect()
    )
    assert [row.score for row in hits] == [2**63 - 1, 3 * 2**40, -(2**63)]


def test_quantize(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([None],),
        ([math.nan],),
        ([1.0, -math.inf],),
    ]
    quantized_df = create_small_df(spark, rows, "x array<float>").select(
        quantize(col("x"))
    )
    assert [vector for (vector,) in quantized_df.collect()] == [
        [512, -1],
        [],
        *[None] * 4,
    ]
