"""Top-k search against the sorted scores of all pairs."""

import random

import numpy as np
import pytest

from tillcast.llm.topk import Shard, quantised, search_embeddings, top_k

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows, k, every=100):
    vectors = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in vector] for i, vector in rows}
    found = {}
    for query, own in vectors.items():
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, vector)), i)
                            for i, vector in vectors.items() if i != query)
            found[query] = [(i, -score) for score, i in scores[:k]]
    return found


def collected(result):
    found = {}
    for row in sorted(result.collect(), key=lambda row: row["rank"]):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


def test_exact_with_ties_and_unusable_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, -0.3, 0.0, 0.25, 0.7]) for _ in range(4)]) for i in range(900)]
    odd = [(1000, None), (1100, [1.0, None, 0.0, 0.0]), (1200, [float("nan")] * 4),
           (1300, [float("inf"), 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    assert collected(search_embeddings(df)) == expected(rows, 10)


def test_few_vectors_and_none(spark):
    rows = [(0, [1.0, 2.0]), (5, [3.0, 1.0]), (100, [0.5, 0.5])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert collected(search_embeddings(df)) == expected(rows, 10)
    assert search_embeddings(df.limit(0)).count() == 0
    vectors = quantised(spark.createDataFrame([(1, [1.0]), (2, [1.0, 1.0])], SCHEMA))
    assert collected(top_k(vectors, vectors)) == {1: [(2, 1024 ** 2)], 2: [(1, 1024 ** 2)]}


def test_low_blocks_are_never_scored():
    vectors = np.array([[100, 0]] * 8 + [[1, 0]] * 800, np.int64)
    shard = Shard(np.arange(1, 809), vectors, block_rows=8)
    shard.vectors = vectors.copy()
    shard.vectors[16:] = 10 ** 6  # would win if it were looked at
    ids, scores = shard.best(0, np.array([1, 0]), 4)
    assert ids.tolist() == [1, 2, 3, 4] and set(scores) == {100}


def test_a_first_bound_leaves_out_lower_scores():
    shard = Shard(np.arange(1, 101), np.arange(1, 101).reshape(-1, 1), block_rows=8)
    ids, scores = shard.best(0, np.array([1]), 4, floor=99)
    assert ids.tolist() == [100, 99] and scores.tolist() == [100, 99]


def test_ids_stay_exact_beside_missing_ones(spark):
    big = 2 ** 60
    rows = [(big + 1, [1.0]), (big + 3, [2.0]), (None, [9.0]), (None, None)]
    vectors = quantised(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert collected(top_k(vectors, vectors)) == {
        big + 1: [(big + 3, 2 * 1024 ** 2)], big + 3: [(big + 1, 2 * 1024 ** 2)]}


def test_scores_beyond_64_bits_are_an_error(spark):
    vectors = quantised(spark.createDataFrame([(1, [1e9, 0.0]), (2, [1e9, 1.0])], SCHEMA))
    with pytest.raises(Exception, match="64 bits"):
        top_k(vectors, vectors).collect()
