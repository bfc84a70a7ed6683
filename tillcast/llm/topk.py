"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are kept in shards of small blocks.  A block knows the largest and
smallest weight of each dimension, which bounds the score of everything in it.
For each query the blocks of a shard are visited in the order of their bounds
and scored through the block's own rows, until the next bound is below the
k-th best score so far: nothing further can enter the result (after Mallia et
al. 2024).  Blocks hold vectors with the same leading dimension where
possible, which makes their bounds tight.

Queries meet the shards in blocks too.  They first search one shard's worth of
vectors: the k-th best score there is a bound that every shard starts with, so
a shard gives only rows that may still be among the k best, and at most k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import materialize

K = 10
SCALE = 1024
SHARD_ROWS = 4096
BLOCK_ROWS = 64
QUERY_ROWS = 1024

_PACKED = "ids binary, vectors binary, dimensions int"
_ASKED = "query_ids binary, queries binary, query_dimensions int, floors binary"
_NO_FLOOR = np.iinfo(np.int64).min


def quantised(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with components floor(1024 x) as longs.

    Vectors that are null or hold a null, NaN or infinite component are left
    out, as they have no score.
    """
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows (vec_id, vector) as numpy matrices of up to ``rows`` rows.

    Vectors shorter than others are filled up with zeros; rows without an id
    are left out.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        held: list[np.ndarray] = []

        def matrix(count: int) -> pd.DataFrame:
            width = max(map(len, held[:count]))
            packed = np.zeros((count, width), np.int64)
            for row, vector in zip(packed, held, strict=False):
                row[:len(vector)] = vector
            own = np.array(ids[:count], np.int64).tobytes()
            del ids[:count], held[:count]
            return pd.DataFrame(
                {"ids": [own], "vectors": [packed.tobytes()], "dimensions": [width]}
            )

        for batch in batches:
            ids += batch["vec_id"].tolist()
            held += batch["vector"].tolist()
            while len(ids) >= rows:
                yield matrix(rows)
        if ids:
            yield matrix(len(ids))

    return vectors.where(F.col("vec_id").isNotNull()).mapInPandas(pack, _PACKED)


def _unpacked(ids: bytes, vectors: bytes, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(vectors, np.int64).reshape(len(own), dimensions)


class Shard:
    """A shard's blocks and the bounds of their weights."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS) -> None:
        self.ids, self.vectors = ids, vectors
        self.starts = np.arange(0, len(ids), block_rows)
        self.ends = np.append(self.starts[1:], len(ids))
        self.high = np.maximum.reduceat(vectors, self.starts)
        self.low = np.minimum.reduceat(vectors, self.starts)

    def best(self, query_id: int, query: np.ndarray, k: int,
             floor: int = _NO_FLOOR) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own.

        Vectors that score below ``floor`` are left out.
        """
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if len(scores) == k:
                floor = max(floor, scores[-1])
            if bounds[block] < floor:
                break
            own = self.ids[self.starts[block]:self.ends[block]]
            found = self.vectors[self.starts[block]:self.ends[block]] @ query
            wanted = (own != query_id) & (found >= floor)
            if wanted.any():
                ids = np.concatenate([ids, own[wanted]])
                scores = np.concatenate([scores, found[wanted]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
        return ids, scores


def _meet(row) -> tuple[np.ndarray, Shard, np.ndarray]:
    """Query ids, shard and queries of a row that pairs a query block with a shard."""
    ids, own = _unpacked(row.ids, row.vectors, row.dimensions)
    query_ids, wanted = _unpacked(row.query_ids, row.queries, row.query_dimensions)
    longest = np.prod([np.linalg.norm(part.astype(float), axis=1).max() for part in (own, wanted)])
    # A block's bound is at most sqrt(BLOCK_ROWS) times the largest possible score.
    if longest * BLOCK_ROWS ** 0.5 >= 2.0 ** 63:
        raise OverflowError("scores of these vectors may not fit in 64 bits")
    shared = min(own.shape[1], wanted.shape[1])
    return query_ids, Shard(ids, own[:, :shared]), wanted[:, :shared]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k best vectors for each query, both given as (vec_id, vector).

    Equal scores are ranked by the smaller vec_id.  Vectors so large that a
    score may not fit in 64 bits end the search with an error.  A query with
    fewer other vectors than k gets them all.  Rows without a vec_id take no part.
    """
    vectors = vectors.select("vec_id", "vector").where(F.col("vec_id").isNotNull())
    leading = F.array_position("vector", F.array_max("vector"))
    shards = materialize(_packed(
        vectors.withColumn("leading", leading).sortWithinPartitions("leading", "vec_id")
        .select("vec_id", "vector"), SHARD_ROWS,
    ))
    asked = _packed(queries.select("vec_id", "vector"), QUERY_ROWS).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.col("dimensions").alias("query_dimensions"),
    )

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            floors = []
            for row in batch.itertuples(index=False):
                query_ids, shard, wanted = _meet(row)
                scores = [shard.best(i, query, k)[1] for i, query in zip(query_ids, wanted, strict=True)]
                floors.append(np.array(
                    [own[-1] if len(own) == k else _NO_FLOOR for own in scores], np.int64).tobytes())
            yield batch[["query_ids", "queries", "query_dimensions"]].assign(floors=floors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, shard, wanted = _meet(row)
                floors = np.frombuffer(row.floors, np.int64)
                found = [shard.best(i, query, k, floor)
                         for i, query, floor in zip(query_ids, wanted, floors, strict=True)]
                yield pd.DataFrame({
                    "query_id": np.repeat(query_ids, [len(scores) for _, scores in found]),
                    "vec_id": np.concatenate([best for best, _ in found]),
                    "score": np.concatenate([scores for _, scores in found]),
                })

    # Any vectors give a valid first bound, so one matrix of them is enough; its size is fixed.
    # Small tables may keep several partitions, each with a matrix: a second one would
    # repeat the queries.
    some = _packed(vectors.limit(SHARD_ROWS), SHARD_ROWS).limit(1)
    asked = materialize(asked.crossJoin(F.broadcast(some)).mapInPandas(start, _ASKED))
    # Every query block against every shard: a few rows of whole matrices.
    found = shards.crossJoin(asked).mapInPandas(search, "query_id long, vec_id long, score long")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(embeddings: DataFrame, k: int = K, every: int = 100) -> DataFrame:
    """Neighbours of the vectors whose vec_id is divisible by ``every``."""
    vectors = quantised(embeddings)
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
