"""Exact top-k search by inner product, one block of vectors at a time.

Vectors are integers.  Each task orders its vectors so that similar ones are
neighbours and cuts them into blocks.  Every dimension of a query is a term: a
block's largest (or, for a negative weight, smallest) value bounds what the
term can add, and the sum over terms bounds every score in the block.  A query
visits the blocks in order of their bounds and stops as soon as the next bound
is below its k-th best score, so nothing that belongs in the result is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.sources.tables import read_table

#: Vectors of a block, and vectors that a task orders and cuts at once.
BLOCK_VECTORS, VECTORS_AT_ONCE = 256, 65_536

#: Queries sent to the tasks at once; more are searched in further passes over the vectors.
QUERIES_AT_ONCE = 20_000

#: Score of no vector at all; its negative is still a 64-bit integer.
LOWEST = -(2**63) + 1


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vectors(vec_id, embedding)`` with each component x turned into floor(scale * x).

    Rows without an id or vector, and those with a component that is null or
    not finite, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def as_matrix(rows, width: int) -> np.ndarray:
    """Rows of integers side by side; missing dimensions are zero, surplus ones can't score."""
    matrix = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row[:width]
    return matrix


class Blocks:
    """Vectors in blocks of neighbours, with the range of every dimension of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Vectors whose widest dimensions lie on the same side of the median become neighbours.
        widest = np.argsort(-vectors.std(0), kind="stable")[:12] if vectors.size else []
        code = np.zeros(len(ids), np.int64)
        for d in widest:
            code = code * 2 + (vectors[:, d] > np.median(vectors[:, d]))
        order = np.lexsort((ids, code))
        self.ids, self.vectors = ids[order], vectors[order]
        self.begins = np.arange(0, len(ids), BLOCK_VECTORS)
        self.largest = np.maximum.reduceat(self.vectors, self.begins)
        self.smallest = np.minimum.reduceat(self.vectors, self.begins)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of queries, ids and scores of the ``k`` best vectors for each."""
        # Sums below 2^53 are exact in floating point, whose products are much faster.
        most = np.abs(queries).max(initial=0).astype(float) * np.abs(self.vectors).max(initial=0) * queries.shape[1]
        number = np.float64 if most < 2**53 else np.int64
        queries, vectors = queries.astype(number), self.vectors.astype(number)
        bounds = np.maximum(queries, 0) @ self.largest.T.astype(number)
        bounds += np.minimum(queries, 0) @ self.smallest.T.astype(number)
        visits = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), LOWEST, np.int64)
        found = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
        for turn in range(len(self.begins)):
            block = visits[:, turn]
            # An equal bound may still hide a tie with a smaller id.
            open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= scores[:, -1])
            if not len(open_):
                break
            open_ = open_[np.argsort(block[open_], kind="stable")]
            for same in np.split(open_, np.flatnonzero(np.diff(block[open_])) + 1):
                here = slice(self.begins[block[same[0]]], self.begins[block[same[0]]] + BLOCK_VECTORS)
                got = (queries[same] @ vectors[here].T).astype(np.int64)
                ids = np.broadcast_to(self.ids[here], got.shape)
                own = ids == query_ids[same, None]
                all_scores = np.concatenate([scores[same], np.where(own, LOWEST, got)], axis=1)
                all_ids = np.concatenate([found[same], np.where(own, np.iinfo(np.int64).max, ids)], axis=1)
                best = np.lexsort((all_ids, -all_scores.astype(number)), axis=1)[:, :k]
                scores[same] = np.take_along_axis(all_scores, best, 1)
                found[same] = np.take_along_axis(all_ids, best, 1)
        real = found != np.iinfo(np.int64).max
        return np.nonzero(real)[0], found[real], scores[real]


def search_pass(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each task for a bounded number of queries, which every task gets whole."""
    rows = {r.vec_id: r.vector for r in queries.collect()}
    query_ids = np.array(sorted(rows), np.int64)
    matrix = as_matrix([rows[i] for i in query_ids], max(map(len, rows.values()), default=0))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def answer(frames: list[pd.DataFrame]) -> pd.DataFrame:
            held = pd.concat(frames)
            blocks = Blocks(held.vec_id.to_numpy(np.int64), as_matrix(held.vector.tolist(), matrix.shape[1]))
            at, ids, scores = blocks.search(query_ids, matrix, k)
            return pd.DataFrame({"query_id": query_ids[at], "vec_id": ids, "score": scores})

        waiting, size = [], 0
        for batch in batches:
            if len(batch) and len(query_ids):
                waiting.append(batch)
                size += len(batch)
            if size >= VECTORS_AT_ONCE:
                yield answer(waiting)
                waiting, size = [], 0
        if waiting:
            yield answer(waiting)

    return vectors.mapInPandas(search, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and an integer ``vector``.  A query is not its
    own neighbour; ties go to the smaller id; with fewer than ``k`` other
    vectors all are returned.  Repeated ids in ``queries`` count once.
    """
    passes = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    found = reduce(DataFrame.unionByName, (search_pass(vectors, queries.where(part == i), k) for i in range(passes)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id, among all."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
