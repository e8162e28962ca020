"""Nearest vectors by inner product, found with int8 products and checked in double precision.

Vectors are rounded to 127 steps of their largest component. The product of two
rounded blocks is a cheap tile of approximate scores, and the rounding errors
bound how far each can be off. Only pairs whose upper bound reaches the k-th best
score so far are computed again from the original vectors, and merge into the best
of their query. No pair of the true result can be lost this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.vector_units import Best, deal_units, fold_units, matrix, usable_vectors
from chatlens.session import materialize

#: Candidates in a tile.
TILE = 2048


class Rounded:
    """Vectors as multiples of a step each, with what is needed to bound the error of their products."""

    def __init__(self, vectors: np.ndarray):
        self.step = np.abs(vectors).max(axis=1, initial=0) / 127
        self.step[self.step == 0] = 1
        # Integers of at most 127 in floating point, where products of up to 1000 of them are exact.
        self.steps = np.rint(vectors / self.step[:, None]).astype(np.float32)
        self.size = np.abs(vectors).sum(axis=1)
        self.rounded_size = np.abs(self.steps).sum(axis=1, dtype=np.float64) * self.step


def tile_bounds(queries: Rounded, candidates: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Approximate products of all pairs, and the most that each can be off."""
    product = (queries.steps @ candidates.steps.T).astype(np.float64)
    product *= queries.step[:, None] * candidates.step
    error = 0.5 * (queries.size[:, None] * candidates.step + queries.step[:, None] * candidates.rounded_size)
    return product, error * (1 + 1e-6) + 1e-12 * queries.size[:, None] * candidates.size.max(initial=0)


def nearest(table: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query: ``query_id, rank, vec_id, score``.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. A query is not
    its own neighbour, and of equal scores the smaller ``vec_id`` comes first.
    Vectors that are null, all zero, or hold null or non-finite components take
    no part. With fewer than ``k`` candidates all are returned.
    """
    vectors = materialize(usable_vectors(table).where(F.exists("vector", lambda x: x != 0)), "vectors")

    def start(queries: pa.Table) -> tuple:
        values = matrix(queries.column("vector"))
        return queries.column("vec_id").to_numpy(), values, Rounded(values), Best(len(values), k)

    def step(state: tuple, ids: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        query_ids, queries, rounded, best = state
        for at in range(0, len(ids), TILE):
            own_ids, own = ids[at:at + TILE], values[at:at + TILE]
            product, error = tile_bounds(rounded, Rounded(own))
            itself = query_ids[:, None] == own_ids
            product[itself] = -np.inf
            least = best.least
            if len(own) > k:  # k candidates surely reach the k-th highest lower bound
                least = np.maximum(least, np.partition(product - error, -k, axis=1)[:, -k])
            query, candidate = np.nonzero((product + error >= least[:, None]) & ~itself)
            best.add(query, own_ids[candidate], np.einsum("ij,ij->i", queries[query], own[candidate]))
        return iter(())

    def finish(state: tuple) -> Iterator[pa.RecordBatch]:
        query_ids, _, _, best = state
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best.query]), pa.array(best.vec_id), pa.array(best.score)],
                                         ["query_id", "vec_id", "score"])

    queries = vectors.where(is_query).withColumn("cutoff", F.lit(None).cast("double"))
    found = deal_units(queries, vectors).mapInArrow(fold_units(start, step, finish), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` to every twentieth one."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
