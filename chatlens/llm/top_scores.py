"""Exact top-k integer scores from vectors that are stored in parts.

Each part of the vectors has a score list of its own, and a total is the sum over
the parts. Three phases with one uniform threshold avoid adding up every pair:

1. Every part gives the k highest entries of its own list. The k-th highest total
   of the vectors seen so far is a safe cutoff: the true k-th total is no lower.
2. The cutoff goes back to the parts. A total that reaches it has at least one
   entry of cutoff / parts or more, so only such entries are collected.
3. Totals with an entry missing are bounded from above. Those that can still
   reach the k-th best known total are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.vector_units import Best, deal_units, fold_units, matrix, usable_vectors
from chatlens.session import materialize

#: Parts that the vectors are stored in.
PARTS = 2

_ENTRY = "query_id long, vec_id long, score double"


def _split(vectors: DataFrame) -> DataFrame:
    """One row per vector and part."""
    size = F.ceil(F.size("vector") / PARTS).cast("int")
    return vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).withColumn(
        "vector", F.slice("vector", F.col("part") * size + 1, size))


def _entries(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])


def local_best(queries: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """The k highest entries of every query in every part and unit of work."""
    def start(rows: pa.Table) -> tuple:
        return rows.column("vec_id").to_numpy(), matrix(rows.column("vector")), Best(rows.num_rows, k)

    def step(state: tuple, ids: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        query_ids, vectors, best = state
        score = vectors @ values.T
        score[query_ids[:, None] == ids] = -np.inf
        least = np.maximum(best.least, np.partition(score, -k, axis=1)[:, -k]) if len(ids) > k else best.least
        query, candidate = np.nonzero((score >= least[:, None]) & (score > -np.inf))
        best.add(query, ids[candidate], score[query, candidate])
        return iter(())

    def finish(state: tuple) -> Iterator[pa.RecordBatch]:
        yield _entries(state[0][state[2].query], state[2].vec_id, state[2].score)

    return deal_units(queries, parts, "part").mapInArrow(fold_units(start, step, finish), _ENTRY)


def entries_above(queries: DataFrame, parts: DataFrame) -> DataFrame:
    """Every entry that reaches the query's ``cutoff``."""
    def start(rows: pa.Table) -> tuple:
        return rows.column("vec_id").to_numpy(), matrix(rows.column("vector")), rows.column("cutoff").to_numpy()

    def step(state: tuple, ids: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        query_ids, vectors, cutoff = state
        score = vectors @ values.T
        query, candidate = np.nonzero((score >= cutoff[:, None]) & (query_ids[:, None] != ids))
        yield _entries(query_ids[query], ids[candidate], score[query, candidate])

    return deal_units(queries, parts, "part").mapInArrow(fold_units(start, step, lambda state: iter(())), _ENTRY)


def _totals(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """The exact score of each pair."""
    product = F.aggregate(F.zip_with("vector", "query", lambda x, y: (x * y)), F.lit(0.0), lambda total, x: total + x)
    return (pairs.join(vectors, "vec_id").join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
            .select("query_id", "vec_id", product.alias("score")))


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _cutoffs(scores: DataFrame, k: int) -> DataFrame:
    """The k-th highest score of each query that has as many."""
    return _ranked(scores, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))


def top_scores(table: DataFrame, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` highest integer scores of each query: ``query_id, rank, vec_id, score``.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Components become
    ``floor(scale * x)`` and a score is their inner product, exact up to 2**53. A
    query doesn't score itself; of equal scores the smaller ``vec_id`` comes first.
    Vectors that are null or hold null or non-finite components take no part. With
    fewer than ``k`` candidates all are returned.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = materialize(usable_vectors(table).select("vec_id", whole.alias("vector")), "vectors")
    queries = vectors.where(is_query)
    parts = _split(vectors)
    seen = local_best(_split(queries).withColumn("cutoff", F.lit(None).cast("double")), parts, k)
    seen = _totals(seen.select("query_id", "vec_id").distinct(), queries, vectors)
    safe = materialize(_cutoffs(seen, k), "cutoffs").withColumnRenamed("query_id", "vec_id")
    asked = _split(queries).join(safe, "vec_id", "left").withColumn(
        "cutoff", F.coalesce(F.col("least") / PARTS, F.lit(float("-inf")))).drop("least")
    known = materialize(entries_above(asked, parts).groupBy("query_id", "vec_id").agg(
        F.sum("score").alias("score"), F.count("*").alias("parts")), "entries")
    whole_totals = known.where(F.col("parts") == PARTS).select("query_id", "vec_id", "score")
    least = (safe.withColumnRenamed("vec_id", "query_id").join(_cutoffs(whole_totals, k).withColumnRenamed("least", "better"), "query_id", "left")
             .select("query_id", F.greatest("least", "better").alias("least"), (F.col("least") / PARTS).alias("missing")))
    open_pairs = known.where(F.col("parts") < PARTS).join(least, "query_id", "left").where(
        F.col("least").isNull() | (F.col("score") + (PARTS - F.col("parts")) * F.col("missing") >= F.col("least")))
    scores = whole_totals.unionByName(_totals(open_pairs.select("query_id", "vec_id"), queries, vectors))
    return _ranked(scores, k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def top_scores_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest scores of every hundredth row of ``embeddings`` against all others."""
    return top_scores(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0, 10)
