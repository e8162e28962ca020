"""Block-wise scoring of query vectors against all vectors.

Queries are split into groups and candidates into lanes. Each pair of a group and
a lane is a unit of work that streams its candidates past its queries, so memory
holds one group of queries and one batch of candidates, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries that one unit of work holds.
GROUP_QUERIES = 2048
#: Candidates that a lane has at least; each lane gives results of its own for every query.
LANE_CANDIDATES = 8192


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` without vectors that are null or hold null or non-finite components.

    Shorter vectors are filled up with zeros to the longest, which changes no
    inner product. Each ``vec_id`` has one row: if it is repeated, the smallest of its
    usable vectors counts, compared component by component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(vector).isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def deal_units(queries: DataFrame, candidates: DataFrame, *keys: str) -> DataFrame:
    """Rows of both tables for every unit of work, queries first.

    ``queries`` has ``vec_id, vector, cutoff`` and ``candidates`` has ``vec_id,
    vector``; both may have ``keys`` that must be equal within a unit.
    """
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    lanes = max(1, min(parts // groups, candidates.count() // LANE_CANDIDATES))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = (queries.withColumn("group", dealt(groups)).withColumn("lane", every(lanes)).withColumn("is_candidate", F.lit(False))
            .unionByName(candidates.withColumn("lane", dealt(lanes)).withColumn("group", every(groups))
                         .withColumn("is_candidate", F.lit(True)).withColumn("cutoff", F.lit(None).cast("double"))))
    unit = F.concat_ws("-", *keys, "group", "lane").alias("unit")
    return (rows.select(unit, "is_candidate", *keys, "vec_id", "vector", "cutoff")
            .repartition(parts, "unit").sortWithinPartitions("unit", "is_candidate", "vec_id"))


def fold_units(start: Callable[[pa.Table], Any], step: Callable[[Any, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]],
               finish: Callable[[Any], Iterable[pa.RecordBatch]]) -> Callable:
    """A ``mapInArrow`` function over dealt units.

    ``start`` makes a state from the queries of a unit, ``step`` takes the ids and
    the matrix of a batch of candidates, and ``finish`` closes the unit. The last
    two give result batches.
    """
    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, queries, state = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit").to_numpy(zero_copy_only=False)
            kinds = batch.column("is_candidate").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero((units[1:] != units[:-1]) | (kinds[1:] != kinds[:-1])) + 1).tolist(), len(units)]
            for at, end in zip(starts, starts[1:]):
                if units[at] != unit:
                    if state is not None:
                        yield from finish(state)
                    unit, queries, state = units[at], [], None
                part = batch.slice(at, end - at)
                if not kinds[at]:
                    queries.append(part)
                elif queries or state is not None:
                    if state is None:
                        state, queries = start(pa.Table.from_batches(queries)), []
                    yield from step(state, part.column("vec_id").to_numpy(), matrix(part.column("vector")))
        if state is not None:
            yield from finish(state)
    return fold


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


class Best:
    """The k highest scores of each query so far; of equal scores the smaller id is better."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.vec_id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        query, vec_id, score = (np.concatenate(x) for x in ((self.query, query), (self.vec_id, vec_id), (self.score, score)))
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, last = order[place < self.k], query[place == self.k - 1]
        self.least[last] = score[order][np.searchsorted(query[place < self.k], last, side="right") - 1]
        self.query, self.vec_id, self.score = query[place < self.k], vec_id[order], score[order]
