"""Ranking counted items without moving a whole vocabulary into one task.

A window ordered by count over all of a group's words would put the group's
entire vocabulary into one partition.  Ranks only depend on counts, so they are
computed on the table of *distinct counts* per group (at most about
sqrt(2 x words) rows per group), and joined back.  Top-k lists use Spark's
per-group limit, which trims each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatlens.operators.running import with_running_total
from chatlens.session import materialize


#: A key with more than one in so many rows is joined by broadcast, so at most this many keys are.
FREQUENT_SHARE = 10_000


def join_key_totals(rows: DataFrame, totals: DataFrame, keys: list[str], size: str = "n_rows") -> DataFrame:
    """Join ``totals``, one row per key of ``rows``, without a hot key in any task.

    ``size`` is the column of ``totals`` that tells how many of ``rows`` have the
    key; it is left out of the result. Keys that hold more than one row in
    ``FREQUENT_SHARE`` can't be more than that many, so they are sent to all tasks.
    The others are joined as usual. Both tables are read twice, so they should be
    stored.
    """
    share = totals.select(F.sum(size) / FREQUENT_SHARE).scalar()
    frequent = F.broadcast(totals.where(F.col(size) > share).drop(size))
    rare = rows.join(frequent.select(*keys), keys, "left_anti").join(totals.where(F.col(size) <= share).drop(size), keys)
    return rows.join(frequent, keys).unionByName(rare)


def with_count_ranks(counts: DataFrame, by: list[str], n: str = "n") -> DataFrame:
    """Add ``rank_min`` (1 + items with a greater count) and ``rank_max``
    (items with a greater or equal count) within each group.

    Most words are used once, so the join on the count sees to frequent keys.
    ``counts`` should be stored, as it is read several times.
    """
    freq = counts.groupBy(*by, n).agg(F.count(F.lit(1)).alias("_tied"))
    if by:
        running = Window.partitionBy(*by).orderBy(F.desc(n)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        freq = freq.withColumn("rank_max", F.sum("_tied").over(running))
    else:
        freq = with_running_total(freq, [F.desc(n)], "_tied", "rank_max")
    freq = (freq.withColumn("rank_max", F.col("rank_max").cast("long"))
            .withColumn("rank_min", (F.col("rank_max") - F.col("_tied") + 1).cast("long")))
    return join_key_totals(counts, materialize(freq, "count_ranks"), [*by, n], "_tied")


def top_k(counts: DataFrame, by: list[str], order: list[Column], k: int,
          position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    With groups, ``row_number() <= k`` becomes a per-group limit applied before
    and after the shuffle.  Without groups it is a distributed take-ordered.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return counts.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
    head = counts.orderBy(*order).limit(k)
    # At most k rows remain, so one partition suffices for the numbering.
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def rank_within(survivors: DataFrame, by: list[str], n: str = "n",
                rank: str = "rank") -> DataFrame:
    """Minimum rank by count among the rows of a top-k prefix.

    Every item with a greater count precedes the cut, so this equals the rank
    over the whole vocabulary.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(n))
    return survivors.withColumn(rank, F.rank().over(w).cast("long"))
