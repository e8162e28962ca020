"""Chat sessions: stretches of messages without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A longer pause than this ends a session.
PAUSE = "30 minutes"


def account_chat_sessions(messages: DataFrame) -> DataFrame:
    """One row per account and session, numbered from 1 in time order.

    Messages in the same half hour of the clock are never more than the pause
    apart, so they are first put together by an ordinary aggregation. Only these
    half hours, at most 48 a day however much an account writes, are then put in
    order to find the pauses.
    """
    blocks = messages.groupBy("account_id", F.window("ts_utc", PAUSE).alias("block")).agg(
        F.min("ts_utc").alias("start_utc"), F.max("ts_utc").alias("end_utc"),
        F.count(F.lit(1)).alias("n"), F.collect_set("channel_id").alias("channels"))
    in_order = Window.partitionBy("account_id").orderBy("start_utc")
    paused = F.col("start_utc") > F.lag("end_utc").over(in_order) + F.expr(f"INTERVAL {PAUSE}")
    numbered = (blocks.withColumn("starts", F.coalesce(paused, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(in_order).cast("int")))
    sessions = numbered.groupBy("account_id", "session").agg(
        F.min("start_utc").alias("start_utc"), F.max("end_utc").alias("end_utc"),
        F.sum("n").alias("n_messages"),
        F.size(F.array_distinct(F.flatten(F.collect_list("channels")))).alias("n_channels"))
    lasted = (F.col("end_utc") - F.col("start_utc")).cast("interval second").cast("decimal(18,6)").cast("double")
    return sessions.select("account_id", "session", "start_utc", "end_utc", lasted.alias("duration_seconds"),
                           "n_messages", "n_channels")
