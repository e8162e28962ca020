"""Who answers whom, and how fast, in channels that several accounts exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A message answers the one before it if that isn't older than this.
ANSWER_WITHIN = "24 hours"


def replies(messages: DataFrame) -> DataFrame:
    """``(account_id, replied_to_id, channel_id, seconds)`` of every message that answers another account's.

    ``messages`` are the merged messages of all accounts. A channel is put in order day by
    day, so that a busy one is shared by many tasks. Only the first message of a day
    looks back to the day before; what lies further back is too old to be answered.
    """
    day = F.to_date("ts_utc")
    sent = messages.select("channel_id", "account_id", "ts_utc", day.alias("day"), F.struct("ts_utc", "account_id").alias("message"))
    in_order = Window.partitionBy("channel_id", "day").orderBy("ts_utc", "account_id")
    same_day = sent.withColumn("before", F.lag("message").over(in_order))
    last = sent.groupBy("channel_id", F.date_add("day", 1).alias("day")).agg(F.max("message").alias("before"))
    next_day = sent.groupBy("channel_id", "day").agg(F.min("message").alias("message")).join(last, ["channel_id", "day"])
    pairs = same_day.where("before is not null").select("channel_id", "message", "before").unionByName(
        next_day.select("channel_id", "message", "before"))
    answered = (F.col("message.account_id") != F.col("before.account_id")) & (
        F.col("message.ts_utc") <= F.col("before.ts_utc") + F.expr(f"INTERVAL {ANSWER_WITHIN}"))
    seconds = (F.col("message.ts_utc") - F.col("before.ts_utc")).cast("interval second").cast("decimal(18,6)")
    return pairs.where(answered).select(F.col("message.account_id").alias("account_id"), F.col("before.account_id").alias("replied_to_id"),
                                        "channel_id", seconds.alias("seconds"))


def reply_times(messages: DataFrame) -> DataFrame:
    """Per pair of accounts, the replies of the first to the second, their channels and the exact median time.

    Equal times are counted before they are put in order, so what is sorted for a pair
    grows with its distinct times and not with its replies.
    """
    pair = ["account_id", "replied_to_id"]
    found = replies(messages)
    times = found.groupBy(*pair, "seconds").agg(F.count(F.lit(1)).alias("n"))
    up_to = Window.partitionBy(*pair).orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = times.withColumns({"up_to": F.sum("n").over(up_to), "total": F.sum("n").over(Window.partitionBy(*pair))})
    # Of an even number of times, both middle ones count.
    lower = F.min(F.when(2 * F.col("up_to") >= F.col("total"), F.col("seconds")))
    upper = F.min(F.when(2 * F.col("up_to") > F.col("total"), F.col("seconds")))
    medians = ranked.groupBy(*pair).agg(F.sum("n").alias("n_replies"), ((lower.cast("double") + upper.cast("double")) / 2).alias("median_seconds"))
    channels = found.groupBy(*pair).agg(F.count_distinct("channel_id").alias("n_channels"))
    return medians.join(channels, pair).select(*pair, "n_replies", "n_channels", "median_seconds")
