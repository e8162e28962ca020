"""Yearly recap of each account's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import text_measure
from chatlens.session import materialize

YEAR = ["account_id", "year"]


def account_year_recap(messages: DataFrame, channel_names: DataFrame) -> DataFrame:
    """Volume, active days, longest streak of days, busiest date and main channel per account and local year.

    ``messages`` are an account's distinct messages; ``channel_names`` has one name
    per account and channel. Everything is taken from daily totals per channel, so
    no step holds more of an account than the dates of a year. A streak ends at New
    Year; of equally busy dates the earliest counts, of channels the first id.
    """
    day = F.to_date("ts_local")
    daily = materialize(messages.groupBy("account_id", F.year("ts_local").alias("year"), day.alias("day"), "channel_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(text_measure(messages, "text_words")).alias("words")), "daily-totals")
    days = daily.groupBy(*YEAR, "day").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    # Consecutive dates have the same distance to their place in the year's active dates.
    place = F.row_number().over(Window.partitionBy(*YEAR).orderBy("day"))
    streaks = days.withColumn("streak", F.date_sub("day", place)).groupBy(*YEAR, "streak").agg(
        F.count(F.lit(1)).alias("length"), F.sum("n").alias("n"), F.sum("words").alias("words"),
        F.min(F.struct((-F.col("n")).alias("n"), "day")).alias("busiest"))
    years = streaks.groupBy(*YEAR).agg(
        F.sum("n").alias("n_messages"), F.sum("words").alias("n_words"), F.sum("length").cast("int").alias("active_days"),
        F.max("length").cast("int").alias("longest_streak"), F.min("busiest").alias("busiest"))
    channels = daily.groupBy(*YEAR, "channel_id").agg(F.sum("n").alias("n")).groupBy(*YEAR).agg(
        F.min_by("channel_id", F.struct(-F.col("n"), "channel_id")).alias("top_channel_id"))
    names = channel_names.select("account_id", F.col("channel_id").alias("top_channel_id"), F.col("channel_name").alias("top_channel_name"))
    return (years.join(channels, YEAR).join(names, ["account_id", "top_channel_id"], "left")
            .select(*YEAR, "n_messages", "n_words", "active_days", "longest_streak", F.col("busiest.day").alias("busiest_date"),
                    (-F.col("busiest.n")).alias("busiest_date_messages"), "top_channel_id", "top_channel_name"))
