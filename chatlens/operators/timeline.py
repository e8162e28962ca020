"""Activity and message length over local calendar months and hours of day.

Counts are computed first (partial aggregation absorbs hot groups), then
zero-filled against a spine built from the small aggregated table: twelve months
of every year that has a message, or all 24 hours.  A year without messages gets
no rows, even between active years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatlens.functions import hour_label, month_label
from chatlens.functions.text import text_measure


#: Columns of :func:`calendar_totals` besides its keys.
TOTALS = ["total_messages", "total_length", "total_texts"]


def calendar_totals(messages: DataFrame, by: list[str]) -> DataFrame:
    """Messages, summed length and number of non-null texts by local year, month and hour.

    At most 288 rows a group and year. The functions of this module that count messages
    or take their mean length, but for the crosstabs, accept it in place of the messages.
    """
    length = text_measure(messages, "text_length")
    return with_calendar(messages).groupBy(*by, "year", "month", "hour").agg(
        F.count(F.lit(1)).alias("total_messages"), F.sum(length.cast("long")).alias("total_length"), F.count(length).alias("total_texts"))


def _n_messages(messages: DataFrame) -> Column:
    return F.sum("total_messages") if set(TOTALS) <= set(messages.columns) else F.count(F.lit(1))


def _mean_length(messages: DataFrame) -> Column:
    if set(TOTALS) <= set(messages.columns):
        return F.try_divide(F.sum("total_length"), F.sum("total_texts"))
    return F.avg(text_measure(messages, "text_length"))


def with_calendar(messages: DataFrame) -> DataFrame:
    """Add the local year, month and hour that key every time analysis."""
    if set(TOTALS) <= set(messages.columns):
        return messages
    return (messages.withColumn("year", F.year("ts_local"))
            .withColumn("month", F.month("ts_local"))
            .withColumn("hour", F.hour("ts_local")))


def active_years(messages: DataFrame, by: list[str]) -> DataFrame:
    """The distinct local years with at least one message, per group."""
    return messages.select(*by, F.year("ts_local").alias("year")).distinct()


def month_spine(years: DataFrame, by: list[str]) -> DataFrame:
    """Months 1 to 12 of every (group, year) row of ``years``."""
    return years.select(*by, "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


def messages_and_length_by_hour(messages: DataFrame, by: list[str]) -> DataFrame:
    """Messages and mean length of non-null text per hour of day, in one pass."""
    filled = _hourly(messages, by, [], [_n_messages(messages).alias("n"),
                                        _mean_length(messages).alias("mean_length")])
    return filled.select(*by, "hour", hour_label(F.col("hour")).alias("hour_label"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                         F.coalesce("mean_length", F.lit(0.0)).alias("mean_length"))


def hour_spine(groups: DataFrame, by: list[str]) -> DataFrame:
    """Hours 0 to 23 of every group row."""
    return groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


def _filled(counts: DataFrame, keys: list[str], bucket: str, first: int, last: int,
            values: list[str]) -> DataFrame:
    """Zero-fill buckets ``first..last`` of every ``keys`` group of ``counts``.

    Each group gathers its own buckets (at most ``last - first + 1``, a fixed
    calendar bound) into maps, then emits every bucket; missing ones get null.
    One aggregation over the already aggregated table, no join, so the message
    pipeline below ``counts`` runs once.
    """
    gathered = counts.groupBy(*keys).agg(*[
        F.map_from_entries(F.collect_list(F.struct(bucket, v))).alias(f"_{v}") for v in values])
    spread = gathered.select(*keys, *[f"_{v}" for v in values],
                             F.explode(F.sequence(F.lit(first), F.lit(last))).alias(bucket))
    return spread.select(*keys, bucket, *[F.col(f"_{v}")[F.col(bucket)].alias(v) for v in values])


def _monthly(messages: DataFrame, by: list[str], aggs: list) -> DataFrame:
    cal = with_calendar(messages)
    counts = cal.groupBy(*by, "year", "month").agg(*aggs)
    values = [c for c in counts.columns if c not in (*by, "year", "month")]
    return _filled(counts, [*by, "year"], "month", 1, 12, values)


def _hourly(messages: DataFrame, by: list[str], keys: list[str], aggs: list) -> DataFrame:
    cal = with_calendar(messages)
    counts = cal.groupBy(*by, *keys, "hour").agg(*aggs)
    values = [c for c in counts.columns if c not in (*by, *keys, "hour")]
    return _filled(counts, [*by, *keys], "hour", 0, 23, values)


def messages_by_month(messages: DataFrame, by: list[str]) -> DataFrame:
    """Messages per local calendar month, 12 rows per active year, in date order."""
    filled = _monthly(messages, by, [_n_messages(messages).alias("n")])
    return (filled.select(*by, "year", "month",
                          month_label(F.col("year"), F.col("month")).alias("month_label"),
                          F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy(*by, "year", "month"))


def length_by_month(messages: DataFrame, by: list[str]) -> DataFrame:
    """Mean code-point length of non-null text per local month; empty months are 0."""
    filled = _monthly(messages, by,
                      [_mean_length(messages).alias("mean_length")])
    return (filled.select(*by, "year", "month",
                          month_label(F.col("year"), F.col("month")).alias("month_label"),
                          F.coalesce("mean_length", F.lit(0.0)).alias("mean_length")))


def messages_by_hour(messages: DataFrame, by: list[str]) -> DataFrame:
    """Messages per local hour of day over all dates: 24 rows per group."""
    filled = _hourly(messages, by, [], [_n_messages(messages).alias("n")])
    return (filled.select(*by, "hour", hour_label(F.col("hour")).alias("hour_label"),
                          F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def length_by_hour(messages: DataFrame, by: list[str]) -> DataFrame:
    """Mean length of non-null text per local hour of day: 24 rows per group."""
    filled = _hourly(messages, by, [],
                     [_mean_length(messages).alias("mean_length")])
    return (filled.select(*by, "hour", hour_label(F.col("hour")).alias("hour_label"),
                          F.coalesce("mean_length", F.lit(0.0)).alias("mean_length")))


def messages_by_year_hour(messages: DataFrame, by: list[str]) -> DataFrame:
    """The 24-hour profile of every active local year, with the year's total."""
    filled = _hourly(messages, by, ["year"], [_n_messages(messages).alias("n")])
    n = F.coalesce("n", F.lit(0)).cast("long")
    # The window holds the 24 rows of one group and year, already together
    # after the fill's aggregation.
    year_window = Window.partitionBy(*by, "year")
    return (filled.select(*by, "year", "hour", hour_label(F.col("hour")).alias("hour_label"),
                          n.alias("n"))
            .withColumn("year_total", F.sum("n").over(year_window).cast("long")))


def length_by_year_hour(messages: DataFrame, by: list[str]) -> DataFrame:
    """Mean length of non-null text per active local year and hour of day."""
    filled = _hourly(messages, by, ["year"],
                     [_mean_length(messages).alias("mean_length")])
    return (filled.select(*by, "year", "hour", hour_label(F.col("hour")).alias("hour_label"),
                          F.coalesce("mean_length", F.lit(0.0)).alias("mean_length")))


def hour_share(hourly: DataFrame, by: list[str]) -> DataFrame:
    """Add each hour's share of its group's messages (24-row windows)."""
    total = F.sum("n").over(Window.partitionBy(*by))
    return hourly.withColumn("share", F.col("n") / total)


def _crosstab(messages: DataFrame, by: list[str], field: str, buckets: range,
              prefix: str, measure: str) -> DataFrame:
    """One row per group and active year, one column per bucket.

    A single conditional aggregation, so the pivot needs no second pass and no
    join; years only appear when they hold a message.
    """
    cal = with_calendar(messages)
    cols = []
    for b in buckets:
        name = f"{prefix}{b:02d}"
        hit = F.col(field) == b
        if measure == "count":
            cols.append(F.count_if(hit).cast("long").alias(name))
        else:
            length = text_measure(messages, "text_length")
            cols.append(F.coalesce(F.avg(F.when(hit, length)), F.lit(0.0)).alias(name))
    return cal.groupBy(*by, "year").agg(*cols)


def month_crosstab(messages: DataFrame, by: list[str], measure: str = "count") -> DataFrame:
    """Year by month matrix (m01..m12) of message counts or mean lengths."""
    return _crosstab(messages, by, "month", range(1, 13), "m", measure)


def hour_crosstab(messages: DataFrame, by: list[str], measure: str = "count") -> DataFrame:
    """Year by hour matrix (h00..h23) of message counts or mean lengths."""
    return _crosstab(messages, by, "hour", range(0, 24), "h", measure)
