"""Monthly message volume forecast per account.

The history of an account is its zero-filled monthly count from its first
message up to the month before its latest export; the month of the export itself
is not over yet and would bend the trend down.  A least-squares line over the whole
history (SQL regression aggregates, one group per account) is extended over the
months after the export; forecasts never go below 0.  An account whose only month
is that of its export is forecast from that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import month_label

HORIZON = 3


def _month_index(year, month):
    return year * 12 + (month - 1)


def monthly_history(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """(account_id, t, n): zero-filled monthly counts, t a running month index."""
    counts = messages.groupBy("account_id", _month_index(F.year("ts_local"), F.month("ts_local")).alias("t")) \
        .agg(F.count(F.lit(1)).alias("n"))
    latest = exports.groupBy("account_id").agg(
        _month_index(F.year(F.max("requested_at")), F.month(F.max("requested_at"))).alias("t_last"))
    span = counts.groupBy("account_id").agg(F.min("t").alias("t_first")).join(latest, "account_id")
    # One row per month between the first message and the latest export.
    months = span.select("account_id", "t_last", (F.col("t_first") >= F.col("t_last")).alias("only_month"), F.explode(
        F.sequence(F.col("t_first"), F.greatest(F.col("t_first"), F.col("t_last")))).alias("t"))
    return months.join(counts, ["account_id", "t"], "left") \
        .select("account_id", "t", "t_last", "only_month", F.coalesce("n", F.lit(0)).alias("n"))


def monthly_volume_forecast(messages: DataFrame, exports: DataFrame,
                            horizon: int = HORIZON) -> DataFrame:
    """Forecast of the next ``horizon`` months after each account's latest export."""
    hist = monthly_history(messages, exports)
    complete = hist.where((F.col("t") < F.col("t_last")) | F.col("only_month"))
    fit = complete.groupBy("account_id").agg(
        F.max("t_last").alias("t_last"),
        F.count(F.lit(1)).cast("int").alias("history_months"),
        F.avg("n").alias("mean_n"),
        F.regr_slope("n", "t").alias("slope"),
        F.regr_intercept("n", "t").alias("intercept"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    t = F.col("t_last") + F.col("horizon")
    line = F.when(F.col("slope").isNull(), F.col("mean_n")) \
        .otherwise(F.col("intercept") + F.col("slope") * t)
    year = F.floor(t / 12).cast("int")
    month = (F.pmod(t, F.lit(12)) + 1).cast("int")
    return ahead.select("account_id", year.alias("year"), month.alias("month"),
                        month_label(year, month).alias("month_label"),
                        F.col("horizon").cast("int").alias("horizon"),
                        F.greatest(line, F.lit(0.0)).alias("forecast_n"),
                        "history_months", F.col("slope").alias("trend_per_month"))
