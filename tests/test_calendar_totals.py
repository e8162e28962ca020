"""Calendar tables are the same from hourly totals as from the messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlens.operators import timeline
from conftest import rows


def test_totals_give_the_same_tables(spark):
    # Made up for the test: null and empty texts, and an archive without any text.
    sent = [(1, "2020-01-31 23:59:59", "abc"), (1, "2020-01-01 23:00:00", None), (1, "2020-02-01 00:00:00", ""),
            (1, "2021-02-01 00:00:00", "ab"), (1, "2021-02-03 00:10:00", "abcde"), (2, "2020-06-01 12:00:00", None)]
    messages = spark.createDataFrame(sent, "archive_id long, t string, contents string").withColumn("ts_local", F.col("t").cast("timestamp_ntz"))
    totals = timeline.calendar_totals(messages, ["archive_id"]).coalesce(1).cache()
    for table in (timeline.length_by_month, timeline.length_by_year_hour, timeline.messages_by_month, timeline.messages_by_year_hour,
                  timeline.length_by_hour, timeline.messages_by_hour):
        assert rows(table(totals, ["archive_id"])) == rows(table(messages, ["archive_id"])), table.__name__
