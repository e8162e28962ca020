"""Texts are shuffled once by group; what is counted in them isn't shuffled again."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlens.operators import phrases, words
from chatlens.operators.accounts import merge_account_messages
from chatlens.operators.cleaning import clean_landed_messages
from chatlens.session import materialize

from conftest import rows


def shuffles(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return plan.count("Exchange hashpartitioning")


def texts(spark):
    # Made-up messages of two groups.
    return spark.createDataFrame([(g, f"w{'abcdefg'[i % 7]} and x{'abcde'[i % 5]} again") for g in "pq" for i in range(60)],
                                 "archive_id string, contents string").withColumn("ts_local", F.lit("2024-03-05 10:00:00").cast("timestamp_ntz"))


def test_stored_groups_stay_together(spark):
    stored = materialize(texts(spark).repartition("archive_id"), "texts", ["archive_id"])
    counts = words.word_counts(stored, ["archive_id"])
    assert shuffles(counts) == 0
    assert rows(counts) == rows(words.word_counts(texts(spark), ["archive_id"]))


def test_trends_and_phrases_shuffle_texts_only(spark):
    series = words.word_series(texts(spark), ["archive_id"])
    assert shuffles(words.trend_series(series, ["archive_id"]).drop("series")) == 0
    assert shuffles(phrases.phrase_counts(texts(spark).repartition("archive_id"), ["archive_id"])) == 1


def test_account_messages_are_shuffled_once(spark):
    # Made-up deliveries: two archives of one account share a message, which was landed twice in one of them.
    landed = spark.createDataFrame([("a", "c", 0, "7", "2024-03-05 10:00:00", "old", "", 1), ("b", "c", 0, "7", "2024-03-05 10:00:00", "new", "", 2),
                                    ("b", "c", 0, "7", "2024-03-05 10:00:00", "later", "", 3)],
                                   "archive_id string, channel_id string, num int, raw_id string, raw_ts string, contents string, raw_attachments string, ingested_at int")
    exports = spark.createDataFrame([("a", 1, 1, "UTC"), ("b", 1, 2, "UTC")], "archive_id string, account_id long, requested_at int, zone string")
    dealt, plain = (merge_account_messages(clean_landed_messages(landed, exports, group=group), exports).select(
        "account_id", "message_id", "contents", "n_archives") for group in ("account_id", None))
    assert rows(dealt) == rows(plain) == [(1, "7", "new", 2)]
