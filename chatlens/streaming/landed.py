"""Streaming ingestion of landed message rows of flattened archives.

Each micro-batch keeps the earliest copy of every message key in the batch,
drops keys that earlier batches already wrote (the input arrives in ingestion
order, so the first copy seen is the earliest), and writes:

* ``keys``        every newly seen key (clean or quarantined),
* ``clean``       the cleaned rows of the new keys, with channel names,
* ``quarantine``  new keys whose send time is rejected,
* ``month_counts``, ``hour_counts``, ``word_counts``  (optional) the counts
  contributed by the batch's new clean rows.

Current results are the union of the batch folders (counts summed), so they
can be read at any time while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions import hour_label, month_label, tokenize
from chatlens.operators.cleaning import (MESSAGE_KEY, attach_channel_names, clean_raw_messages,
                                         distinct_channel_index, earliest_deliveries,
                                         quarantine_rows)
from chatlens.operators.timeline import hour_spine, month_spine
from chatlens.sources.tables import CHAT_MESSAGES_SCHEMA
from chatlens.streaming.batches import file_stream, read_table, run_stream, write_batch

KEY_SCHEMA = "archive_id string, channel_id string, num int, bucket int"
# Keys written so far are stored by a hash bucket of the archive, so a batch
# only reads the keys of the buckets its own archives fall in.
KEY_BUCKETS = 64
CLEAN_SCHEMA = ("archive_id string, channel_id string, num int, message_id string, "
                "ts_utc timestamp_ntz, ts_local timestamp_ntz, contents string, "
                "attachments string, channel_name string")
QUARANTINE_SCHEMA = "archive_id string, channel_id string, num int, raw_ts string, reason string"
MONTH_SCHEMA = "archive_id string, year int, month int, n long"
HOUR_SCHEMA = "archive_id string, hour int, n long"
WORD_SCHEMA = "archive_id string, word string, n long"

COUNTS = ("month_counts", "hour_counts", "word_counts")


class LandedMessageStream:
    """Keeps the cleaned message table (and optional counts) of a stream of
    landed rows current.

    ``source`` is a folder (or file) of Parquet files with the landed-row
    schema; ``exports`` and ``channel_names`` are static lookups.
    """

    def __init__(self, spark: SparkSession, source: str, exports: DataFrame,
                 channel_names: DataFrame, out: str, counts: tuple[str, ...] = (),
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.exports = exports
        self.index = distinct_channel_index(channel_names)
        self.out = out
        self.counts = counts
        self.max_files = max_files_per_trigger

    def stream(self) -> DataFrame:
        return file_stream(self.spark, self.source, CHAT_MESSAGES_SCHEMA, self.max_files)

    def process(self, batch: DataFrame, epoch: int) -> None:
        first = earliest_deliveries(batch).withColumn(
            "bucket", F.pmod(F.xxhash64("archive_id"), F.lit(KEY_BUCKETS)).cast("int")).persist()
        # At most KEY_BUCKETS small integers.
        touched = [r.bucket for r in first.select("bucket").distinct().collect()]
        seen = read_table(self.spark, self.out, "keys", KEY_SCHEMA, before_epoch=epoch) \
            .where(F.col("bucket").isin(touched))
        new = first.join(seen.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        new = new.persist()
        try:
            write_batch(new.select(*MESSAGE_KEY, "bucket"), self.out, "keys", epoch,
                        partition_by=["bucket"])
            write_batch(quarantine_rows(new), self.out, "quarantine", epoch)
            clean = clean_raw_messages(new, self.exports)
            write_batch(attach_channel_names(clean, self.index), self.out, "clean", epoch)
            self._write_counts(clean, epoch)
        finally:
            new.unpersist()
            first.unpersist()

    def _write_counts(self, clean: DataFrame, epoch: int) -> None:
        if "month_counts" in self.counts:
            months = clean.groupBy("archive_id", F.year("ts_local").alias("year"),
                                   F.month("ts_local").alias("month")).agg(
                F.count(F.lit(1)).alias("n"))
            write_batch(months, self.out, "month_counts", epoch)
        if "hour_counts" in self.counts:
            hours = clean.groupBy("archive_id", F.hour("ts_local").alias("hour")).agg(
                F.count(F.lit(1)).alias("n"))
            write_batch(hours, self.out, "hour_counts", epoch)
        if "word_counts" in self.counts:
            # The texts are shuffled by archive and their words counted where they are, since words take up more.
            texts = clean.select("archive_id", "contents").repartition("archive_id")
            words = texts.select("archive_id", F.explode(tokenize(F.col("contents"))).alias("word"))
            write_batch(words.groupBy("archive_id", "word").agg(F.count(F.lit(1)).alias("n")),
                        self.out, "word_counts", epoch)

    def run(self, available_now: bool = True):
        return run_stream(self.stream(), self.process, f"{self.out}/_checkpoint", available_now)

    # Current results -----------------------------------------------------

    def clean_table(self) -> DataFrame:
        return read_table(self.spark, self.out, "clean", CLEAN_SCHEMA).drop("epoch")

    def quarantine_table(self) -> DataFrame:
        return read_table(self.spark, self.out, "quarantine", QUARANTINE_SCHEMA).drop("epoch")

    def messages_by_month(self) -> DataFrame:
        deltas = read_table(self.spark, self.out, "month_counts", MONTH_SCHEMA)
        counts = deltas.groupBy("archive_id", "year", "month").agg(F.sum("n").alias("n"))
        spine = month_spine(counts.select("archive_id", "year").distinct(), ["archive_id"])
        filled = spine.join(counts, ["archive_id", "year", "month"], "left")
        return filled.select("archive_id", "year", "month",
                             month_label(F.col("year"), F.col("month")).alias("month_label"),
                             F.coalesce("n", F.lit(0)).cast("long").alias("n"))

    def messages_by_hour(self) -> DataFrame:
        deltas = read_table(self.spark, self.out, "hour_counts", HOUR_SCHEMA)
        counts = deltas.groupBy("archive_id", "hour").agg(F.sum("n").alias("n"))
        spine = hour_spine(counts.select("archive_id").distinct(), ["archive_id"])
        filled = spine.join(counts, ["archive_id", "hour"], "left")
        return filled.select("archive_id", "hour", hour_label(F.col("hour")).alias("hour_label"),
                             F.coalesce("n", F.lit(0)).cast("long").alias("n"))

    def word_counts(self) -> DataFrame:
        deltas = read_table(self.spark, self.out, "word_counts", WORD_SCHEMA)
        return deltas.groupBy("archive_id", "word").agg(F.sum("n").cast("long").alias("n"))
