"""Streaming ingestion of raw archive members.

Members arrive in any order: a message file may land before or after its
archive's index.  Each micro-batch writes the cleaned rows of its message files
(without names), the entries of its index members, its malformed members and
its quarantined send times.  The cleaned table attaches names when it is read,
so an index that lands later fills the names of rows written earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators.cleaning import CLEAN_COLUMNS, attach_channel_names, clean_raw_messages
from chatlens.operators.members import (malformed_members, parse_channel_index,
                                        parse_message_members)
from chatlens.operators.cleaning import quarantine_rows
from chatlens.sources.tables import EXPORT_MEMBERS_SCHEMA
from chatlens.streaming.batches import file_stream, read_table, run_stream, write_batch

ROW_SCHEMA = ("archive_id string, channel_id string, num int, message_id string, "
              "ts_utc timestamp_ntz, ts_local timestamp_ntz, contents string, attachments string")
INDEX_SCHEMA = "archive_id string, channel_id string, channel_name string"
MALFORMED_SCHEMA = "archive_id string, member_path string, kind string, body_chars long"
QUARANTINE_SCHEMA = "archive_id string, channel_id string, num int, raw_ts string, reason string"


class ArchiveMemberStream:
    """Keeps the cleaned message table of a stream of raw members current."""

    def __init__(self, spark: SparkSession, source: str, exports: DataFrame, out: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.exports = exports
        self.out = out
        self.max_files = max_files_per_trigger

    def stream(self) -> DataFrame:
        return file_stream(self.spark, self.source, EXPORT_MEMBERS_SCHEMA, self.max_files)

    def process(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            raw = parse_message_members(batch)
            write_batch(clean_raw_messages(raw, self.exports), self.out, "rows", epoch)
            write_batch(parse_channel_index(batch), self.out, "index", epoch)
            write_batch(malformed_members(batch), self.out, "malformed", epoch)
            write_batch(quarantine_rows(raw), self.out, "quarantine", epoch)
        finally:
            batch.unpersist()

    def run(self, available_now: bool = True):
        return run_stream(self.stream(), self.process, f"{self.out}/_checkpoint", available_now)

    def clean_table(self) -> DataFrame:
        rows = read_table(self.spark, self.out, "rows", ROW_SCHEMA).drop("epoch")
        index = read_table(self.spark, self.out, "index", INDEX_SCHEMA).drop("epoch") \
            .dropDuplicates(["archive_id", "channel_id"])
        return attach_channel_names(rows, index).select(*CLEAN_COLUMNS)

    def malformed_table(self) -> DataFrame:
        return read_table(self.spark, self.out, "malformed", MALFORMED_SCHEMA).drop("epoch")

    def quarantine_table(self) -> DataFrame:
        return read_table(self.spark, self.out, "quarantine", QUARANTINE_SCHEMA).drop("epoch")
