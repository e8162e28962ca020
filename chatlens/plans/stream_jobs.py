"""Streaming jobs run to completion over a folder's landed rows or members.

Each run gets a fresh output folder under the shared root; the stream reads the
dataset as files, processes everything available, stops, and the job returns
the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens import sources
from chatlens.session import job_folder
from chatlens.sources.tables import table_path
from chatlens.streaming.landed import LandedMessageStream
from chatlens.streaming.members import ArchiveMemberStream


def _landed(spark: SparkSession, root: str, name: str, counts=()) -> LandedMessageStream:
    job = LandedMessageStream(spark, table_path(root, "chat_messages"),
                              sources.exports(spark, root), sources.channel_names(spark, root),
                              job_folder(spark, name), counts)
    job.run()
    return job


def stream_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned message table kept current from a stream of landed rows."""
    return _landed(spark, root, "stream_message_ingest").clean_table()


def stream_messages_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts per archive kept current from a stream of landed rows."""
    return _landed(spark, root, "stream_messages_by_month", ("month_counts",)).messages_by_month()


def stream_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day counts per archive kept current from a stream of landed rows."""
    return _landed(spark, root, "stream_hourly_activity", ("hour_counts",)).messages_by_hour()


def stream_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per archive kept current from a stream of landed rows."""
    return _landed(spark, root, "stream_word_counts", ("word_counts",)).word_counts()


def stream_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned message table kept current from a stream of raw members."""
    job = ArchiveMemberStream(spark, table_path(root, "export_members"),
                              sources.exports(spark, root), job_folder(spark, "stream_archive_ingest"))
    job.run()
    return job.clean_table()
