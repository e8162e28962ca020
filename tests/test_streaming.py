"""Streaming jobs equal their batch counterparts, across stops and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlens import sources
from chatlens.operators.cleaning import clean_landed_messages, landed_timestamp_quarantine
from chatlens.operators.ingest import ingest_members, member_timestamp_quarantine
from chatlens.operators.members import malformed_members
from chatlens.operators import timeline, words
from chatlens.streaming.landed import COUNTS, LandedMessageStream
from chatlens.streaming.members import ArchiveMemberStream

from conftest import rows


def _chunks(df, column, n, folder):
    """Write ``df`` as n Parquet files split by quantiles of ``column``."""
    bounds = df.approxQuantile(column, [i / n for i in range(1, n)], 0.0)
    edges = [None, *bounds, None]
    for i in range(n):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(column) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(column) <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/chunk={i:03d}")


def test_landed_stream_restarts_without_loss_or_repeats(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    landed = sources.chat_messages(spark, root)
    exports = sources.exports(spark, root)
    names = sources.channel_names(spark, root)
    staged = f"{scratch}/staged"
    _chunks(landed.withColumn("_t", F.unix_micros("ingested_at")), "_t", 4, staged)
    source = f"{scratch}/source"
    out = f"{scratch}/out"
    # Feed the chunks in ingestion order, two per run, one file per batch.
    for first in (0, 2):
        for i in (first, first + 1):
            spark.read.parquet(f"{staged}/chunk={i:03d}").drop("_t") \
                .write.mode("append").parquet(source)
        job = LandedMessageStream(spark, source, exports, names, out, COUNTS, max_files_per_trigger=1)
        job.run()
    assert rows(job.clean_table()) == rows(clean_landed_messages(landed, exports, names))
    assert rows(job.quarantine_table()) == rows(landed_timestamp_quarantine(landed))
    clean = clean_landed_messages(landed, exports)
    assert rows(job.messages_by_month()) == rows(timeline.messages_by_month(clean, ["archive_id"]))
    assert rows(job.messages_by_hour()) == rows(timeline.messages_by_hour(clean, ["archive_id"]))
    assert rows(job.word_counts()) == rows(words.word_counts(clean, ["archive_id"]))


def test_member_stream_fills_names_from_a_late_index(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    members = sources.export_members(spark, root)
    exports = sources.exports(spark, root)
    source = f"{scratch}/members"
    # Message files land first, the indexes afterwards.
    is_index = F.col("member_path") == "Messages/index.json"
    members.where(~is_index).write.parquet(f"{source}/part=0")
    out = f"{scratch}/out"
    job = ArchiveMemberStream(spark, source, exports, out)
    job.run()
    assert job.clean_table().where(F.col("channel_name").isNotNull()).count() == 0
    members.where(is_index).write.parquet(f"{source}/part=1")
    job.run()
    assert rows(job.clean_table()) == rows(ingest_members(members, exports))
    assert rows(job.malformed_table()) == rows(malformed_members(members))
    assert rows(job.quarantine_table()) == rows(member_timestamp_quarantine(members))
