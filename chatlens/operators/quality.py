"""Load checks: duplicates, send-time rejects and channel-index coverage.

These reports tell whether an archive's load is sound before it is analysed.
They aggregate narrow key columns first, so the wide message payload only
travels for the few keys that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import timestamp_reject_reason
from chatlens.operators.cleaning import MESSAGE_KEY, distinct_channel_index, earliest_deliveries


def duplicate_deliveries(landed: DataFrame) -> DataFrame:
    """Message keys landed more than once, and whether the copies agree.

    Duplicated keys are found on the key columns alone; only their rows are then
    compared in full (copies are equal when all but ``ingested_at`` match,
    null matching null).
    """
    counted = landed.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    repeated = counted.where(F.col("copies") > 1).select(*MESSAGE_KEY)
    rows = landed.join(repeated, MESSAGE_KEY, "left_semi")
    payload = F.struct(*[c for c in landed.columns if c not in MESSAGE_KEY and c != "ingested_at"])
    return rows.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("ingested_at").alias("landings"),
        (F.min(payload) == F.max(payload)).alias("identical"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))


def landed_channels(landed: DataFrame) -> DataFrame:
    """(archive, channel, distinct positions) of every channel holding rows."""
    return landed.groupBy("archive_id", "channel_id").agg(
        F.count_distinct("num").alias("n_messages"))


def unlisted_channels(landed: DataFrame, channel_names: DataFrame) -> DataFrame:
    """Channels with rows but no index entry in their archive."""
    index = channel_names.select("archive_id", "channel_id").distinct()
    return landed_channels(landed).join(index, ["archive_id", "channel_id"], "left_anti")


def unused_index_entries(landed: DataFrame, channel_names: DataFrame) -> DataFrame:
    """Index entries whose channel holds no rows in the archive."""
    used = landed.select("archive_id", "channel_id").distinct()
    return channel_names.join(used, ["archive_id", "channel_id"], "left_anti") \
        .select("archive_id", "channel_id", "channel_name")


def archive_validation_report(landed: DataFrame, channel_names: DataFrame,
                              exports: DataFrame) -> DataFrame:
    """Rows, distinct keys, duplicates, bad send times and index coverage per archive."""
    keys = earliest_deliveries(landed.select(*MESSAGE_KEY, "ingested_at", "raw_ts"), ["raw_ts"])
    index = distinct_channel_index(channel_names).select(
        "archive_id", "channel_id", F.lit(True).alias("_listed"))
    flagged = keys.join(index, ["archive_id", "channel_id"], "left")
    per_archive = flagged.groupBy("archive_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(timestamp_reject_reason(F.col("raw_ts")).isNotNull()).alias("bad_timestamps"),
        F.count_if(F.col("_listed").isNull()).alias("unlisted_messages"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"))
    entries = channel_names.groupBy("archive_id").agg(F.count(F.lit(1)).alias("index_entries"))
    listed = exports.select("archive_id", F.lit(True).alias("_in"))
    report = per_archive.join(entries, "archive_id", "left").join(listed, "archive_id", "left")
    return report.select(
        "archive_id", "n_rows", "messages",
        (F.col("n_rows") - F.col("messages")).alias("duplicate_rows"),
        "bad_timestamps", "unlisted_messages",
        F.coalesce("index_entries", F.lit(0)).cast("long").alias("index_entries"),
        F.coalesce("_in", F.lit(False)).alias("in_exports"),
        "first_ingested_at", "last_ingested_at")


def channel_activity(messages: DataFrame, index: DataFrame) -> DataFrame:
    """Per archive and channel: messages, attachments, first and last send time.

    Aggregates first and attaches the channel name to the (much smaller)
    per-channel result.
    """
    per_channel = messages.groupBy("archive_id", "channel_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("attachments").alias("n_with_attachments"),
        F.min("ts_local").alias("first_ts_local"),
        F.max("ts_local").alias("last_ts_local"),
        F.min("ts_utc").alias("first_ts_utc"))
    named = per_channel.join(index, ["archive_id", "channel_id"], "left")
    return named.select("archive_id", "channel_id", "channel_name", "n_messages",
                        "n_with_attachments", "first_ts_local", "last_ts_local", "first_ts_utc")


def account_zone_changes(exports: DataFrame) -> DataFrame:
    """Accounts whose exports were read with more than one zone name."""
    latest = F.max_by("zone", F.struct("requested_at", "archive_id"))
    per_account = exports.groupBy("account_id").agg(
        F.count_distinct("zone").cast("int").alias("n_zones"),
        F.count(F.lit(1)).cast("int").alias("n_archives"),
        latest.alias("latest_zone"))
    return per_account.where(F.col("n_zones") > 1)
