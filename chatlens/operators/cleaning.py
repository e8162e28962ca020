"""Landed message rows -> the cleaned, zone-aware message table.

A flattened archive lands one row per message per delivery.  Cleaning keeps one
row per message key (archive, channel, position) taken from its earliest
delivery, rejects send times that are not offset-free UTC wall times (they go to
a quarantine table instead of failing the run), converts the rest to the zone
the exporter chose, and attaches the channel name from the archive's index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import (blank_to_null, localize, parse_utc_timestamp,
                                strip_leading_zeros, timestamp_reject_reason)

MESSAGE_KEY = ["archive_id", "channel_id", "num"]
CLEAN_COLUMNS = ["archive_id", "channel_id", "num", "message_id", "ts_utc", "ts_local",
                 "contents", "attachments", "channel_name"]
RAW_MESSAGE_COLUMNS = ["archive_id", "channel_id", "num", "raw_id", "raw_ts", "contents",
                       "raw_attachments"]


# Tie-break order of the landed payload.  Copies landed at the same time are
# meant to be equal; should they differ, the smallest values in this order win.
# Dropping a suffix of it never changes the values chosen for the columns kept,
# so jobs that do not read the text leave it out of the shuffle entirely.
PAYLOAD_ORDER = ["raw_ts", "raw_id", "raw_attachments", "contents"]
# Raw column each cleaned column is derived from.
SOURCE_COLUMN = {"message_id": "raw_id", "ts_utc": "raw_ts", "ts_local": "raw_ts",
                 "contents": "contents", "attachments": "raw_attachments"}


def payload_for(columns: list[str] | None) -> list[str]:
    """The shortest prefix of the payload order that yields ``columns``
    (cleaned column names); all of it when ``columns`` is None."""
    if columns is None:
        return list(PAYLOAD_ORDER)
    needed = {"raw_ts"} | {SOURCE_COLUMN[c] for c in columns if c in SOURCE_COLUMN}
    last = max(PAYLOAD_ORDER.index(c) for c in needed)
    return PAYLOAD_ORDER[:last + 1]


def deal_by_group(rows: DataFrame, exports: DataFrame, group: str | None) -> DataFrame:
    """The rows with all of an archive or account (``group``: archive_id or account_id) in one task.

    Later steps that group by it then don't shuffle. Rows of archives that ``exports``
    doesn't list may be left out.
    """
    if group is None:
        return rows
    if group not in rows.columns:
        rows = rows.join(exports.select("archive_id", group), "archive_id")
    return rows.repartition(group)


def earliest_deliveries(landed: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per message key: the values of its earliest-ingested copy, plus
    ``copies`` (rows landed for the key) and the first and last ingestion time.

    ``payload`` is a prefix of :data:`PAYLOAD_ORDER` (default: all of it).  The
    key is fine-grained (a position in a channel file), so the shuffle has no
    hot key even when one channel holds a large share of all rows.  Rows that
    :func:`deal_by_group` has dealt out aren't shuffled again.
    """
    payload = payload if payload is not None else list(PAYLOAD_ORDER)
    key = [*MESSAGE_KEY, *(["account_id"] if "account_id" in landed.columns else [])]
    first = F.min(F.struct("ingested_at", *payload))
    return (landed.groupBy(*key)
            .agg(first.alias("_first"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .select(*key, "_first.*", "copies", "first_ingested_at",
                    "last_ingested_at"))


def archive_zones(exports: DataFrame) -> DataFrame:
    """(archive_id, zone, account_id, requested_at) of every listed archive."""
    return exports.select("archive_id", "zone", "account_id", "requested_at")


def distinct_channel_index(channel_names: DataFrame) -> DataFrame:
    """One index entry per (archive, channel); repeated entries are copies."""
    return channel_names.dropDuplicates(["archive_id", "channel_id"]) \
        .select("archive_id", "channel_id", "channel_name")


def clean_raw_messages(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Clean raw message rows (one per key) of archives listed in ``exports``.

    Keeps rows with an accepted send time; returns the clean columns without
    ``channel_name`` (see :func:`attach_channel_names`), leaving out those whose
    raw column ``raw`` does not carry.
    """
    ts_utc = parse_utc_timestamp(F.col("raw_ts"))
    zoned = raw.join(archive_zones(exports).select("archive_id", "zone"), "archive_id")
    present = set(raw.columns)
    out = [F.col("archive_id"), F.col("channel_id"), F.col("num")]
    if "account_id" in present:
        out.append(F.col("account_id"))
    if "raw_id" in present:
        out.append(strip_leading_zeros(F.col("raw_id")).alias("message_id"))
    out += [F.col("ts_utc"), localize(F.col("ts_utc"), F.col("zone")).alias("ts_local")]
    if "contents" in present:
        out.append(F.col("contents"))
    if "raw_attachments" in present:
        out.append(blank_to_null(F.col("raw_attachments")).alias("attachments"))
    return zoned.withColumn("ts_utc", ts_utc).where(F.col("ts_utc").isNotNull()).select(*out)


def attach_channel_names(messages: DataFrame, index: DataFrame) -> DataFrame:
    """Left join of the channel name; an unlisted channel keeps a null name.

    The index grows with the archives, so no broadcast is forced: Spark
    broadcasts it only when its measured size is below the threshold, and
    adaptive execution splits a skewed (archive, channel) partition otherwise.
    """
    return messages.join(index, ["archive_id", "channel_id"], "left").select(*CLEAN_COLUMNS)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw message rows (one per key) whose send time is rejected, with a reason."""
    return (raw.withColumn("reason", timestamp_reject_reason(F.col("raw_ts")))
            .where(F.col("reason").isNotNull())
            .select("archive_id", "channel_id", "num", "raw_ts", "reason"))


def clean_landed_messages(chat_messages: DataFrame, exports: DataFrame,
                          channel_names: DataFrame | None = None,
                          columns: list[str] | None = None, group: str | None = None) -> DataFrame:
    """The cleaned message table of flattened archives.

    With ``channel_names`` the table carries ``channel_name``; without, the
    join is skipped, which analyses that never read the name should prefer.
    ``columns`` names the cleaned columns a job reads (default: all); raw
    columns no job needs are neither scanned nor shuffled.  ``group`` is as in
    :func:`deal_by_group`; with ``account_id`` the table has that column too.
    """
    landed = deal_by_group(chat_messages.select(*MESSAGE_KEY, "ingested_at", *payload_for(columns)), exports, group)
    unnamed = clean_raw_messages(earliest_deliveries(landed, payload_for(columns)), exports)
    if channel_names is None:
        return unnamed
    return attach_channel_names(unnamed, distinct_channel_index(channel_names))


def landed_timestamp_quarantine(chat_messages: DataFrame) -> DataFrame:
    """Message keys of flattened archives whose earliest copy has a bad send time."""
    landed = chat_messages.select(*MESSAGE_KEY, "ingested_at", "raw_ts")
    return quarantine_rows(earliest_deliveries(landed, ["raw_ts"]))
