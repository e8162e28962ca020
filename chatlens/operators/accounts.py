"""Account-level message table: every message of an account counted once.

A later export of an account repeats the messages of the earlier ones (minus
those deleted in between), so account and corpus analyses first merge all of an
account's archives.  For each (account, message id) the values come from the
latest archive holding it (by request time, then archive id) and within that
archive from the smallest (channel, position).  The merge is one aggregation on
(account, message id); a group holds one row per archive that carries the
message, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatlens.functions.text import MEASURES

MERGED_COLUMNS = ["account_id", "message_id", "archive_id", "first_archive_id", "n_archives",
                  "channel_id", "ts_utc", "ts_local", "contents", "attachments", "channel_name"]


def archive_sequence(exports: DataFrame) -> DataFrame:
    """Number each account's archives 1, 2, ... by (requested_at, archive_id).

    The window holds the archives of one account (a few rows).
    """
    order = Window.partitionBy("account_id").orderBy("requested_at", "archive_id")
    return exports.select("archive_id", "account_id", "requested_at", "zone",
                          F.row_number().over(order).alias("archive_seq"))


def merge_account_messages(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per (account_id, message_id) over the cleaned tables of all archives.

    A single aggregation, partial before its shuffle: the preferred copy is the
    minimum of (-archive sequence, channel_id, num), i.e. the latest archive and
    within it the smallest (channel, position); ``n_archives`` is the size of
    the set of archive sequences, which is bounded by the account's archives
    however many copies a message has.
    """
    # Messages that were dealt out by account bring that column and aren't shuffled again.
    seq = archive_sequence(exports).select("archive_id", "archive_seq", *({"account_id"} - set(messages.columns)))
    tagged = messages.join(seq, "archive_id")
    # Columns that the messages don't carry are left out of the result.
    carried = [c for c in ("archive_id", "channel_id", "ts_utc", "ts_local", "contents", "attachments",
                           "channel_name", *MEASURES) if c in messages.columns]
    payload = F.struct(*carried)
    preference = F.struct((-F.col("archive_seq")).alias("s"), "channel_id", "num")
    merged = tagged.groupBy("account_id", "message_id").agg(
        F.min_by(payload, preference).alias("_v"),
        F.min_by("archive_id", "archive_seq").alias("first_archive_id"),
        F.size(F.collect_set("archive_seq")).cast("int").alias("n_archives"))
    return merged.select("account_id", "message_id", "_v.archive_id", "first_archive_id",
                         "n_archives", *(f"_v.{c}" for c in carried[1:]))
