"""The message tables the jobs start from, built from a folder of datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import sources
from chatlens.functions.text import with_measures
from chatlens.operators.accounts import merge_account_messages
from chatlens.operators.cleaning import clean_landed_messages
from chatlens.operators.ingest import all_clean_messages, ingest_members


def landed_messages(spark: SparkSession, root: str, with_names: bool = False,
                    columns: list[str] | None = None, group: str | None = None) -> DataFrame:
    """Cleaned messages of flattened archives (M of the per-archive analyses).

    ``columns`` lists the cleaned columns the caller reads, so the rest of the
    landed payload is pruned before the dedupe shuffle. ``group`` is as in
    :func:`chatlens.operators.cleaning.deal_by_group`.
    """
    names = sources.channel_names(spark, root) if with_names else None
    return clean_landed_messages(sources.chat_messages(spark, root), sources.exports(spark, root),
                                 names, columns, group)


def member_messages(spark: SparkSession, root: str, with_names: bool = True) -> DataFrame:
    """Cleaned messages of raw member archives."""
    return ingest_members(sources.export_members(spark, root), sources.exports(spark, root),
                          with_names)


def every_message(spark: SparkSession, root: str, with_names: bool = True,
                  columns: list[str] | None = None, group: str | None = None) -> DataFrame:
    """Cleaned messages of both archive forms."""
    return all_clean_messages(sources.chat_messages(spark, root),
                              sources.export_members(spark, root),
                              sources.exports(spark, root),
                              sources.channel_names(spark, root), with_names, columns, group)


#: Cleaned columns that tell when a message was sent; jobs on these alone never scan message text.
SEND_TIME = ["message_id", "ts_utc", "ts_local"]


def account_messages(spark: SparkSession, root: str, with_names: bool = True,
                     columns: list[str] | None = None, measures: list[str] | None = None,
                     group: str | None = None) -> DataFrame:
    """Each account's distinct messages over all its exports (merged).

    ``columns`` names the cleaned columns the caller reads (default: all).
    ``measures`` names numbers to take from the text before the merge, which then
    doesn't carry the text itself. ``group="account_id"`` puts all messages of an account
    into one task, for analyses by account that would shuffle more than the messages.
    """
    if measures:
        columns = [*(columns or []), "contents"]
    messages = every_message(spark, root, with_names, columns, group)
    if measures:
        messages = with_measures(messages, measures)
    if not with_names and columns is None:
        messages = messages.withColumn("channel_name", F.lit(None).cast("string"))
    return merge_account_messages(messages, sources.exports(spark, root))
