"""Load-quality and lineage jobs over both archive forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens import sources
from chatlens.operators import lineage, quality
from chatlens.operators.cleaning import distinct_channel_index
from chatlens.operators.members import parse_channel_index
from chatlens.operators.upserts import ChannelDimensionTable
from chatlens.plans.inputs import every_message, landed_messages
from chatlens.session import job_folder


def archive_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, duplicates, bad send times and index coverage per flattened archive."""
    return quality.archive_validation_report(sources.chat_messages(spark, root),
                                             sources.channel_names(spark, root),
                                             sources.exports(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Landed message keys delivered more than once."""
    return quality.duplicate_deliveries(sources.chat_messages(spark, root))


def unlisted_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels with messages but no index entry."""
    return quality.unlisted_channels(sources.chat_messages(spark, root),
                                     sources.channel_names(spark, root))


def unused_index_entries(spark: SparkSession, root: str) -> DataFrame:
    """Index entries of channels without messages."""
    return quality.unused_index_entries(sources.chat_messages(spark, root),
                                        sources.channel_names(spark, root))


def channel_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per archive and channel activity with the channel name."""
    return quality.channel_activity(landed_messages(spark, root, columns=["ts_local", "attachments"]),
                                    distinct_channel_index(sources.channel_names(spark, root)))


def account_zone_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose exports used different zone names."""
    return quality.account_zone_changes(sources.exports(spark, root))


def export_delta(spark: SparkSession, root: str) -> DataFrame:
    """New, kept and vanished messages of each archive against the previous one."""
    return lineage.export_delta(every_message(spark, root, with_names=False, columns=["message_id"]),
                                sources.exports(spark, root))


def channel_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current name per account and channel, upserted from every channel index
    of both archive forms into a channel table in a new job folder."""
    entries = sources.channel_names(spark, root).unionByName(
        parse_channel_index(sources.export_members(spark, root)))
    table = ChannelDimensionTable(spark, job_folder(spark, "channel_dimension"))
    table.apply(entries, sources.exports(spark, root))
    return table.current()
