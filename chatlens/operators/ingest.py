"""Both archive forms -> one cleaned message table.

Raw member archives are parsed (see :mod:`chatlens.operators.members`) and then
cleaned exactly like flattened rows: accepted UTC send times only, the
archive's zone, '' attachments as null and the channel name from the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlens.operators.cleaning import (CLEAN_COLUMNS, MESSAGE_KEY, attach_channel_names,
                                         clean_landed_messages, clean_raw_messages, deal_by_group,
                                         quarantine_rows)
from chatlens.operators.members import parse_channel_index, parse_message_members


def ingest_members(members: DataFrame, exports: DataFrame, with_names: bool = True) -> DataFrame:
    """The cleaned message table of raw member archives listed in ``exports``."""
    unnamed = clean_raw_messages(parse_message_members(members), exports)
    if not with_names:
        return unnamed
    return attach_channel_names(unnamed, parse_channel_index(members))


def member_timestamp_quarantine(members: DataFrame) -> DataFrame:
    """Parsed member rows whose send time is rejected, with the reason."""
    return quarantine_rows(parse_message_members(members))


def all_clean_messages(chat_messages: DataFrame, members: DataFrame, exports: DataFrame,
                       channel_names: DataFrame | None = None,
                       with_names: bool = True, columns: list[str] | None = None,
                       group: str | None = None) -> DataFrame:
    """Union of the cleaned tables of both archive forms (disjoint archives).

    Channel names need ``channel_names``, the index of the landed archives.
    ``columns`` names the cleaned columns that are read besides the message key;
    the rest is neither scanned nor shuffled. ``group`` (archive_id or account_id) puts
    all messages of an archive or account into one task, for analyses by it; it can't be
    combined with channel names.
    """
    if with_names and group:
        raise ValueError("messages with channel names can't be dealt out by group")
    if with_names and channel_names is None:
        raise ValueError("channel names need the channel_names table; pass it or with_names=False")
    landed = clean_landed_messages(chat_messages, exports, channel_names if with_names else None,
                                   None if with_names else columns, group)
    raw = ingest_members(members, exports, with_names)
    cols = [c for c in CLEAN_COLUMNS if (with_names or c != "channel_name")
            and (columns is None or c in columns or c in MESSAGE_KEY)]
    raw = deal_by_group(raw.select(*cols), exports, group)
    return landed.select(*raw.columns).unionByName(raw)
