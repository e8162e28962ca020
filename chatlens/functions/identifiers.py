"""Identifiers and small value clean-ups taken from export files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_leading_zeros(digits: Column) -> Column:
    """Message id as plain digits: leading zeros go, all other digits stay exact."""
    return F.regexp_replace(digits, r"^0+(?=.)", "")


def blank_to_null(text: Column) -> Column:
    """Exactly '' becomes null; whitespace-only text stays as it is."""
    return F.nullif(text, F.lit(""))


def channel_id_from_path(member_path: Column) -> Column:
    """Channel id of ``Messages/c<id>/messages.json``: the path without its
    first 10 and last 14 characters (empty when the path is shorter)."""
    return F.substring(member_path, F.lit(11), F.greatest(F.length(member_path) - 24, F.lit(0)))
