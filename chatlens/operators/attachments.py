"""What kinds of files are attached to messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_extension(url: Column) -> Column:
    """Lower-cased file extension of an attachment URL; '' if its file name has none."""
    path = F.regexp_replace(url, r"(?s)[?#].*", "")
    path = F.regexp_replace(path, r"(?s)\A.*?://[^/]*", "")
    name = F.substring_index(path, "/", -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise("")


def attachment_types(messages: DataFrame, by: list[str]) -> DataFrame:
    """Attachments per file extension, and the messages that have at least one of it.

    ``attachments`` holds URLs separated by spaces. A URL counts as often as it
    occurs; null or blank attachments add nothing.
    """
    urls = F.filter(F.split("attachments", " "), lambda u: u != "")
    types = messages.where("attachments is not null").select(*by, F.transform(urls, url_extension).alias("types"))
    per_message = types.select(*by, "types", F.explode(F.array_distinct("types")).alias("extension"))
    n = F.size(F.filter("types", lambda t: t == F.col("extension")))
    return per_message.groupBy(*by, "extension").agg(F.sum(n).alias("n_attachments"), F.count(F.lit(1)).alias("n_messages"))
