"""The tables an export pipeline lands, one Parquet dataset per name.

* ``exports``         one row per archive: account, request time, chosen zone, form.
* ``export_members``  raw ZIP members of ``members`` archives (path and full text).
* ``corrected_members`` the members of archives that were exported again.
* ``chat_messages``   flattened message rows of ``rows`` archives, as landed.
* ``channel_names``   the channel index of each ``rows`` archive.
* ``letter_baseline`` the control share of each letter a to z.

Each reader takes the folder that holds the datasets and reads
``<folder>/<name>.parquet``.  Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORTS_SCHEMA = ("archive_id string, account_id bigint, file_name string, "
                  "requested_at timestamp, delivered_at timestamp, zone string, "
                  "size_bytes bigint, form string")
EXPORT_MEMBERS_SCHEMA = "archive_id string, member_path string, body string"
CHAT_MESSAGES_SCHEMA = ("archive_id string, channel_id string, num int, raw_id string, "
                        "raw_ts string, contents string, raw_attachments string, "
                        "ingested_at timestamp")
CHANNEL_NAMES_SCHEMA = "archive_id string, channel_id string, channel_name string"
LETTER_BASELINE_SCHEMA = "letter string, share double"

SCHEMAS = {
    "exports": EXPORTS_SCHEMA,
    "export_members": EXPORT_MEMBERS_SCHEMA,
    "corrected_members": EXPORT_MEMBERS_SCHEMA,
    "chat_messages": CHAT_MESSAGES_SCHEMA,
    "channel_names": CHANNEL_NAMES_SCHEMA,
    "letter_baseline": LETTER_BASELINE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one dataset with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exports")


def export_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_members")


def corrected_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of archives that were exported again, to replace the earlier ones."""
    return read_table(spark, root, "corrected_members")


def chat_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_messages")


def channel_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "channel_names")


def letter_baseline(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "letter_baseline")
