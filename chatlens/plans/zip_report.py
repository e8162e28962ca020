"""ZIP archives as users download them -> cleaned messages and the full report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.cleaning import quarantine_rows
from chatlens.operators.ingest import ingest_members
from chatlens.operators.members import malformed_members, parse_message_members
from chatlens.plans.report import write_report
from chatlens.session import materialize
from chatlens.sources.zip_archives import scan_zip_archives


def analyze_zip_archives(files: DataFrame, paths: str, exports: DataFrame, baseline: DataFrame, out: str) -> DataFrame:
    """Read the ZIP files matched by ``paths`` and write everything learned from them under ``out``.

    ``files`` tells which archive each file is: ``(path, archive_id)``, the path as
    Spark names it. Written are the tables ``messages`` (returned), ``unreadable`` (files
    and members that are damaged or not UTF-8, with the ``problem``), ``malformed``
    (members of another shape than expected), ``quarantine`` (messages without a valid send
    time) and ``report`` with its 13 result tables. An archive without readable
    messages gives no rows and stops nothing.
    """
    spark = files.sparkSession
    named = files.select(F.col("path").alias("_path"), F.col("archive_id").alias("_id"))
    # Each archive is inflated once; everything below reads the members from the shared folder.
    scanned = materialize(scan_zip_archives(spark, paths).join(named, F.col("archive_id") == F.col("_path"))
                          .select(F.col("_id").alias("archive_id"), "member_path", "body", "problem"), "zip-members")
    scanned.where("problem is not null").drop("body").write.parquet(f"{out}/unreadable")
    members = scanned.where("problem is null").drop("problem")
    malformed_members(members).write.parquet(f"{out}/malformed")
    quarantine_rows(parse_message_members(members)).write.parquet(f"{out}/quarantine")
    ingest_members(members, exports).write.parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    write_report(spark, messages, baseline, f"{out}/report", files.select("archive_id"))
    return messages
