"""Exact duplicates against a digest index that is kept from batch to batch.

The index holds one row for every distinct text seen so far, in buckets by the digest
of the text and sorted by it within each. A new batch is reduced to one row per
digest, joined with the index to leave out the texts that it already holds (a
sort-merge anti join that moves the batch only), and what remains is appended.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.ranking import join_key_totals
from chatlens.session import job_folder, materialize, path_exists

#: Characters that don't count when texts are compared: the space and U+0009 to U+000D.
IGNORED = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """The text without any of the characters of ``IGNORED``."""
    return reduce(lambda left, character: F.replace(left, F.lit(character), F.lit("")), IGNORED, text)


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, digest)`` of every row: the code points of the whole text and
    the SHA-256 of what is left of it without white space (null text: empty)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).cast("long").alias("n_chars"),
                       F.unhex(F.sha2(without_space(text).cast("binary"), 256)).alias("digest"))


class DigestIndex:
    """The distinct texts seen so far, stored under ``path``.

    ``buckets`` counts only when the index is made; by default it is the session's
    number of shuffle partitions. One batch at a time may be added.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.table = "digest_index_" + hashlib.md5(self.path.encode()).hexdigest()
        if not path_exists(spark, f"{self.path}/layout"):
            count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(count).alias("buckets")).write.parquet(f"{self.path}/layout")
        self.buckets = spark.read.parquet(f"{self.path}/layout").first().buckets
        location = f"{self.path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def texts(self) -> DataFrame:
        """``(digest, keep_id)`` of every text of the index."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch of documents; return what became of each of its rows.

        Reads ``doc_id`` and ``text``, other columns are ignored. Returned are ``doc_id``,
        ``keep_id`` (the document that stands for the text), ``group_size`` (rows of this
        batch with the text), ``kept`` and ``text_sha256``, one row per row of the batch.
        Of the equal texts of a batch the longest as written stays, then the one with the
        smallest id; a text that the index holds already stays with its first document.
        Null, empty and blank texts are equal. If an id is repeated, all its rows with the
        text that stays are kept. A batch that was stopped can be added again, with the
        result that it would have had.
        """
        rows = materialize(text_digests(docs), "text-digests")
        longest = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("longest")
        # Copies are counted within each task first, so a text of very many copies is one row from each.
        groups = materialize(rows.groupBy("digest").agg(longest, F.count(F.lit(1)).alias("group_size"))
                             .select("digest", (-F.col("longest.order")).alias("keep_id"), "group_size"), "text-groups")
        new = groups.select("digest", "keep_id").join(self.texts().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        placed = groups.select("digest", "group_size").join(self.texts().hint("merge"), "digest")
        placed = materialize(placed.withColumn("n_rows", F.col("group_size")), "placed-texts")
        found = join_key_totals(rows.select("doc_id", "digest"), placed, ["digest"])
        return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                            F.lower(F.hex("digest")).alias("text_sha256"))


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every row of ``documents``, the document that stays of those with its text."""
    return DigestIndex(spark, job_folder(spark, "digest-index")).add(spark.read.parquet(f"{root}/documents.parquet"))
