"""Prepare a corpus of documents for training: filter, deduplicate and pack.

Each stage takes the documents that the one before it kept. Its result is written
to the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import languages, near_duplicates, packing, toxicity
from chatlens.session import materialize

#: Most ids that are sent to every executor (8 bytes each) instead of being joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected ones."""
    rejected = materialize(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(F.broadcast(rejected) if rejected.count() <= BROADCAST_IDS else rejected, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus knows; those that fit none go.

    If no document fits a language, as when none declares one, there is nothing to
    judge them by, and all stay.
    """
    found = materialize(languages.identify(languages.document_evidence(docs)), "languages")
    if found.where("text_language is not null").isEmpty():
        return docs
    return _without(docs, found.where(F.col("language") == languages.UNDETERMINED).withColumnRenamed("id", "doc_id"))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model fitted to the labels that aren't held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    scores = toxicity.score(docs, toxicity.train(docs, labels))
    return _without(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and all documents without any.

    If a document's id occurs more than once, one of its rows stays.
    """
    groups = materialize(near_duplicates.near_duplicates(docs).select("doc_id", "kept"), "near-duplicates")
    kept = _without(docs, groups.where("not kept"))
    repeated = materialize(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document, placed in sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
