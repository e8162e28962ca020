"""How differently the sources of each language write, term by term.

CountVectorizer turns every document into an exact sparse vector over the terms that
occur often enough for a language to keep them. One vectorizer serves all languages, so the
work doesn't grow with their number. Vectors are summed by source, and their entries counted: that
tells how many documents of a language hold a term, and so which terms the language keeps.
Sources are then compared on the entries that they have: what two
sources both lack is the same for all such terms, and what one of them lacks
depends only on the count in the other, so it is taken once per distinct count.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatlens.session import materialize

#: Terms are runs of ASCII letters and of characters beyond ASCII. By this table every other byte of UTF-8
#: becomes a space, and A-Z lower case.
TERM_BYTES = bytes(x if x > 0x7F or chr(x).isalpha() else 0x20 for x in range(256)).lower()
#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Shares are whole numbers of parts of this.
SCALE = 1_000_000_000
#: Occurrences that every term is given beforehand.
PRIOR = 2
#: Terms reported for each source.
TOP_TERMS = 10
ALL_TERMS = 2**31 - 1


def spaced_terms(text: pa.Array) -> pa.Array:
    """Texts with their terms in lower case and spaces for all that lies between them."""
    valid, offsets, data = text.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(TERM_BYTES)) if data else data
    return type(text).from_buffers(len(text), offsets, data, valid, text.null_count, text.offset)


def term_vectors(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Sparse term vectors of all documents and the vocabulary that they refer to.

    The vectors are ``(lang, source, terms)`` rows, ``terms`` an array of
    ``(term_id, n)``; the vocabulary is ``(term_id, term)``, all terms that occur
    ``least_documents`` times, and so all that are in as many documents.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # The space at the end leaves an empty word in every document, which keeps the vocabulary from being empty.
    words = F.split(F.arrow_udf(spaced_terms, "string")(F.concat("text", F.lit(" "))), " ")
    if texts.limit(least_documents).count() < least_documents:
        return (spark.createDataFrame([], "lang string, source string, terms array<struct<term_id: int, n: double>>"),
                spark.createDataFrame([], "term_id int, term string"))
    # Spark counts words faster than the vectorizer does, which then gets each common one once.
    common = texts.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= least_documents)
    vectorizer = CountVectorizer(inputCol="words", outputCol="vector", minDF=1.0, vocabSize=ALL_TERMS)
    model = vectorizer.fit(common.select(F.array("word").alias("words")))
    vector = F.unwrap_udt(F.col("vector"))
    vectors = model.transform(texts.select("lang", "source", words.alias("words"))).select("lang", "source", F.arrays_zip(
        vector["indices"].alias("term_id"), vector["values"].alias("n")).alias("terms"))
    return vectors, spark.createDataFrame(list(enumerate(model.vocabulary)), "term_id int, term string").where("term != ''")


def _whole_part(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _share(n: Column) -> Column:
    """The share of a term with ``n`` occurrences among the ``total`` of its group, whose language has ``size`` terms."""
    parts = F.lit(SCALE).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(24,0)")
    return _whole_part(parts, F.greatest(F.col("total") + 2 * F.col("size"), F.lit(1)).cast("decimal(24,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    """How far two shares are apart; the same in both directions."""
    return _whole_part((p - q) * (p - q), p + q)


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    """Rows ``(lang, source, item, value)`` with their rank in the source, the greatest value first."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked.where(F.col("rank") <= most) if most else ranked
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), "rank")


def _pair_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the distances over all terms between every two sources of a language.

    ``groups`` has the share ``none`` of a term that a source lacks, ``counts`` also the
    share ``p`` of each that it has.
    """
    a, b = F.col("a"), F.col("b")
    left, right = (groups.select("lang", "size", F.struct("source", "none").alias(x)) for x in "ab")
    # Every term counts as if both sources lacked it, ...
    neither = left.join(right.drop("size"), "lang").where(a["source"] < b["source"]).select(
        "lang", a["source"].alias("source"), b["source"].alias("item"), (F.col("size") * _distance(a["none"], b["none"])).alias("value"))
    # ... then those that a source has as if only it had them, equal shares together, ...
    shares = counts.groupBy("lang", F.struct("source", "p", "none").alias("a")).agg(F.count(F.lit(1)).alias("n_terms"))
    one = shares.join(right, "lang").where(a["source"] != b["source"]).select(
        "lang", F.least(a["source"], b["source"]).alias("source"), F.greatest(a["source"], b["source"]).alias("item"),
        (F.col("n_terms") * (_distance(a["p"], b["none"]) - _distance(a["none"], b["none"]))).alias("value"))
    # ... and last those that both have.
    left, right = (counts.select("lang", "term_id", F.struct("source", "p", "none").alias(x)) for x in "ab")
    both = left.join(right, ["lang", "term_id"]).where(a["source"] < b["source"]).select(
        "lang", a["source"].alias("source"), b["source"].alias("item"),
        (_distance(a["p"], b["p"]) - _distance(a["p"], b["none"]) - _distance(a["none"], b["p"]) + _distance(a["none"], b["none"])).alias("value"))
    sums = reduce(DataFrame.unionByName, [neither, one, both]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    directions = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", "value", F.explode(directions).alias("pair")).select("lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source of each language with the others, and with the language as a whole.

    Reads ``text``, ``lang`` and ``source``, null as empty; other columns are ignored, and
    repeated rows count as often as they occur. A ``pair`` row gives another source of
    the same language and the distance to it over all terms; a ``term`` row one of the
    ``top_terms`` terms that the source uses more than its language does. A language
    without terms in ``least_documents`` documents has only ``pair`` rows, all 0. No
    documents give no rows.
    """
    vectors, vocabulary = term_vectors(docs, least_documents)
    # A plain explode would have the optimizer make the vectors once more to drop empty ones first.
    sums = materialize(vectors.select("lang", "source", F.explode_outer("terms").alias("x")).groupBy("lang", "source", "x.term_id").agg(
        F.sum(F.col("x.n").cast("long")).alias("n"), F.count(F.lit(1)).alias("n_documents")), "source-terms")
    held = sums.groupBy("lang", "term_id").agg(F.sum("n_documents").alias("n_documents")).where(F.col("n_documents") >= least_documents)
    kept = materialize(held.join(vocabulary, "term_id").select("lang", "term_id", "term"), "language-terms")
    counts = sums.drop("n_documents").join(kept, ["lang", "term_id"])
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(named.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "size"])
                         .withColumn("none", _share(F.lit(0))), "sources")
    counts = materialize(counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"))).drop("total", "size"), "source-shares")
    languages = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("size").alias("size"))
    common = counts.groupBy("lang", "term_id").agg(F.sum("n").alias("n")).join(languages, "lang")
    terms = counts.join(common.select("lang", "term_id", _share(F.col("n")).alias("q")), ["lang", "term_id"]).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    return _ranked(_pair_distances(groups, counts), "pair").unionByName(_ranked(terms, "term", top_terms))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of every language of ``documents``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
