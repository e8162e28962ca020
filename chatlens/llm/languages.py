"""Language identification that weighs a text against what is declared about it.

Four kinds of evidence meet in Bayes' rule:

* the text itself, by how likely its letter sequences are in each language,
* the language that the markup or the metadata declares,
* the suffix of the address,
* the host, whose share of each language is smoothed by that of its domain, which
  is smoothed by that of the whole corpus, so new and small hosts borrow from
  larger ones.

Letter statistics and all shares are grouped aggregations over the whole corpus.
How far a declaration or a suffix can be trusted is counted too: by the languages
that the texts with it turn out to have.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.arrow import text_bytes, text_slices
from chatlens.session import materialize

#: Hash buckets of letter sequences.
BUCKETS = 2**15
#: Letters that the texts declaring a language need in all for a profile of it.
LEAST_LETTERS = 1000
#: Sequences of a text that count as independent evidence; longer texts count as this many.
INDEPENDENT = 60
#: Weight of the wider group in the share of a host or a domain, in texts.
PRIOR_TEXTS = 5.0
#: Log-odds for random letters from which a text counts as fitting no language.
LEAST_ODDS = math.log(100)
#: Language of texts that fit none.
UNDETERMINED = "und"

_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)

_EVIDENCE = "id long, declared string, suffix string, host string"


def letter_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every sequence of three letter bytes in every text.

    Runs of anything but letters count as one space, as do the ends of a text, so
    a single letter has a sequence and a text without letters has none.
    """
    framed = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(column, "")), "", " ")
    data, offsets = text_bytes(framed)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    folded = _FOLDED[data]
    solid = np.ones(len(folded), bool)
    solid[1:] = (folded[1:] != 32) | (folded[:-1] != 32) | (row[1:] != row[:-1])
    folded, row = folded[solid], row[solid]
    if len(folded) < 3:
        return row[:0], row[:0]
    joined = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    bucket = (joined * np.uint32(2_654_435_761)) >> np.uint32(32 - 15)
    inside = row[:-2] == row[2:]
    return row[:-2][inside], bucket[inside].astype(np.int64)


def declared_languages(texts: DataFrame) -> list[str]:
    """The declared languages whose texts have at least ``LEAST_LETTERS`` letters, however rare they are."""
    letters = F.sum(F.length(F.regexp_replace("text", "\\P{L}+", "")))
    counts = texts.where("declared is not null").groupBy("declared").agg(letters.alias("letters"))
    return sorted(x.declared for x in counts.where(F.col("letters") >= LEAST_LETTERS).collect())


def letter_profiles(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """Log-likelihood of every bucket in each language, counted over all texts that declare it.

    Unseen sequences get half of a profile at most, so that random letters don't
    fit the profile of a rare language.
    """
    place = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in text_slices(batches):
            row, bucket = letter_sequences(batch.column("text"))
            language = np.array([place.get(x, -1) for x in batch.column("declared").to_pylist()], np.int64)[row]
            counts += np.bincount((language * BUCKETS + bucket)[language >= 0], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    cells = texts.select("text", "declared").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * BUCKETS)
    counts[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.float64)
    counts = counts.reshape(len(languages), BUCKETS)
    counts += np.clip(counts.sum(axis=1, keepdims=True), 1, BUCKETS / 2) / BUCKETS
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def text_likelihoods(texts: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """Each text's log-likelihood in every language; null if random letters fit far better.

    A text with letters whose declared language has no profile can't be compared with
    it. It has no likelihoods, and that language as ``unprofiled``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(profiles)
    profiled = set(languages)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in text_slices(batches):
            row, bucket = letter_sequences(batch.column("text"))
            length = np.bincount(row, minlength=batch.num_rows)
            mean = np.stack([np.bincount(row, own[bucket], batch.num_rows) for own in table], axis=1) / np.maximum(length, 1)[:, None]
            known = (length > 0) & ((mean.max(axis=1) + math.log(BUCKETS)) * length > -LEAST_ODDS)
            unprofiled = [x if n and x not in profiled else None for x, n in zip(batch.column("declared").to_pylist(), length)]
            known &= np.array([x is None for x in unprofiled], bool)
            fits = pa.array([x if k else None for x, k in zip((mean * np.minimum(length, INDEPENDENT)[:, None]).tolist(), known)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "declared", "suffix", "host")), fits, pa.array(unprofiled, pa.string())],
                                             ["id", "declared", "suffix", "host", "fits", "unprofiled"])

    return texts.mapInArrow(run, f"{_EVIDENCE}, fits array<double>, unprofiled string")


def identify(texts: DataFrame) -> DataFrame:
    """The likeliest language of every text: ``id, language, confidence, text_language``.

    Reads ``id``, ``text``, ``declared`` (a language code), ``suffix`` and ``host``; all but the
    id may be null, which is no evidence. Texts without letters, or whose letters are
    far likelier by chance than in any language, are undetermined with confidence 0, as are all
    texts of a corpus that declares no language. A declared language with too few letters in
    the whole corpus for a profile can't be checked: its texts keep it, with confidence 0.
    Repeated rows count as often as they occur.
    """
    code = F.nullif(F.nullif(F.lower(F.regexp_extract("declared", "^\\s*([A-Za-z]+)", 1)), F.lit("")), F.lit(UNDETERMINED))
    texts = texts.select(F.col("id").cast("long").alias("id"), code.alias("declared"), "suffix", "host", "text")
    languages = declared_languages(texts)
    if not languages:
        declared = F.when(F.col("text").rlike("\\p{L}"), F.col("declared"))
        return texts.select("id", F.coalesce(declared, F.lit(UNDETERMINED)).alias("language"), F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"))
    fitted = materialize(text_likelihoods(texts, languages, letter_profiles(texts, languages)), "text-likelihoods")
    n = len(languages)
    fitted = fitted.withColumn("own", F.expr("array_position(fits, array_max(fits)) - 1")).withColumn(
        "domain", F.substring_index("host", ".", -2))
    counts = F.array(*[F.sum((F.col("own") == i).cast("double")) for i in range(n)])
    total = fitted.where("own is not null").agg(counts.alias("n")).first().n
    whole = [((x or 0.0) + 1) / (sum(y or 0.0 for y in total) + n) for x in total]

    def shares(of: Column, wider: Column) -> Column:
        """Shares of each language in a group, drawn to those of the wider group."""
        size = F.aggregate(of, F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(of, wider, lambda x, w: (x + PRIOR_TEXTS * w) / (size + PRIOR_TEXTS))

    def trust(column: str) -> DataFrame:
        """Log-likelihood of a declared value in each language."""
        by = fitted.where(f"own is not null and {column} is not null").groupBy(column).agg(counts.alias("n"))
        all_values = F.array(*[F.lit(float(x or 0)) for x in total])
        return by.select(column, F.zip_with("n", all_values, lambda x, s: F.log((x + 0.5) / (s + 1.0))).alias(f"{column}_fits"))

    known = fitted.where("own is not null and host is not null")
    prior = F.array(*[F.lit(x) for x in whole])
    domains = known.groupBy("domain").agg(counts.alias("n")).select("domain", shares(F.col("n"), prior).alias("wider"))
    hosts = known.groupBy("host", "domain").agg(counts.alias("n")).join(domains, "domain").select("host", shares(F.col("n"), F.col("wider")).alias("prior"))
    fused = (fitted.join(materialize(hosts, "hosts"), "host", "left").join(materialize(trust("declared"), "declared"), "declared", "left")
             .join(materialize(trust("suffix"), "suffixes"), "suffix", "left"))
    nothing = F.array_repeat(F.lit(0.0), n)

    def plus(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    evidence = plus(plus(F.col("fits"), F.transform(F.coalesce("prior", prior), lambda x: F.log(x))),
                    plus(F.coalesce("declared_fits", nothing), F.coalesce("suffix_fits", nothing)))
    best = F.array_max("evidence")
    names = F.array(*[F.lit(x) for x in languages])
    return fused.withColumn("evidence", evidence).select(
        "id",
        F.coalesce(F.get(names, F.array_position("evidence", best).cast("int") - 1), "unprofiled", F.lit(UNDETERMINED)).alias("language"),
        F.coalesce(1 / F.aggregate("evidence", F.lit(0.0), lambda s, x: s + F.exp(x - best)), F.lit(0.0)).alias("confidence"),
        F.get(names, F.col("own").cast("int")).alias("text_language"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence of ``documents`` rows: the declared language, and the source in place of a host."""
    nothing = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), nothing.alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence of ``pages`` rows: text between tags, the language of the markup, and the address."""
    host = F.nullif(F.lower(F.regexp_extract("url", "^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    return pages.select(F.col("page_id").alias("id"), F.regexp_replace("html", "<[^<>]*>", " ").alias("text"),
                        F.regexp_extract("html", "(?i)<html[^<>]*?\\slang\\s*=\\s*[\"']?([A-Za-z]+)", 1).alias("declared"),
                        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of ``documents`` (with its doc_id) and of ``pages`` (with its page_id)."""
    documents = identify(document_evidence(spark.read.parquet(f"{root}/documents.parquet"))).withColumnRenamed("id", "doc_id")
    pages = identify(page_evidence(spark.read.parquet(f"{root}/pages.parquet"))).withColumnRenamed("id", "page_id")
    return documents.unionByName(pages, allowMissingColumns=True)
