"""Word statistics: occurrences, counts and ranks, top lists and trends.

Words come from :func:`chatlens.functions.tokenize`; a message yields one row per
word occurrence through a lateral explode, which needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import month_label, tokenize
from chatlens.operators.ranking import rank_within, top_k, with_count_ranks
from chatlens.session import materialize

TOP_WORDS = 500
PAGE_SIZE = 25
MAX_PAGES = 10


def message_words(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``word_pos`` and ``word``."""
    keep = keep if keep is not None else ["archive_id", "channel_id", "num"]
    exploded = messages.select(*keep, "ts_local",
                               F.posexplode(tokenize(F.col("contents"))).alias("word_pos", "word"))
    return exploded.select(*keep, F.col("word_pos").cast("int").alias("word_pos"), "word", "ts_local")


def word_counts(messages: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences of each word per group (partial aggregation absorbs hot words)."""
    words = messages.select(*by, F.explode(tokenize(F.col("contents"))).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def ranked_word_counts(messages: DataFrame, by: list[str]) -> DataFrame:
    """Word counts with the lowest and highest rank of tied words."""
    return with_count_ranks(materialize(word_counts(messages, by), "word_counts"), by).select(
        *by, "word", "n", "rank_min", "rank_max")


def _word_order():
    return [F.desc("n"), F.asc("word")]


def top_words(messages: DataFrame, by: list[str], k: int = TOP_WORDS) -> DataFrame:
    """The first ``k`` words by count, ties by word; rank is the minimum rank.

    Accepts a table of word counts in place of the messages.
    """
    counts = messages if {"word", "n"} <= set(messages.columns) else word_counts(messages, by)
    head = top_k(counts.select(*by, "word", "n"), by, _word_order(), k)
    return rank_within(head, by).select(
        *by, F.col("position").cast("int").alias("position"), "word", "n", "rank")


def _vocabulary_size(counts: DataFrame, by: list[str]):
    """Per-group vocabulary size, as a joinable table or (no groups) a scalar."""
    if by:
        return counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_v"))
    return counts.select(F.count(F.lit(1))).scalar()


def trend_pages(messages: DataFrame, by: list[str], page_size: int = PAGE_SIZE,
                max_pages: int = MAX_PAGES) -> DataFrame:
    """Whole pages of trend words: 25 x min(V div 25, 10) words by total use."""
    return pages_from_counts(materialize(word_counts(messages, by), "word_counts"), by,
                             page_size, max_pages)


def pages_from_counts(counts: DataFrame, by: list[str], page_size: int = PAGE_SIZE,
                      max_pages: int = MAX_PAGES, keep: list[str] | None = None) -> DataFrame:
    """Trend pages from a (by..., word, n) table of word counts, with its columns ``keep``."""
    head = top_k(counts, by, _word_order(), page_size * max_pages)
    vocab = _vocabulary_size(counts, by)
    if by:
        head = head.join(vocab, by)
        v = F.col("_v")
    else:
        v = vocab
    kept = F.least(F.floor(v / page_size), F.lit(max_pages)) * page_size
    return (head.where(F.col("position") <= kept)
            .select(*by, "word", F.col("n").alias("total"),
                    F.col("position").cast("int").alias("position"),
                    (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page"), *(keep or [])))


def word_month_counts(messages: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences of each word per local calendar month (no zero rows)."""
    words = messages.select(*by, F.year("ts_local").alias("year"),
                            F.month("ts_local").alias("month"),
                            F.explode(tokenize(F.col("contents"))).alias("word"))
    return words.groupBy(*by, "word", "year", "month").agg(F.count(F.lit(1)).alias("n"))


def word_series(messages: DataFrame, by: list[str], dealt: bool = False) -> DataFrame:
    """Each word's count per group and its ``series``, a map from month (year * 100 + month) to the count in it.

    The text is shuffled once by group, and its words are then counted where they are.
    ``dealt`` tells that the messages of a group lie in one task already. The table is
    stored; :func:`top_words` and :func:`trend_series` accept it.
    """
    texts = messages.select(*by, "ts_local", "contents")
    if by and not dealt:
        texts = texts.repartition(*by)
    month = (F.col("year") * 100 + F.col("month")).alias("month")
    counts = word_month_counts(texts, by).select(*by, "word", month, "n").groupBy(*by, "word").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("series"))
    return materialize(counts, "word-series", by)


def trend_series(counts: DataFrame, by: list[str]) -> DataFrame:
    """The trend words of each group with their :func:`word_series`, and the ``years`` in which any word of the group occurs."""
    pages = pages_from_counts(counts, by, keep=["series"])
    used = counts.select(*by, F.explode(F.map_keys("series")).alias("month"))
    # A handful of calendar years, collected per group.
    years = used.groupBy(*by).agg(F.array_sort(F.collect_set(F.floor(F.col("month") / 100).cast("int"))).alias("years"))
    return pages.join(years, by) if by else pages.withColumn("years", years.scalar())


def monthly_rows(series: DataFrame, by: list[str]) -> DataFrame:
    """The zero-filled months of :func:`trend_series`, a row each. Each row is made from one, without a shuffle."""
    dense = (series.select(*by, "word", "position", "page", "series", F.explode("years").alias("year"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    return dense.select(*by, "word", "position", "page", "year", "month",
                        F.coalesce(F.col("series")[F.col("year") * 100 + F.col("month")], F.lit(0)).cast("long").alias("n"))


def word_trends(messages: DataFrame, by: list[str], dealt: bool = False) -> DataFrame:
    """Zero-filled monthly series of every trend word.

    The axis is months 1-12 of each year in which any word occurs in the group.
    """
    return monthly_rows(trend_series(word_series(messages, by, dealt), by), by)


def with_month_label(df: DataFrame) -> DataFrame:
    return df.withColumn("month_label", month_label(F.col("year"), F.col("month")))
