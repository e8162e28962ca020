"""Phrases that a group uses again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import tokenize
from chatlens.operators.ranking import top_k
from chatlens.session import materialize

TOP_PHRASES = 500
#: Words of the shortest and the longest phrase.
SHORTEST, LONGEST = 2, 5


def phrase_counts(messages: DataFrame, by: list[str]) -> DataFrame:
    """How often each phrase of two to five words occurs in the messages of a group, if more than once."""
    words = messages.select(*by, tokenize(F.col("contents")).alias("words")).where(F.size("words") >= SHORTEST)

    def phrases(n: int) -> F.Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(F.array_join(F.slice("words", at, n), " ").alias("phrase"), F.lit(n).alias("n_words")))

    found = words.select(*by, F.explode(F.concat(*[phrases(n) for n in range(SHORTEST, LONGEST + 1)])).alias("x"))
    return found.groupBy(*by, "x.phrase", "x.n_words").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def top_phrases(messages: DataFrame, by: list[str], k: int = TOP_PHRASES, dealt: bool = False) -> DataFrame:
    """The first ``k`` phrases of each group by use, ties by phrase.

    A phrase that only occurs as part of one longer by a word, which then has the same
    count, is left out. Each phrase names the two that it holds, so these are found by
    a join on the phrase and no group is compared with itself.

    A text has several times as many phrases as words, so the texts are shuffled by group
    and not the phrases. ``dealt`` tells that the messages of a group lie in one task already.
    """
    texts = messages.select(*by, "contents")
    if by and not dealt:
        texts = texts.repartition(*by)
    counts = materialize(phrase_counts(texts, by), "phrase-counts", by)
    without_first = F.expr("substr(phrase, locate(' ', phrase) + 1)")
    without_last = F.expr("substring_index(phrase, ' ', n_words - 1)")
    parts = counts.where(F.col("n_words") > SHORTEST).select(*by, "n", F.explode(F.array(without_first, without_last)).alias("phrase"))
    head = top_k(counts.join(parts, [*by, "phrase", "n"], "left_anti"), by, [F.desc("n"), F.asc("phrase")], k)
    return head.select(*by, F.col("position").cast("int").alias("position"), "phrase", "n_words", "n")
