"""Words that an account uses far more than everyone else does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.ranking import join_key_totals, top_k
from chatlens.operators.words import word_counts
from chatlens.session import materialize

DISTINCTIVE_WORDS = 25


def account_distinctive_words(messages: DataFrame, k: int = DISTINCTIVE_WORDS) -> DataFrame:
    """Per account, its ``k`` most overused words by log-likelihood ratio, ties by word.

    A word is overused if its share of the account's words is greater than its
    share of all other accounts' words. ``n`` is the account's use of it and
    ``n_others`` that of the others.
    """
    counts = materialize(word_counts(messages, ["account_id"]), "account_word_counts")

    def totals(key: str, name: str) -> DataFrame:
        return counts.groupBy(key).agg(F.sum("n").alias(name), F.count(F.lit(1)).alias("n_rows"))

    accounts = materialize(totals("account_id", "_own"), "account_word_totals")
    rows = join_key_totals(counts, materialize(totals("word", "_used"), "word_totals"), ["word"])
    rows = join_key_totals(materialize(rows, "word_use"), accounts, ["account_id"])
    every = accounts.select(F.sum("_own")).scalar()
    rows = rows.select("account_id", "word", "n", (F.col("_used") - F.col("n")).alias("n_others"), "_own",
                       (every - F.col("_own")).alias("_theirs"))
    # Products of two counts can be greater than a long.
    a, b, c, d = (F.col(x).cast("decimal(19,0)") for x in ("n", "n_others", "_own", "_theirs"))
    overused = rows.where(a * d > b * c)
    a, b, c, d = (F.col(x).cast("double") for x in ("n", "n_others", "_own", "_theirs"))
    expected, expected_others = c * (a + b) / (c + d), d * (a + b) / (c + d)
    score = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / expected_others)).otherwise(0.0))
    scored = overused.select("account_id", "word", "n", "n_others", F.round(score, 6).alias("score"))
    best = top_k(scored, ["account_id"], [F.desc("score"), F.asc("word")], k)
    return best.select("account_id", F.col("position").cast("int").alias("position"), "word", "n", "n_others", "score")
