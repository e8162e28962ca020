"""Approximate answers in bounded memory: vocabulary size, heavy hitters and
distinct messages across overlapping exports.

All three run as ordinary grouped aggregations whose per-group state is a
mergeable sketch (HyperLogLog++ or a frequent-items sketch), so map tasks
combine partial sketches before the shuffle and no group's items are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import strip_leading_zeros, tokenize

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# error well inside 5% for essentially every group.
DISTINCT_RSD = 0.01
# Heavy hitters: every word with at least 0.1% of a group's words is reported,
# none below 0.05%, and counts are within 0.05% of the group's words.
REPORT_SHARE = 0.001
EXCLUDE_SHARE = 0.0005
# Items tracked by the frequent-items sketch.  Its count error is at most
# about 3.5 / (tracked items rounded up to a power of two) of the group's
# words, here about 0.011%, far inside the 0.05% bound.
TRACKED_ITEMS = 20000
# Candidates kept per group: more than 1 / REPORT_SHARE, so no reportable
# word can be cut off.
CANDIDATES = 4000


def approx_vocabulary_size(messages: DataFrame, by: list[str]) -> DataFrame:
    """Estimated distinct words per group; groups without words give 0."""
    words = messages.select(*by, F.explode_outer(tokenize(F.col("contents"))).alias("word"))
    return words.groupBy(*by).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("distinct_words_est"))


def approx_top_words(messages: DataFrame, by: list[str]) -> DataFrame:
    """Heavy-hitter words per group with approximate counts.

    A word is reported when its estimate reaches the midpoint of the report
    and exclusion shares; with the sketch error below half their gap, every
    word at or above the report share is kept and none below the exclusion
    share.
    """
    words = messages.select(*by, F.explode(tokenize(F.col("contents"))).alias("word"))
    sketch = F.expr(f"approx_top_k(word, {CANDIDATES}, {TRACKED_ITEMS})")
    per_group = words.groupBy(*by).agg(sketch.alias("_top"), F.count(F.lit(1)).alias("_w"))
    cut = (REPORT_SHARE + EXCLUDE_SHARE) / 2
    items = per_group.select(*by, "_w", F.explode("_top").alias("_t"))
    return (items.where(F.col("_t.count") >= F.col("_w") * cut)
            .select(*by, F.col("_t.item").alias("word"), F.col("_t.count").cast("long").alias("n_est")))


def approx_distinct_messages(landed: DataFrame, exports: DataFrame) -> DataFrame:
    """Estimated distinct message ids per account over all its landed rows."""
    tagged = landed.select("archive_id", strip_leading_zeros(F.col("raw_id")).alias("message_id")) \
        .join(exports.select("archive_id", "account_id"), "archive_id")
    return tagged.groupBy("account_id").agg(
        F.approx_count_distinct("message_id", DISTINCT_RSD).cast("long").alias("distinct_messages_est"))
