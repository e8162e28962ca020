"""Per-archive analyses of flattened archives (one row group per archive_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens import sources
from chatlens.operators import attachments, letters, sketches, summary, timeline, words
from chatlens.plans.inputs import every_message, landed_messages

BY = ["archive_id"]


def message_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, attachments and sending-time equivalents per archive."""
    return summary.message_summary(landed_messages(spark, root, columns=["ts_local", "attachments"]), BY)


def character_summary(spark: SparkSession, root: str) -> DataFrame:
    """Characters typed per archive, as book copies and printed length."""
    return summary.character_summary(landed_messages(spark, root), BY)


def word_summary(spark: SparkSession, root: str) -> DataFrame:
    """Words sent per archive, as retyping time, working time and paper weight."""
    return summary.word_summary(landed_messages(spark, root), BY)


def character_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every lower-cased code point used per archive."""
    return letters.character_counts(landed_messages(spark, root), BY)


def letter_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Letters a-z per archive, most frequent first."""
    return letters.letter_frequency(landed_messages(spark, root), BY)


def compare_letter_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Letter shares per archive beside the control distribution."""
    return letters.compare_letter_frequency(landed_messages(spark, root),
                                            sources.letter_baseline(spark, root), BY)


def active_years(spark: SparkSession, root: str) -> DataFrame:
    """Local years with at least one message, per archive."""
    return timeline.active_years(landed_messages(spark, root, columns=["ts_local"]), BY)


def messages_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Messages per local month, zero-filled over active years."""
    return timeline.messages_by_month(landed_messages(spark, root, columns=["ts_local"]), BY)


def messages_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Messages per local hour of day, 24 rows per archive."""
    return timeline.messages_by_hour(landed_messages(spark, root, columns=["ts_local"]), BY)


def messages_by_year_hour(spark: SparkSession, root: str) -> DataFrame:
    """24-hour profile of every active year, with the year's total."""
    return timeline.messages_by_year_hour(landed_messages(spark, root, columns=["ts_local"]), BY)


def length_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean message length per local month, zero-filled over active years."""
    return timeline.length_by_month(landed_messages(spark, root), BY)


def length_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean message length per local hour of day."""
    return timeline.length_by_hour(landed_messages(spark, root), BY)


def length_by_year_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean message length per active year and hour of day."""
    return timeline.length_by_year_hour(landed_messages(spark, root), BY)


def month_crosstab_counts(spark: SparkSession, root: str) -> DataFrame:
    """Year x month matrix of message counts per archive."""
    return timeline.month_crosstab(landed_messages(spark, root, columns=["ts_local"]), BY, "count")


def month_crosstab_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Year x month matrix of mean message lengths per archive."""
    return timeline.month_crosstab(landed_messages(spark, root), BY, "length")


def hour_crosstab_counts(spark: SparkSession, root: str) -> DataFrame:
    """Year x hour matrix of message counts per archive."""
    return timeline.hour_crosstab(landed_messages(spark, root, columns=["ts_local"]), BY, "count")


def hour_crosstab_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Year x hour matrix of mean message lengths per archive."""
    return timeline.hour_crosstab(landed_messages(spark, root), BY, "length")


def message_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence with its message key and local time."""
    return words.message_words(landed_messages(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per archive with the lowest and highest tied rank."""
    return words.ranked_word_counts(landed_messages(spark, root), BY)


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most used words per archive."""
    return words.top_words(landed_messages(spark, root), BY)


def trend_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whole pages of 25 trend words per archive, at most 10 pages."""
    return words.trend_pages(landed_messages(spark, root), BY)


def word_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per archive and local month."""
    return words.word_month_counts(landed_messages(spark, root), BY)


def word_trends(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled monthly series of every trend word per archive."""
    return words.word_trends(landed_messages(spark, root, columns=["ts_local", "contents"], group="archive_id"), BY, dealt=True)


def channel_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most used words of every channel of every archive."""
    return words.top_words(landed_messages(spark, root), ["archive_id", "channel_id"])


def channel_messages_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Messages per archive, channel and local month, zero-filled per channel."""
    return timeline.messages_by_month(landed_messages(spark, root, columns=["ts_local"]), ["archive_id", "channel_id"])


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct words per archive."""
    return sketches.approx_vocabulary_size(landed_messages(spark, root), BY)


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter words per archive with approximate counts."""
    return sketches.approx_top_words(landed_messages(spark, root), BY)


def approx_distinct_messages(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct messages per account over its flattened exports."""
    return sketches.approx_distinct_messages(sources.chat_messages(spark, root),
                                             sources.exports(spark, root))


def attachment_types(spark: SparkSession, root: str) -> DataFrame:
    """Per archive of either form, attachments by file extension."""
    return attachments.attachment_types(every_message(spark, root, with_names=False, columns=["attachments"]), BY)
