"""Account and corpus analyses over distinct messages (merged exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import sources
from chatlens.operators import distinctive, forecast, letters, phrases, profiles, recap, replies, sessions, summary, timeline, words
from chatlens.operators.upserts import AccountMessageTable
from chatlens.plans.inputs import SEND_TIME, account_messages, every_message
from chatlens.plans.quality_jobs import channel_dimension_upsert
from chatlens.session import job_folder

BY = ["account_id"]
#: What the totals of distinct messages are taken from.
TOTALS = {"columns": ["message_id", "ts_utc", "attachments"], "measures": ["text_chars", "text_words"]}


def merge_account_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each account's messages, counted once across its overlapping exports.

    All archives of the folder are applied to a new account message table, which
    later runs can keep current as archives arrive.
    """
    table = AccountMessageTable(spark, job_folder(spark, "account-messages"))
    table.apply_pending(every_message(spark, root), sources.exports(spark, root))
    return table.current()


def account_message_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages, attachments, characters and words per account."""
    totals = summary.corpus_totals(account_messages(spark, root, with_names=False, **TOTALS), BY)
    accounts = sources.exports(spark, root).groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_archives"))
    joined = accounts.join(totals, BY, "left")
    zero = F.lit(0).cast("long")
    return joined.select("account_id", "n_archives",
                         F.coalesce("n_messages", zero).alias("n_messages"),
                         F.coalesce("n_with_attachments", zero).alias("n_with_attachments"),
                         F.coalesce("n_chars", zero).alias("n_chars"),
                         F.coalesce("n_words", zero).alias("n_words"),
                         "first_ts_utc", "last_ts_utc")


def account_messages_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per account 24-hour activity profile with each hour's share."""
    hourly = timeline.messages_by_hour(account_messages(spark, root, with_names=False, columns=SEND_TIME), BY)
    return timeline.hour_share(hourly, BY)


def account_messages_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per account monthly counts, zero-filled over its active years."""
    return timeline.messages_by_month(account_messages(spark, root, with_names=False, columns=SEND_TIME), BY)


def account_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the 500 most used words."""
    return words.top_words(account_messages(spark, root, with_names=False), BY)


def account_word_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per account, monthly series of its trend words."""
    return words.word_trends(account_messages(spark, root, with_names=False, group="account_id"), BY, dealt=True)


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of totals and equivalents over every distinct message."""
    t = summary.corpus_totals(account_messages(spark, root, with_names=False, **TOTALS), [])
    n, c, w = F.col("n_messages"), F.col("n_chars"), F.col("n_words")
    wide = t.select("*", *summary.sending_equivalents(n), *summary.book_equivalent(c),
                    *summary.retyping_time(w))
    return wide.select(
        "n_messages", "n_with_attachments",
        (n - F.col("n_with_attachments")).alias("n_without_attachments"),
        "n_chars", "n_words", "send_value", "send_unit", "drives", "films",
        "copies", "book", "hours", "work_value", "work_unit")


def corpus_character_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every lower-cased code point over all distinct messages."""
    return letters.character_counts(account_messages(spark, root, with_names=False), [])


def corpus_letter_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Corpus letter counts and shares beside the control distribution."""
    return letters.letter_frequency_with_control(account_messages(spark, root, with_names=False),
                                                 sources.letter_baseline(spark, root), [])


def corpus_messages_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Corpus message count and mean length per local hour of day."""
    messages = account_messages(spark, root, with_names=False, columns=SEND_TIME, measures=["text_length"])
    return timeline.messages_and_length_by_hour(messages, [])


def corpus_messages_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Corpus monthly counts, zero-filled over its active years."""
    return timeline.messages_by_month(account_messages(spark, root, with_names=False, columns=SEND_TIME), [])


def corpus_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and rank every word of the corpus as one vocabulary."""
    return words.ranked_word_counts(account_messages(spark, root, with_names=False), [])


def corpus_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most used words of the corpus."""
    return words.top_words(account_messages(spark, root, with_names=False), [])


def corpus_word_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly series of the corpus's trend words."""
    return words.word_trends(account_messages(spark, root, with_names=False), [])


def activity_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped by the shape of their 24-hour activity profile."""
    return profiles.activity_profile_clusters(account_messages(spark, root, with_names=False, columns=SEND_TIME))


def monthly_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each account's message count forecast for the months after its latest export."""
    return forecast.monthly_volume_forecast(account_messages(spark, root, with_names=False, columns=SEND_TIME),
                                            sources.exports(spark, root))


def account_year_recap(spark: SparkSession, root: str) -> DataFrame:
    """Each account's recap of every local year."""
    messages = account_messages(spark, root, with_names=False, columns=SEND_TIME, measures=["text_words"])
    return recap.account_year_recap(messages, channel_dimension_upsert(spark, root))


def account_chat_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's chat sessions over all channels, to see the time really spent chatting."""
    return sessions.account_chat_sessions(account_messages(spark, root, with_names=False, columns=SEND_TIME))


def account_distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the 25 words it overuses most against all other accounts."""
    return distinctive.account_distinctive_words(
        account_messages(spark, root, with_names=False, columns=[*SEND_TIME, "contents"]))


def account_reply_times(spark: SparkSession, root: str) -> DataFrame:
    """How often and how fast each account answers each other one, in the channels that both exported."""
    return replies.reply_times(account_messages(spark, root, with_names=False, columns=SEND_TIME))


def account_top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the 500 phrases of two to five words that it uses most."""
    return phrases.top_phrases(account_messages(spark, root, with_names=False, group="account_id"), BY, dealt=True)
