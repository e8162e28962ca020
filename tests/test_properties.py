"""Invariants that tie the analyses together, on the odd copy of the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chatlens.operators import  timeline, words
from chatlens.plans.inputs import account_messages, landed_messages

from conftest import rows

BY = ["archive_id"]


@pytest.fixture(scope="module")
def m(spark, data_dir):
    return landed_messages(spark, f"{data_dir}/odd").persist()


def _per(df, col):
    return {r[0]: r[1] for r in df.groupBy("archive_id").agg(F.sum(col)).collect()}


def test_repartitioning_changes_nothing(m):
    spread = m.repartition(13, "contents")
    assert rows(words.top_words(spread, BY)) == rows(words.top_words(m, BY))
    assert rows(timeline.messages_by_year_hour(spread, BY)) == rows(timeline.messages_by_year_hour(m, BY))


def test_adding_an_archive_leaves_others_unchanged(m):
    first = m.select("archive_id").orderBy("archive_id").first().archive_id
    alone = m.where(F.col("archive_id") == first)
    mine = words.word_trends(m, BY).where(F.col("archive_id") == first)
    assert rows(words.word_trends(alone, BY)) == rows(mine)


def test_account_merge_counts_each_message_once(spark, data_dir):
    a = account_messages(spark, f"{data_dir}/odd", with_names=False)
    assert a.groupBy("account_id", "message_id").count().where(F.col("count") > 1).count() == 0
    assert a.where(F.col("n_archives") < 1).count() == 0
