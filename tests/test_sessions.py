"""Chat sessions and distinctive words on a few made-up messages."""

from __future__ import annotations

from datetime import datetime

from chatlens.operators.distinctive import account_distinctive_words
from chatlens.operators.ranking import join_key_totals
from chatlens.operators.sessions import account_chat_sessions

from conftest import rows


def test_a_pause_of_exactly_thirty_minutes_does_not_end_a_session(spark):
    sent = ["2019-12-31 23:45:00", "2020-01-01 00:15:00", "2020-01-01 00:45:00.000001", "2020-01-01 00:45:00.000001",
            "2020-01-01 01:15:00"]
    messages = spark.createDataFrame([(1, datetime.fromisoformat(t), str(i % 2)) for i, t in enumerate(sent)],
                                     "account_id long, ts_utc timestamp_ntz, channel_id string")
    found = [(r.session, r.duration_seconds, r.n_messages, r.n_channels) for r in account_chat_sessions(messages).orderBy("session").collect()]
    assert found == [(1, 1800.0, 2, 2), (2, 1799.999999, 3, 2)]


def test_words_that_all_use_alike_are_not_distinctive(spark):
    messages = spark.createDataFrame([(1, "the the cat"), (2, "the the dog"), (3, None)], "account_id long, contents string")
    found = account_distinctive_words(messages).select("account_id", "position", "word", "n", "n_others")
    assert rows(found) == [(1, 1, "cat", 1, 0), (2, 1, "dog", 1, 0)]
    alone = spark.createDataFrame([(1, "only me")], "account_id long, contents string")
    assert account_distinctive_words(alone).count() == 0


def test_frequent_and_rare_keys_get_their_totals(spark):
    table = spark.range(30_000).selectExpr("if(id < 15000, 0, id) AS k", "id")
    totals = table.groupBy("k").count().selectExpr("k", "count AS n_rows", "count * 2 AS double")
    joined = join_key_totals(table, totals, ["k"])
    assert joined.count() == 30_000 and joined.where("double != if(k = 0, 30000, 2)").count() == 0
