"""Replies and phrases of made-up chats."""

from __future__ import annotations

from datetime import datetime, timedelta

from chatlens.operators.phrases import top_phrases
from chatlens.operators.replies import reply_times

from conftest import rows


def test_replies_over_midnight_ties_and_long_pauses(spark):
    noon = datetime(2024, 2, 29, 12)
    sent = [(1, "a", 0), (2, "a", 10), (2, "a", 20), (1, "a", 20 + 24 * 3600), (2, "a", 21 + 48 * 3600), (1, "a", 21 + 48 * 3600 + 86_401),
            (1, "b", 0), (2, "b", 0), (1, "b", 13 * 3600 + 0.5), (3, "c", 0), (3, "c", 1)]
    table = spark.createDataFrame([(i, c, noon + timedelta(seconds=s)) for i, c, s in sent], "account_id long, channel_id string, ts_utc timestamp_ntz")
    # The pause of 24 hours and a second before account 2's last message in "a" is too long, as is the next.
    assert rows(reply_times(table)) == [(1, 2, 2, 2, (24 * 3600 + 13 * 3600 + 0.5) / 2), (2, 1, 2, 2, 5.0)]


def test_phrases_that_only_occur_in_longer_ones(spark):
    texts = ["Ha ha, ha", "see you later alligator", "SEE you: later alligator", "see you", "one", None, ""]
    table = spark.createDataFrame([(1, t) for t in texts], "account_id long, contents string")
    assert [tuple(r) for r in top_phrases(table, ["account_id"]).orderBy("position").collect()] == [
        (1, 1, "see you", 2, 3), (1, 2, "ha ha", 2, 2), (1, 3, "see you later alligator", 4, 2)]
