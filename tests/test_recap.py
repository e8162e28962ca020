"""The yearly recap on a few made-up messages."""

from __future__ import annotations

from datetime import date, datetime

from chatlens.operators.recap import account_year_recap

from conftest import rows


def test_recap_of_two_years(spark):
    sent = [("2019-12-30", "b", "one two"), ("2019-12-31", "a", None), ("2019-12-31", "b", ""), ("2020-01-01", "a", "x"),
            ("2020-01-02", "b", "y z"), ("2020-01-04", "a", "w"), ("2020-01-04", "b", "w")]
    messages = spark.createDataFrame([(1, datetime.fromisoformat(f"{d} 10:00:00"), c, t) for d, c, t in sent],
                                     "account_id long, ts_local timestamp_ntz, channel_id string, contents string")
    names = spark.createDataFrame([(1, "b", "bee"), (2, "a", "other")], "account_id long, channel_id string, channel_name string")
    assert rows(account_year_recap(messages, names)) == [
        (1, 2019, 3, 2, 2, 2, date(2019, 12, 31), 2, "b", "bee"),
        (1, 2020, 4, 5, 3, 2, date(2020, 1, 4), 2, "a", None)]
