"""A six-message archive whose every result is known by hand.

The archive (made up for the test) is read in zone US/Eastern.  It covers a
message moved into the previous year by the zone, both daylight-saving changes,
empty and null text, an emoji, a channel without a name, a channel missing from
the index, an empty message file, ignored members and ids as numbers and text.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatlens.operators import  timeline, words
from chatlens.operators.ingest import ingest_members
from chatlens.operators.members import malformed_members, parse_channel_index

ARCHIVE = "exports/1/package.zip"

MEMBERS = {
    "Account/user.json": {"ignored": True},
    "Messages/index.json": {"100": "general", "200": None, "300": "empty", "900": "unused"},
    "Messages/c100/channel.json": {"ignored": True},
    "Messages/c100/messages.json": [
        {"ID": 1100000000000000001, "Timestamp": "2021-01-01 04:59:59", "Contents": "Hi hi", "Attachments": ""},
        {"ID": 1100000000000000002, "Timestamp": "2021-03-14 06:59:59", "Contents": "Don't re-do",
         "Attachments": "https://files.example/a.png"},
        {"ID": 1100000000000000003, "Timestamp": "2021-03-14 07:00:00", "Contents": "",
         "Attachments": "https://files.example/b.png"},
    ],
    "Messages/c200/messages.json": [
        {"ID": 1100000000000000004, "Timestamp": "2021-11-07 05:30:00", "Contents": "hi \U0001F600",
         "Attachments": ""},
        {"ID": 1100000000000000005, "Timestamp": "2021-11-07 06:30:00", "Contents": None, "Attachments": ""},
    ],
    "Messages/c300/messages.json": [],
    "Messages/c400/messages.json": [
        {"ID": "1100000000000000006", "Timestamp": "2023-07-04 16:00:00", "Contents": "re-do café",
         "Attachments": ""},
    ],
}


@pytest.fixture(scope="module")
def members(spark):
    rows = [(ARCHIVE, path, json.dumps(body, ensure_ascii=False)) for path, body in MEMBERS.items()]
    return spark.createDataFrame(rows, "archive_id string, member_path string, body string")


@pytest.fixture(scope="module")
def exports(spark):
    return spark.createDataFrame(
        [(ARCHIVE, 1, "package.zip", dt.datetime(2024, 1, 1), None, "US/Eastern", None, "members")],
        "archive_id string, account_id bigint, file_name string, requested_at timestamp, "
        "delivered_at timestamp, zone string, size_bytes bigint, form string")


@pytest.fixture(scope="module")
def messages(members, exports):
    return ingest_members(members, exports).persist()


BY = ["archive_id"]


def test_clean_table(messages):
    got = sorted((r.channel_id, r.num, r.channel_name, r.ts_local, r.message_id)
                 for r in messages.collect())
    assert got == [
        ("100", 0, "general", dt.datetime(2020, 12, 31, 23, 59, 59), "1100000000000000001"),
        ("100", 1, "general", dt.datetime(2021, 3, 14, 1, 59, 59), "1100000000000000002"),
        ("100", 2, "general", dt.datetime(2021, 3, 14, 3, 0, 0), "1100000000000000003"),
        ("200", 0, None, dt.datetime(2021, 11, 7, 1, 30), "1100000000000000004"),
        ("200", 1, None, dt.datetime(2021, 11, 7, 1, 30), "1100000000000000005"),
        ("400", 0, None, dt.datetime(2023, 7, 4, 12, 0), "1100000000000000006"),
    ]


def test_index_and_shapes(members):
    index = {r.channel_id: r.channel_name for r in parse_channel_index(members).collect()}
    assert index == {"100": "general", "200": None, "300": "empty", "900": "unused"}
    assert malformed_members(members).count() == 0


def test_months(messages):
    by_month = timeline.messages_by_month(messages, BY).collect()
    assert len(by_month) == 36 and {r.year for r in by_month} == {2020, 2021, 2023}
    nonzero = {r.month_label: r.n for r in by_month if r.n}
    assert nonzero == {"12/20": 1, "3/21": 2, "11/21": 2, "7/23": 1}
    assert [r.month_label for r in by_month][:2] == ["1/20", "2/20"]
    lengths = {r.month_label: r.mean_length for r in timeline.length_by_month(messages, BY).collect()
               if r.mean_length}
    assert lengths == {"12/20": 5.0, "3/21": 5.5, "11/21": 4.0, "7/23": 10.0}


def test_hours(messages):
    counts = {r.hour_label: r.n for r in timeline.messages_by_hour(messages, BY).collect() if r.n}
    assert counts == {"1am": 3, "3am": 1, "12pm": 1, "11pm": 1}
    lengths = {r.hour_label: r.mean_length for r in timeline.length_by_hour(messages, BY).collect()
               if r.mean_length}
    assert lengths == {"1am": 7.5, "12pm": 10.0, "11pm": 5.0}
    per_year = timeline.messages_by_year_hour(messages, BY)
    assert per_year.count() == 72
    totals = {r.year: r.year_total for r in per_year.collect()}
    assert totals == {2020: 1, 2021: 4, 2023: 1}


def test_word_ranks(messages):
    got = {r.word: (r.n, r.rank_min, r.rank_max) for r in words.ranked_word_counts(messages, BY).collect()}
    assert got == {"hi": (3, 1, 1), "re-do": (2, 2, 2), "caf": (1, 3, 4), "don't": (1, 3, 4)}
    top = [(r.position, r.word, r.rank) for r in words.top_words(messages, BY).orderBy("position").collect()]
    assert top == [(1, "hi", 1), (2, "re-do", 2), (3, "caf", 3), (4, "don't", 3)]


def test_too_few_words_for_trends(messages):
    assert words.trend_pages(messages, BY).count() == 0
    assert words.word_trends(messages, BY).count() == 0


def test_corpus_grouping_matches(messages):
    # With no grouping columns the single archive is the whole corpus.
    corpus = {r.word: (r.n, r.rank_min, r.rank_max) for r in words.ranked_word_counts(messages, []).collect()}
    assert corpus["caf"] == (1, 3, 4)
    assert timeline.messages_by_month(messages, []).count() == 36


def test_variants_of_the_archive(spark, exports):
    def load(variant):
        rows = [(ARCHIVE, p, b if isinstance(b, str) else json.dumps(b)) for p, b in variant.items()]
        return spark.createDataFrame(rows, "archive_id string, member_path string, body string")

    no_index = {k: v for k, v in MEMBERS.items() if k != "Messages/index.json"}
    names = {r.channel_name for r in ingest_members(load(no_index), exports).collect()}
    assert names == {None}
    lower_case = {k.replace("Messages/", "messages/"): v for k, v in MEMBERS.items()}
    assert ingest_members(load(lower_case), exports).count() == 0
    # A deliberately truncated body, made up for the test.
    broken = dict(MEMBERS)
    broken["Messages/c100/messages.json"] = '[{"ID": 1, "Timestamp": "2021-01-01 00:00:00"'
    broken["Messages/c200/messages.json"] = {"ID": 5}
    assert ingest_members(load(broken), exports).count() == 1
    bad = {r.member_path for r in malformed_members(load(broken)).collect()}
    assert bad == {"Messages/c100/messages.json", "Messages/c200/messages.json"}
    offsets = dict(MEMBERS)
    offsets["Messages/c400/messages.json"] = [{"ID": 7, "Timestamp": "2023-07-04 16:00:00+00:00",
                                               "Contents": "x", "Attachments": ""}]
    assert ingest_members(load(offsets), exports).where(F.col("channel_id") == "400").count() == 0
