"""Raw members with odd JSON. All bodies are made up for the tests."""

from __future__ import annotations

from chatlens.functions import parse_utc_timestamp
from chatlens.operators.members import malformed_members, parse_channel_index, parse_message_members


def _members(spark, bodies, path):
    return spark.createDataFrame([(str(i), path, body) for i, body in enumerate(bodies)], "archive_id string, member_path string, body string")


def test_message_files_are_read_exactly(spark):
    bodies = ['[{"ID": 1.1e18, "Timestamp": "a", "Timestamp": "b"}]', '[{"ID": "007"}, {"ID": 9007199254740993}]', " [] ",
              '[{"ID": 1}] trailing', '[{"ID": 1}], [{"ID": 2}]', '[{"ID": 1}', "", None, '{"ID": 1}', "[1]"]
    members = _members(spark, bodies, "Messages/c5/messages.json")
    rows = {(r.archive_id, r.num): (r.raw_id, r.raw_ts) for r in parse_message_members(members).collect()}
    assert rows == {("0", 0): ("1100000000000000000", "b"), ("1", 0): ("007", None), ("1", 1): ("9007199254740993", None)}
    assert {r.archive_id for r in malformed_members(members).collect()} == {"3", "4", "5", "6", "7", "8", "9"}


def test_no_bracket_too_many_is_read_over(spark):
    bodies = ['[{"ID": 1}]]', '[{"ID": 1}]] trailing', '[{"ID": 1}],["x"]', '[{"ID": 1}],["x"]]', "[]]", "[]"]
    found = malformed_members(_members(spark, bodies, "Messages/c5/messages.json")).collect()
    assert {r.archive_id for r in found} == {"0", "1", "2", "3", "4"}
    bodies = ['{"5": "a"}]', '{"5": "a"}}', '{"5": "a"}] x', '{"5": "a"}']
    assert {r.archive_id for r in malformed_members(_members(spark, bodies, "Messages/index.json")).collect()} == {"0", "1", "2"}


def test_only_numbers_are_written_out(spark):
    body = '[{"ID": "1.50"}, {"ID": "1e3"}, {"ID": 1e3}, {"ID": 12}, {"ID": null}, {}]'
    rows = parse_message_members(_members(spark, [body], "Messages/c5/messages.json")).collect()
    assert [r.raw_id for r in sorted(rows, key=lambda r: r.num)] == ["1.50", "1e3", "1000", "12", None, None]


def test_each_kind_of_body_is_parsed_once(spark):
    members = _members(spark, [""], "Messages/c5/messages.json")
    for job in (parse_message_members, parse_channel_index, malformed_members):
        assert job(members)._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 2


def test_index_keeps_the_last_value_of_a_key(spark):
    members = _members(spark, ['{"5": "old", "6": null, "5": "new"}', '{"5": "x"} trailing', '{"5": 1}', "{}"], "Messages/index.json")
    assert {tuple(r) for r in parse_channel_index(members).collect()} == {("0", "5", "new"), ("0", "6", None)}
    assert {r.archive_id for r in malformed_members(members).collect()} == {"1", "2"}


def test_nothing_may_follow_a_send_time(spark):
    times = spark.createDataFrame([("2020-01-02 03:04:05",), ("2020-01-02 03:04:05\n",)], "t string")
    assert [x[0] is None for x in times.select(parse_utc_timestamp(times.t)).collect()] == [False, True]
