"""The report writes all thirteen tables, and rewriting an archive replaces it."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from chatlens import sources
from chatlens.operators.ingest import all_clean_messages
from chatlens.plans.report import read_report_table, read_word_rankings, report_tables, write_report, write_word_rankings

from conftest import rows


def test_report_tables_and_rewrite(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    m = all_clean_messages(sources.chat_messages(spark, root), sources.export_members(spark, root),
                           sources.exports(spark, root), with_names=False)
    baseline = sources.letter_baseline(spark, root)
    out = f"{scratch}/report"
    counts = {r.name: r.row_count for r in write_report(spark, m, baseline, out).collect()}
    expected = {name: df.count() for name, df in report_tables(m, baseline).items()}
    assert counts == expected and len(counts) == 13
    one = m.select("archive_id").orderBy("archive_id").first().archive_id
    alone = m.where(F.col("archive_id") == one)
    again = {r.name: r.row_count for r in write_report(spark, alone, baseline, out).collect()}
    assert again == {name: df.count() for name, df in report_tables(alone, baseline).items()}
    totals = {name: read_report_table(spark, f"{out}/{name}").count() for name in counts}
    assert totals == counts
    for name, df in report_tables(m, baseline).items():
        assert rows(read_report_table(spark, f"{out}/{name}").select(*df.columns)) == rows(df)
    lines = read_word_rankings(spark, f"{out}/word_rankings")
    top = read_report_table(spark, f"{out}/top_words")
    assert lines.count() == top.count()
    assert lines.where(~F.col("line").rlike(r"^\s*\d+  \S")).count() == 0


def test_report_of_an_archive_that_lost_its_words(spark, data_dir, scratch):
    columns = "archive_id string, channel_id string, num int, ts_utc timestamp_ntz, ts_local timestamp_ntz, contents string, attachments string"
    when = datetime(2020, 5, 17, 10)
    words = [("a", "1", i, when, when, "word" + chr(97 + i % 30 // 15) + chr(97 + i % 15), None) for i in range(90)]
    baseline, out = sources.letter_baseline(spark, f"{data_dir}/sf0.001"), f"{scratch}/report"
    first = {r.name: r.row_count for r in write_report(spark, spark.createDataFrame(words, columns), baseline, out).collect()}
    assert first["top_words"] == 30 and first["word_trends"] > 0
    wordless = spark.createDataFrame([("a", "1", 0, when, when, None, None)], columns)
    again = {r.name: r.row_count for r in write_report(spark, wordless, baseline, out).collect()}
    assert again["top_words"] == again["word_trends"] == 0 and again["messages_by_hour"] == 24
    assert read_report_table(spark, f"{out}/word_trends").count() == read_report_table(spark, f"{out}/top_words").count() == 0
    assert read_word_rankings(spark, f"{out}/word_rankings").count() == 0


def test_each_archive_has_one_ranking_file(spark, scratch):
    # Made-up rankings; the ids hold characters that folder names encode.
    ids = ["exports/1/a b%[x]{y}.zip", "é=^'\"", "none"]
    top = spark.createDataFrame([(i, p, f"w{p}", 20 - p, p) for i in ids[:2] for p in range(12, 0, -1)], "archive_id string, position int, word string, n long, rank long")
    archives = spark.createDataFrame([(i,) for i in ids], "archive_id string")
    for _ in range(2):
        write_word_rankings(top, f"{scratch}/rankings", archives)
    assert [os.listdir(f"{scratch}/rankings/{x}") for x in os.listdir(f"{scratch}/rankings")] == [["ranking.txt"]] * 3
    found = read_word_rankings(spark, f"{scratch}/rankings").collect()
    assert {r.archive_id for r in found} == set(ids[:2]) and len(found) == 24
    assert [r.line.split()[1] for r in found if r.archive_id == ids[0]] == [f"w{p}" for p in range(1, 13)]
