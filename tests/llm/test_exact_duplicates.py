"""Exact duplicates against plain grouping. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from chatlens.llm import exact_duplicates
from chatlens.llm.exact_duplicates import DigestIndex

SCHEMA = "doc_id long, text string, digest string, keep_id string, n_rows string"
ODD = ["one two", "onetwo", " one\ttwo\n", "One two", "", None, " \r\n\x0b\x0c", " ", "é", "é", "x" * 200_000,
       "x " * 200_000, " ", "one two", "two one"] + ["copy"] * 40 + [" copy"] * 2


def table(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], SCHEMA)


def digest(text):
    return hashlib.sha256(re.sub("[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def grouped(texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(digest(text), []).append((-len(text or ""), i))
    return sorted((i, min(rows)[1], len(rows), i == min(rows)[1], key) for key, rows in groups.items() for _, i in rows)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_equals_plain_grouping(spark, scratch):
    texts = list(enumerate(ODD, start=-3))
    assert rows(DigestIndex(spark, scratch + "/index", 4).add(table(spark, texts))) == grouped(texts)


def test_texts_of_earlier_batches_stay(spark, scratch):
    first, second = [(5, "a b"), (6, "c")], [(1, "a  b"), (2, "d"), (3, "d"), (4, None)]
    index = DigestIndex(spark, scratch + "/index", 4)
    index.add(table(spark, first))
    found = rows(index.add(table(spark, second)))
    assert [x[:4] for x in found] == [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 1, True)]
    assert rows(index.add(table(spark, second))) == found  # adding a batch again changes nothing
    assert index.texts().count() == 4


def test_the_index_is_kept_on_disk(spark, scratch):
    path = scratch + "/it's an index"
    index = DigestIndex(spark, path, 3)
    index.add(table(spark, [(1, "a"), (2, "b")]))
    spark.sql(f"DROP TABLE {index.table}")  # as if another session opened it
    reopened = DigestIndex(spark, path)
    assert reopened.buckets == 3 and reopened.texts().count() == 2
    assert [x.keep_id for x in reopened.add(table(spark, [(9, "b")])).collect()] == [2]


def test_joining_a_batch_moves_no_row_of_the_index(spark, scratch):
    index = DigestIndex(spark, scratch + "/index", 4)
    index.add(table(spark, [(i, str(i)) for i in range(50)]))
    batch = exact_duplicates.text_digests(table(spark, [(1, "7")]))
    plan = batch.join(index.texts().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in plan


def test_no_and_repeated_rows(spark, scratch):
    index = DigestIndex(spark, scratch + "/index", 2)
    assert index.add(table(spark, [])).collect() == []
    assert [tuple(x)[:4] for x in index.add(table(spark, [(1, "a"), (1, "a")])).collect()] == [(1, 1, 2, True)] * 2


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_documents(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert rows(exact_duplicates.distinct_documents(spark, folder)) == grouped(texts)
