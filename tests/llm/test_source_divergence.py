"""Divergence of sources against plain arithmetic. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
import pytest

from chatlens.llm import source_divergence

SCHEMA = "text string, lang string, source string, term string, n string, total string"


def plain(docs, least=10, top=10):
    """The same rows from (text, lang, source) tuples, term by term."""
    docs = [tuple(x or "" for x in row) for row in docs]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = []
    for lang in {x[1] for x in docs}:
        terms = [(source, Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower)))) for text, own, source in docs if own == lang]
        held = Counter(t for _, words in terms for t in words)
        kept = [t for t, n in held.items() if n >= least]
        sums = {source: Counter() for source, _ in terms}
        for source, words in terms:
            sums[source].update(words)
        whole = sum(sums.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in sums.items()}, shares(whole)
        for source in sums:
            pairs = [(sum(apart(p[source][t], p[other][t]) for t in kept), other) for other in sums if other != source]
            words = [(apart(p[source][t], q[t]), t) for t in kept if sums[source][t] and p[source][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", words, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items[:most], start=1)]
    return sorted(found)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_small_table(spark):
    docs = [("a b B é", "en", "x"), ("a İ ǅ", "en", "y"), ("a-b_c9d", "en", "y"), ("b b b", "en", None), ("A É", "en", "w"),
            ("A B", None, "x"), ("a", None, "x"), ("a", "", "z"), (None, "en us", "x"), ("a", "en us", "x"), ("a 東京", "en us", "y"),
            ("only one", "fr", "x"), ("", "fr", "y"), ("123 [] ", "de", "x")] * 2
    table = spark.createDataFrame([(*x, "t", "1", "2") for x in docs], SCHEMA)
    for least in (2, 4, 5):
        assert rows(source_divergence.source_divergence(table, least)) == plain(docs, least)


def test_without_common_terms(spark):
    docs = [("a", "en", "x"), ("b", "en", "y")]
    table = spark.createDataFrame([(*x, "t", "1", "2") for x in docs], SCHEMA)
    assert rows(source_divergence.source_divergence(table, 10)) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert rows(source_divergence.source_divergence(table, 2)) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert rows(source_divergence.source_divergence(table.limit(0), 10)) == []


def test_languages_share_one_vocabulary(spark):
    docs = [("a b", "en", "x"), ("a b", "en", "y"), ("a", "fr", "x"), ("a b", "fr", "y")]
    table = spark.createDataFrame([(*x, "t", "1", "2") for x in docs], SCHEMA)
    _, vocabulary = source_divergence.term_vectors(table, 2)
    assert sorted(r.term for r in vocabulary.collect()) == ["a", "b"]
    assert rows(source_divergence.source_divergence(table, 2)) == plain(docs, 2)  # only "en" keeps b


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_texts_become_terms_between_spaces(kind):
    every = "".join(map(chr, range(0x180)))
    texts = pa.array(["left out", every, "", None, "Don't, ÉTÉ_İ\n", "東京 2!"], kind).slice(1)
    spaced = source_divergence.spaced_terms(texts)
    spaced.validate(full=True)
    assert spaced.type == kind
    upper = {x: x + 32 for x in range(65, 91)}
    assert spaced.to_pylist() == [None if x is None else re.sub(r"[\x00-\x40\x5B-\x60\x7B-\x7F]", " ", x.translate(upper)) for x in texts.to_pylist()]
    assert source_divergence.spaced_terms(pa.array([], kind)).to_pylist() == []


def test_terms_repeated_in_few_documents_are_not_kept(spark):
    docs = [("b b b b a", "en", "x"), ("a c", "en", "y"), ("c a", "fr", "x"), ("d", "fr", "y")]
    table = spark.createDataFrame([(*x, "t", "1", "2") for x in docs], SCHEMA)
    assert rows(source_divergence.source_divergence(table, 2)) == plain(docs, 2)  # only "en" keeps a term, and only a


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_all_documents(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    docs = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert rows(source_divergence.document_source_divergence(spark, folder)) == plain(docs)
