"""The corpus pipeline on a small corpus that is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    r = random.Random(11)
    words = [a + b for a in ("ka", "mo", "pri", "su", "te") for b in ("la", "min", "ro", "na", "bo")]
    text = lambda: " ".join(r.choice(words) for _ in range(40))
    rows = [(i, text() + (" grobian snaz" if i % 5 == 0 else "")) for i in range(400)]
    rows += [(1000, rows[1][1]), (1001, rows[2][1] + " end"), (1002, None), (1003, "1234 5678"), (1004, "Mo."), (1004, "Mo.")]
    docs = spark.createDataFrame([(i, t, "en", "src0", 0, "extra") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialize(stage(spark, left, scratch))
        assert left.columns == docs.columns
    kept = sorted(x.doc_id for x in left.collect())
    assert kept == [i for i in range(400) if i % 5] + [1004]
    assert {x.doc_id for x in corpus_pipeline.run(spark, scratch).collect()} == set(kept)


def test_documents_stay_when_none_declares_a_language(spark, scratch):
    docs = spark.createDataFrame([(i, "the cat and the dog are not here with us", None, "src0") for i in range(50)] + [(50, None, None, None)],
                                 "doc_id long, text string, lang string, source string")
    assert corpus_pipeline.known_language(spark, docs, scratch).count() == 51
