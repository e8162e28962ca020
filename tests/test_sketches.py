"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlens import sources
from chatlens.functions import strip_leading_zeros
from chatlens.operators import sketches, words
from chatlens.plans.inputs import landed_messages


def test_vocabulary_and_heavy_hitters(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = landed_messages(spark, root)
    exact = words.word_counts(m, ["archive_id"]).collect()
    vocab, total, n = {}, {}, {}
    for r in exact:
        vocab[r.archive_id] = vocab.get(r.archive_id, 0) + 1
        total[r.archive_id] = total.get(r.archive_id, 0) + r.n
        n[(r.archive_id, r.word)] = r.n
    est = {r.archive_id: r.distinct_words_est for r in sketches.approx_vocabulary_size(m, ["archive_id"]).collect()}
    assert set(est) == {r.archive_id for r in m.select("archive_id").distinct().collect()}
    for a, e in est.items():
        assert abs(e - vocab.get(a, 0)) <= 0.05 * vocab.get(a, 0) + 1
    top = {(r.archive_id, r.word): r.n_est for r in sketches.approx_top_words(m, ["archive_id"]).collect()}
    for (a, w), count in n.items():
        if count >= 0.001 * total[a]:
            assert (a, w) in top
    for (a, w), e in top.items():
        assert n.get((a, w), 0) >= 0.0005 * total[a]
        assert abs(e - n[(a, w)]) <= 0.0005 * total[a]


def test_distinct_messages(spark, data_dir):
    root = f"{data_dir}/odd"
    landed = sources.chat_messages(spark, root)
    exports = sources.exports(spark, root)
    exact = landed.join(exports, "archive_id").groupBy("account_id").agg(
        F.count_distinct(strip_leading_zeros(F.col("raw_id"))).alias("n")).collect()
    est = {r.account_id: r.distinct_messages_est
           for r in sketches.approx_distinct_messages(landed, exports).collect()}
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r.account_id] - r.n) <= 0.05 * r.n + 1
