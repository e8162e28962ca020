"""Running totals over many tasks."""

from __future__ import annotations

from chatlens.operators.ranking import with_count_ranks


def test_ranks_of_one_vocabulary(spark):
    counts = [(f"w{i}", i * i % 50) for i in range(300)]
    table = spark.createDataFrame(counts, "word string, n long")
    found = {r.word: (r.rank_min, r.rank_max) for r in with_count_ranks(table, []).collect()}
    assert found == {w: (1 + sum(m > n for _, m in counts), sum(m >= n for _, m in counts)) for w, n in counts}
