"""Physical plans: scans read only the columns a job needs, and no job outside
the ZIP scan evaluates Python on executors."""

from __future__ import annotations

import pytest

from chatlens.plans import account_jobs, archive_jobs, quality_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landed_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in plan.split("\n")
            if "ReadSchema" in line and "chat_messages" in line]


@pytest.mark.parametrize("job", [archive_jobs.messages_by_month, archive_jobs.messages_by_hour,
                                 archive_jobs.month_crosstab_counts, archive_jobs.active_years])
def test_time_only_jobs_do_not_read_text(spark, data_dir, job):
    schemas = _landed_schemas(_plan(job(spark, f"{data_dir}/sf0.001")))
    assert schemas and all("contents" not in s and "raw_id" not in s for s in schemas)


@pytest.mark.parametrize("job", [
                                 archive_jobs.character_counts, archive_jobs.top_words,
                                 quality_jobs.archive_validation_report, account_jobs.corpus_top_words,
                                 account_jobs.account_messages_by_month])
def test_no_python_on_executors(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_corpus_top_words_use_a_distributed_take_ordered(spark, data_dir):
    # Without groups the top 500 are taken by a partial top-k in every task,
    # not by sorting the whole vocabulary in one place.
    plan = _plan(account_jobs.corpus_top_words(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [account_jobs.account_messages_by_hour, account_jobs.account_messages_by_month,
                                 account_jobs.corpus_messages_by_month])
def test_account_calendars_do_not_read_text(spark, data_dir, job):
    schemas = _landed_schemas(_plan(job(spark, f"{data_dir}/sf0.001")))
    assert schemas and all("contents" not in s for s in schemas)
