"""The report job: every per-archive analysis over both archive forms, each
written as its own table, plus each archive's word ranking as text.

The message table of both forms is written once to the shared folder and read back,
so the thirteen analyses share one scan of a narrow table and a lost executor
never forces the ingestion to run again.  Result tables lie in buckets by archive;
reprocessing an archive rewrites only its bucket and replaces exactly that
archive's rows, in one step.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import sources
from chatlens.operators import letters, summary, timeline, words
from chatlens.operators.ingest import all_clean_messages
from chatlens.operators.upserts import read_archive_rows, replace_archive_rows
from chatlens.session import job_folder, materialize, side_by_side
from chatlens.sources.zip_archives import file_system

BY = ["archive_id"]
#: Key columns of each report table besides archive_id.
REPORT_KEYS = {
    "message_summary": [],
    "character_summary": [],
    "letter_frequency": ["letter"],
    "compare_letter_frequency": ["letter"],
    "messages_by_month": ["year", "month"],
    "messages_by_hour": ["hour"],
    "messages_by_year_hour": ["year", "hour"],
    "length_by_month": ["year", "month"],
    "length_by_hour": ["hour"],
    "length_by_year_hour": ["year", "hour"],
    "word_summary": [],
    "top_words": ["position"],
    "word_trends": ["word", "year", "month"],
}
#: How the rows of a table are made where they are written, for one with far more rows than its results need.
SHAPES = {"word_trends": partial(words.monthly_rows, by=BY)}
#: Characters that are encoded in the names of partition folders.
NOT_IN_FOLDERS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def report_tables(messages: DataFrame, baseline: DataFrame) -> dict[str, DataFrame]:
    """The thirteen per-archive results, by table name."""
    return {name: SHAPES[name](df) if name in SHAPES else df for name, df in _results(messages, baseline).items()}


def _results(messages: DataFrame, baseline: DataFrame, dealt: bool = False) -> dict[str, DataFrame]:
    """The results as they are handed to their tables.

    ``dealt`` is as in :func:`write_report`. The six calendar tables are rolled up
    from one small table of hours, and letters and words are counted once. Of ``word_trends`` these
    are the series, which :data:`SHAPES` turns into rows.
    """
    calendar = materialize(timeline.calendar_totals(messages, BY), "calendar")
    letter_counts = materialize(letters.letter_counts(messages, BY), "letter-counts")
    word_series = words.word_series(messages, BY, dealt)
    return {
        "message_summary": summary.message_summary(messages, BY),
        "character_summary": summary.character_summary(messages, BY),
        "letter_frequency": letters.letter_frequency(letter_counts, BY),
        "compare_letter_frequency": letters.compare_letter_frequency(letter_counts, baseline, BY),
        "messages_by_month": timeline.messages_by_month(calendar, BY),
        "messages_by_hour": timeline.messages_by_hour(calendar, BY),
        "messages_by_year_hour": timeline.messages_by_year_hour(calendar, BY),
        "length_by_month": timeline.length_by_month(calendar, BY),
        "length_by_hour": timeline.length_by_hour(calendar, BY),
        "length_by_year_hour": timeline.length_by_year_hour(calendar, BY),
        "word_summary": summary.word_summary(messages, BY),
        "top_words": words.top_words(word_series, BY),
        "word_trends": words.trend_series(word_series, BY),
    }


def ranking_lines(top: DataFrame) -> DataFrame:
    """Aligned text lines of a top-words table: position, word, count, rank."""
    line = F.format_string("%4d  %-32s %10d  %5d", "position", "word", "n", "rank")
    return top.select("archive_id", "position", line.alias("line"))


def _write_texts(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each file replaces the earlier one in one step, so a task can run again."""
        system, root = file_system(path)
        for batch in batches:
            for archive_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                name = NOT_IN_FOLDERS.sub(lambda x: f"%{ord(x[0]):02X}", archive_id)
                folder = f"{root}/archive_id={name or '__HIVE_DEFAULT_PARTITION__'}"
                system.create_dir(folder, recursive=True)
                draft = f"{folder}/_draft-{uuid.uuid4().hex}"
                with system.open_output_stream(draft) as stream:
                    stream.write(f"{text}\n".encode())
                system.move(draft, f"{folder}/ranking.txt")
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})
    return run


def write_word_rankings(top: DataFrame, path: str, archives: DataFrame | None = None) -> None:
    """One text file per archive (folder ``archive_id=<id>``), lines in rank order.

    An archive has at most 500 lines. One of ``archives`` without words gets one blank
    line in place of its earlier ranking. The tasks put the files in place themselves:
    with very many archives, a partitioned write would have Spark's driver move each of them.
    """
    lines = ranking_lines(top)
    if archives is not None:
        lines = lines.unionByName(archives.select("archive_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list(F.struct("position", "line")))
    texts = lines.groupBy("archive_id").agg(F.concat_ws("\n", ordered["line"]).alias("text"))
    texts.mapInArrow(_write_texts(path), "n long").agg(F.sum("n")).collect()


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    """A report table as it is stored now."""
    return read_archive_rows(spark, path)


def read_word_rankings(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all archives' rankings, without the blank ones."""
    return spark.read.text(path).where("value != ''").select("archive_id", F.col("value").alias("line"))


def write_report(spark: SparkSession, messages: DataFrame, baseline: DataFrame,
                 out: str, archives: DataFrame | None = None, dealt: bool = False) -> DataFrame:
    """Write every result table under ``out``; return (name, row_count) rows,
    row_count being the rows stored for the archives of this run.

    ``archives`` (archive_id) lists the archives of the run, by default those with
    messages; an archive that has lost all its messages must be listed to be emptied.
    ``dealt`` tells that all messages of an archive lie in one task already.
    """
    narrow = messages.select("archive_id", "channel_id", "num", "ts_utc", "ts_local",
                             "contents", "attachments")
    m = materialize(narrow if dealt else narrow.repartition(*BY), "report_messages", BY)
    archives = materialize(archives if archives is not None else m.select("archive_id").distinct(), "report_archives")
    tables = _results(m, baseline, dealt=True)
    # Archives without rows in a result lose those of an earlier run too.
    stored = side_by_side(spark, [partial(replace_archive_rows, spark, df, f"{out}/{name}", archives, shape=SHAPES.get(name)) for name, df in tables.items()])
    top = read_report_table(spark, f"{out}/top_words").join(archives, "archive_id", "left_semi")
    write_word_rankings(top, f"{out}/word_rankings", archives)
    return spark.createDataFrame(list(zip(tables, stored)), "name string, row_count long")


def write_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the report over both archive forms of a folder into a new job folder."""
    messages = all_clean_messages(sources.chat_messages(spark, root),
                                  sources.export_members(spark, root),
                                  sources.exports(spark, root), with_names=False, group="archive_id")
    return write_report(spark, messages, sources.letter_baseline(spark, root),
                        job_folder(spark, "write_report"), dealt=True)


def write_word_rankings_text(spark: SparkSession, root: str) -> DataFrame:
    """Write each flattened archive's top 500 words as text; return the lines."""
    from chatlens.plans.inputs import landed_messages
    path = job_folder(spark, "word_rankings") + "/text"
    write_word_rankings(words.top_words(landed_messages(spark, root), BY), path)
    return read_word_rankings(spark, path)
