"""Shared plumbing for the per-batch output folders of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import path_exists

#: File age up to which a stream reads a file: a hundred years.
ANY_AGE_DAYS = 36_500


def batch_path(out: str, table: str, epoch: int) -> str:
    return f"{out}/{table}/epoch={epoch}"


def write_batch(df: DataFrame, out: str, table: str, epoch: int,
                partition_by: list[str] | None = None) -> None:
    """Write one batch's rows once.

    A replayed batch whose output was completed (``_SUCCESS`` present) is not
    written again; an attempt that failed before completing is replaced.
    """
    path = batch_path(out, table, epoch)
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, out: str, table: str, schema: str,
               before_epoch: int | None = None) -> DataFrame:
    """All batches written so far (optionally only those before an epoch).

    The ``epoch`` column comes from the folder names, so filtering on it prunes
    folders instead of reading them.
    """
    path = f"{out}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", epoch long")
    df = spark.read.schema(schema + ", epoch long").parquet(path)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df


def file_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``.

    A folder is streamed as it is; a single file is streamed from its folder
    with a file-name filter, so only that dataset is read.
    """
    # Files may land long after their modification time, so none is too old to read.
    reader = spark.readStream.schema(schema).option("maxFileAge", f"{ANY_AGE_DAYS}d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_stream(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    """Run ``process(batch, epoch)`` over the stream until its input is consumed."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
