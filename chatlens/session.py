"""Spark session settings and shared working folders.

Jobs that must write intermediate tables or streaming checkpoints use the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  On a local
master with no such setting a private temporary folder is created once per
process, which keeps tests and single-machine runs self-contained.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every chatlens job relies on: UTC session time (all timestamps are
# wall-clock timestamp_ntz values, so results never depend on the machine zone),
# adaptive execution with skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

FOLDERS_SETTING, OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters", 128

_local_root: str | None = None
_many_folders, _folders_before, _folders_lock = 0, "0", Lock()


def build_session(master: str | None = None, app_name: str = "chatlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with chatlens' settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder where jobs may write tables shared by all executors.

    Uses ``spark.checkpoint.dir`` when the session names one, else the
    SparkContext checkpoint folder.  Only a local master may fall back to a
    fresh temporary folder; a cluster without the setting is an error.
    """
    global _local_root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if _local_root is None:
        _local_root = tempfile.mkdtemp(prefix="chatlens-")
        spark.sparkContext.setCheckpointDir(_local_root + "/rdd")
    return _local_root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/chatlens/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any file system works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, name: str = "intermediate", together: list[str] | None = None) -> DataFrame:
    """Write an intermediate result as Parquet under the shared folder and read
    it back, for results that several branches of a plan read.

    Without it, each branch would rerun the whole pipeline below the result
    (Catalyst prunes each branch differently, so their shuffles are not
    shared).  The written table cuts the lineage, so it also survives the loss
    of any executor, and it is computed once (a checkpointed RDD would be
    computed a second time to be saved).

    ``together`` names columns by which later steps group, join or rank. The table is
    then bucketed by them, so that these steps don't shuffle it. ``df`` should be
    partitioned by the same columns, or each task writes a file for each bucket.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    if not together:
        df.write.parquet(path)
        return spark.read.parquet(path)
    # Spark keeps track of buckets in the catalog, where the table needs to be only until it is read.
    table = f"chatlens_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *together).format("parquet").option("path", path).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay, as they lie outside the warehouse
    return stored.select("*")


@contextmanager
def many_folders(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks that write partitioned tables keep up to ``OPEN_FOLDERS`` folders open and don't sort their rows first."""
    global _many_folders, _folders_before
    with _folders_lock:
        if not _many_folders:
            _folders_before = spark.conf.get(FOLDERS_SETTING, "0")
            spark.conf.set(FOLDERS_SETTING, str(OPEN_FOLDERS))
        _many_folders += 1
    try:
        yield
    finally:
        with _folders_lock:
            _many_folders -= 1
            if not _many_folders:
                spark.conf.set(FOLDERS_SETTING, _folders_before)


def side_by_side(spark: SparkSession, jobs: list[Callable[[], object]], at_once: int = 4) -> list:
    """Run jobs that don't depend on each other, ``at_once`` at a time; return their results in order.

    Small jobs leave most executors idle, so several of them share the cluster. The
    first failure is raised once the running jobs have ended.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return [x.result() for x in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
