"""Where jobs keep intermediate and output folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that this run wrote, by the table that reads them.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a cluster this must be set to a folder every executor can reach; the context's
    checkpoint folder is set to it when missing. A local session without one gets a fresh
    folder of its own, which is also registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d and not sc.getCheckpointDir():
        # Set on the session after the context started: make DataFrame.checkpoint use it too.
        sc.setCheckpointDir(d)
    d = d or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="reviewprep-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fixed folder per job name under the shared folder; reruns overwrite its contents."""
    return f"{shared_dir(spark)}/reviewprep/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder unique to this run, under the job's folder."""
    return f"{job_dir(spark, name)}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh folder under the shared folder, and read again.

    Later steps read the files, so a lost executor costs its own tasks and no earlier stage. Shuffle files
    of the write are removed once it is done.
    """
    path, conf = run_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def file_system(spark: SparkSession, path: str):
    """Hadoop's view of ``path``, whatever store it is in."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, target = file_system(spark, path)
    return files.exists(target)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for those that the caller wrote itself in this run."""
    files, target = file_system(spark, path)
    files.delete(target, True)


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that :func:`stored` returned in this run and that are used up."""
    for table in tables:
        path = _STORED.pop(table, None)
        if path:
            remove(table.sparkSession, path)


def input_key(path: str) -> str:
    """A short stable name for an input folder, to keep state of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
