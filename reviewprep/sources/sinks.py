"""Writing and reading back a table with a split column as CSV, one folder per split."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewprep.sources.shards import TIMESTAMP_FORMAT, csv_options
from reviewprep.storage import file_system, remove

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 32) -> Iterator[None]:
    """Partitioned writes keep up to ``open_files`` files open in a task.

    Otherwise each task sorts its whole rows by folder first, which spills large ones to disk. Rows of
    further folders are still sorted.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def write_splits_csv(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Write ``df`` as header CSV under ``path/<split_col>=<name>/``, replacing earlier output.

    Quotes are escaped by doubling and outer whitespace is kept, so every value reads back
    unchanged with :func:`read_splits_csv`. Rows are spread over the write tasks as they are;
    the folder layout comes from the split column alone.
    """
    writer = (
        df.write.mode("overwrite")
        .partitionBy(split_col)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    with unsorted_writes(df.sparkSession):
        writer.csv(path)


def read_splits_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    split_col: str = "split",
    keep_empty: bool = False,
) -> DataFrame:
    """Read what :func:`write_splits_csv` wrote; ``split_col`` comes from the folder names.

    ``schema`` lists the data columns (without the split). By default "" reads back as NULL;
    ``keep_empty`` keeps it as "".
    """
    df = (
        spark.read.schema(schema)
        .options(**csv_options(multi_line=True, keep_empty=keep_empty))
        .option("basePath", path)
        .csv(path)
    )
    return df.select(split_col, *schema.fieldNames())


def write_shards(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Write raw review rows as CSV shards whose names route them to their ``split_col``.

    ``path`` must be a new folder; it gets files such as ``train-00000.csv``, which
    :func:`reviewprep.sources.shards.load_splits` reads back once the lookups are added.
    """
    staging = f"{path}/staging"
    write_splits_csv(df, staging, split_col)
    files, root = file_system(df.sparkSession, staging)
    child = df.sparkSession._jvm.org.apache.hadoop.fs.Path
    for folder in files.listStatus(root):
        split = folder.getPath().getName().removeprefix(f"{split_col}=")
        if folder.isDirectory():
            for i, part in enumerate(files.listStatus(folder.getPath())):
                if not files.rename(part.getPath(), child(f"{path}/{split}-{i:05d}.csv")):
                    raise OSError(f"could not name shard {i} of {split} in {path}")
    remove(df.sparkSession, staging)
