"""An append-only log of batches, and a table with one row per key that batches are merged into.

A log keeps each batch in its own folder; a commit record is written once its rows are complete:

    <path>/segments/segment=<batch id>/    rows
    <path>/commits/segment=<batch id>/     the batch id

Rewriting a batch replaces only its own folder, so replaying one after a failure or a restart changes
nothing, and a batch without a commit record is ignored until it is redone.

The keyed table is partitioned by a hash of the key:

    <path>/table/bucket=<n>/               the latest row of each key
    <path>/merging/bucket=<n>/             the buckets that the last merge changed

A merge reads and replaces only the buckets that its keys fall into, by Spark's dynamic partition overwrite.
Its rows are shuffled once, by slices of buckets, so that each key meets its stored row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators.dedupe import latest_versions
from reviewprep.storage import exists

BUCKET = "bucket"
# Tasks that a large bucket is dealt to.
_SLICE, _SLICES = "__slice", 8


class BatchLog:
    """An append-only log of batches under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{folder}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def committed(self) -> list[int]:
        """Ids of all committed batches, ascending."""
        df = self._read("commits")
        return [] if df is None else sorted(int(r[0]) for r in df.select("segment").collect())

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write (or rewrite) batch ``batch_id``, then commit it."""
        rows.write.mode("overwrite").parquet(f"{self.path}/segments/segment={batch_id}")
        marker = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        marker.write.mode("overwrite").parquet(f"{self.path}/commits/segment={batch_id}")

    def read_batches(self, ids: Sequence[int] | None = None) -> DataFrame | None:
        """Rows of the given (default: all committed) batches."""
        ids = self.committed() if ids is None else ids
        return self.spark.read.parquet(*[f"{self.path}/segments/segment={i}" for i in ids]) if ids else None


class KeyedTable:
    """The latest row (greatest in ``order``) of each non-NULL ``key`` of all merged batches.

    The rule does not depend on the order of batches, and merging one again changes nothing. ``buckets``
    is fixed for the life of the table; choose it so that a bucket fits a task. One merge may run at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], buckets: int = 16) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = tuple(order)
        self.buckets = buckets
        self._recovered = False

    def read(self) -> DataFrame:
        """The current table; raises ``ValueError`` when nothing was merged yet."""
        self._recover()
        if not exists(self.spark, f"{self.path}/table"):
            raise ValueError(f"nothing merged into {self.path} yet")
        return self.spark.read.parquet(f"{self.path}/table").drop(BUCKET)

    def merge(self, rows: DataFrame) -> None:
        """Merge a batch of rows with the columns of the table."""
        self._recover()
        rows = rows.where(F.col(self.key).isNotNull())
        changed = [r[0] for r in self._with_bucket(rows).select(BUCKET).distinct().collect()]
        if not changed:
            return
        if exists(self.spark, f"{self.path}/table"):
            kept = self.spark.read.parquet(f"{self.path}/table").where(F.col(BUCKET).isin(changed)).drop(BUCKET)
            rows = kept.unionByName(rows)
        rows = rows.withColumn(_SLICE, F.pmod(F.xxhash64(self.key), F.lit(self.buckets * _SLICES))).repartition(_SLICE)
        latest = self._with_bucket(latest_versions(rows, [_SLICE, self.key], self.order).drop(_SLICE))
        writer = latest.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(BUCKET).parquet(f"{self.path}/merging")
        self._replace_buckets()

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _replace_buckets(self) -> None:
        merged = self.spark.read.parquet(f"{self.path}/merging")
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET).parquet(f"{self.path}/table")

    def _recover(self) -> None:
        """Replace the buckets of the last merge again if this is a new start: the one before may have
        stopped halfway through."""
        if not self._recovered and exists(self.spark, f"{self.path}/merging/_SUCCESS"):
            self._replace_buckets()
        self._recovered = True
