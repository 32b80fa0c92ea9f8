"""Streaming versions of the cleaning, missing-value, daily-count, latest-version and
preprocessing jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewprep.functions.dates import parse_review_date
from reviewprep.jobs.pipeline import FEATURE_SCHEMA
from reviewprep.ml.helpfulness import PROBABILITY, score
from reviewprep.operators.profile import column_families, missing_long, missing_wide
from reviewprep.plans.fitted import (
    add_counts,
    add_fitted_features,
    cleaned_initial,
    preprocess_fitted,
    statistic_counts,
    statistics_from_counts,
)
from reviewprep.plans.preprocess import (
    FEATURE_COLUMNS,
    TEXT_COLUMNS,
    TRAIN,
    clean_texts,
    route_splits,
)
from reviewprep.sources.keyed_table import BatchLog, KeyedTable
from reviewprep.sources.sinks import read_splits_csv, write_splits_csv
from reviewprep.sources.tables import REVIEW_SCHEMA
from reviewprep.storage import remove

# Rows whose review date is more than this many days behind the latest date seen are late.
LATE_AFTER_DAYS = 30
CLEANED_COLUMNS = ("split", "_c0", "ingested_at", "review_id", *TEXT_COLUMNS)


def review_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The review rows of Parquet files landing in ``landing_dir``, as a stream."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_clean_reviews(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Append each landing row of a routed shard, cleaned, to the Parquet table at ``output_dir``.

    The file sink commits each micro-batch once, so a restart never appends a row twice.
    """
    rows = clean_texts(route_splits(review_stream(spark, landing_dir))).select(*CLEANED_COLUMNS)
    return (
        rows.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start()
    )


def start_missing_counts(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Keep per-split missing-value counts current; the running totals live in the state store.

    After each micro-batch the complete counts (one row per split) replace ``output_dir``.
    """
    routed = route_splits(review_stream(spark, landing_dir))
    wide = missing_wide(routed, by=["split"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    return (
        wide.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .start()
    )


def read_missing_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The missing-value report (split, family, column_name, n_missing, n_rows) so far."""
    families = column_families(route_splits(spark.createDataFrame([], REVIEW_SCHEMA)))
    return missing_long(spark.read.parquet(output_dir), families)


def start_latest_versions(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Upsert each micro-batch into the table keyed by review id (latest version wins)."""
    table = KeyedTable(spark, table_dir, "review_id", ("ingested_at", "_c0"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    return (
        review_stream(spark, landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .start()
    )


def landing_times(rows: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """When each review day was first and last seen, over ``rows`` and what ``earlier`` found."""
    seen = rows.select("review_day", F.col("ingested_at").alias("first_seen"), F.col("ingested_at").alias("last_seen"))
    if earlier is not None:
        seen = seen.unionByName(earlier)
    return seen.groupBy("review_day").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def closing_times(seen: DataFrame) -> DataFrame:
    """For each review day of :func:`landing_times`, when a day more than 30 days after it was first
    seen: rows landing later are late.

    There is one row per calendar day, so ordering them whole is cheap however many rows land.
    """
    ahead = Window.orderBy(-F.unix_date("review_day")).rangeBetween(Window.unboundedPreceding, -LATE_AFTER_DAYS - 1)
    return seen.withColumn("closed_at", F.min("first_seen").over(ahead))


def late_by(closed_at: str) -> Column:
    """Whether a row landed after its review day had closed; a day that never closed has no late rows."""
    return F.coalesce(F.col(closed_at) < F.col("ingested_at"), F.lit(False))


def reopened_rows(counted: DataFrame | None, closed: DataFrame, closed_before: DataFrame | None) -> DataFrame | None:
    """Rows that were counted but are late by what has arrived since.

    This happens when shards arrive out of landing order. Only days that now close earlier, and had rows
    landing after that, are looked up; in landing order there are none.
    """
    if counted is None or closed_before is None:
        return None
    before = closed_before.select("review_day", F.col("closed_at").alias("closed_before"), F.col("last_seen").alias("counted_until"))
    earlier = F.col("closed_at") < F.coalesce(F.col("closed_before"), F.col("counted_until"))
    days = closed.join(before, "review_day").where(earlier & (F.col("closed_at") < F.col("counted_until")))
    days = days.select("review_day", "closed_at", "closed_before")
    span = days.agg(F.min("review_day"), F.max("review_day")).first()
    if span[0] is None:
        return None
    rows = counted.where(F.col("review_day").between(*span)).join(F.broadcast(days), "review_day")
    return rows.where(late_by("closed_at") & ~late_by("closed_before")).drop("closed_at", "closed_before")


def start_daily_counts(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Count rows per split and review day as they land, setting late rows aside.

    A row is late when a review day more than 30 days after its own landed strictly earlier. Shards may
    arrive in any order: when an earlier landing turns up afterwards, rows that it makes late are taken
    back from their day's count.

    Per micro-batch, written under ``state_dir`` in folders keyed by the batch id (so a replay
    rewrites the same folders): ``days`` (when each review day was first and last seen so far), ``rows``
    (the batch's own rows), ``late`` (rows that this batch brought or made late) and ``counts`` (what the
    batch adds to each split and review day, or takes back).
    """
    days, seen_rows, late_rows, counts = (BatchLog(spark, f"{state_dir}/{name}") for name in ("days", "rows", "late", "counts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batches = [i for i in days.committed() if i < batch_id]
        before = days.read_batches(batches[-1:]) if batches else None
        rows = route_splits(batch).select(
            "split", "_c0", "ingested_at", "review_date",
            parse_review_date("review_date").alias("review_day"),
        ).where(F.col("review_day").isNotNull())
        seen_rows.write(rows.sortWithinPartitions("review_day"), batch_id)
        rows = seen_rows.read_batches([batch_id])
        days.write(landing_times(rows, before), batch_id)
        closed = closing_times(days.read_batches([batch_id])).persist()
        flagged = rows.join(F.broadcast(closed.select("review_day", "closed_at")), "review_day", "left")
        flagged = flagged.withColumn("late", late_by("closed_at")).withColumn("n", F.lit(1)).drop("closed_at")
        counted = seen_rows.read_batches(batches) if batches else None
        reopened = reopened_rows(counted, closed, closing_times(before) if before is not None else None)
        late = flagged.where("late").drop("late", "n")
        changes = flagged.where("not late").select("split", "review_day", "n")
        if reopened is not None:
            late = late.unionByName(reopened)
            changes = changes.unionByName(reopened.select("split", "review_day", F.lit(-1).alias("n")))
        late_rows.write(late.select("split", "_c0", "review_date", "review_day"), batch_id)
        counts.write(changes.groupBy("split", "review_day").agg(F.sum("n").alias("n_rows")), batch_id)
        closed.unpersist()

    return (
        review_stream(spark, landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
        .start()
    )


def read_daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Non-late rows per split and review day over all committed micro-batches."""
    rows = BatchLog(spark, f"{state_dir}/counts").read_batches()
    return rows.groupBy("split", "review_day").agg(F.sum("n_rows").cast("bigint").alias("n_rows")).where("n_rows > 0")


def read_late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rows set aside as late."""
    return BatchLog(spark, f"{state_dir}/late").read_batches()


def start_helpfulness_scores(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    categories: DataFrame,
    marketplaces: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Score landing test and validation reviews and append them to the Parquet table at ``output_dir``.

    The stored classifier and train statistics (:func:`reviewprep.jobs.ml.fit_helpfulness_scorer`) are all
    that a score depends on besides its own row. The file sink commits each micro-batch once, so a
    restart neither loses nor repeats rows.
    """
    routed = route_splits(review_stream(spark, landing_dir)).where(F.col("split") != TRAIN)
    statistics = spark.read.parquet(f"{model_dir}/statistics")
    features = preprocess_fitted(routed, statistics, categories, marketplaces)
    scored = score(PipelineModel.load(f"{model_dir}/model"), features)
    helpful = (F.col(PROBABILITY) >= 0.5).cast("int").alias("helpful")
    return (
        scored.select("split", "_c0", F.col(PROBABILITY).alias("probability"), helpful)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start()
    )


def start_incremental_preprocess(
    spark: SparkSession,
    landing_dir: str,
    categories: DataFrame,
    marketplaces: DataFrame,
    state_dir: str,
    output_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Keep the per-split feature table current as shards land.

    Each micro-batch is cleaned once and appended to a log under ``state_dir``, with the counts of all
    values seen so far that modes and percentiles depend on. The feature table is then written anew
    under ``output_dir`` (one CSV folder per split) and published once complete; readers keep the
    version before until then. The lookups are read once, at the start.
    """
    log, counts = BatchLog(spark, f"{state_dir}/cleaned"), BatchLog(spark, f"{state_dir}/counts")
    published = BatchLog(spark, f"{output_dir}/published")
    categories = categories.cache()
    marketplaces = marketplaces.cache()
    written: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(cleaned_initial(route_splits(batch)), batch_id)
        earlier = [i for i in counts.committed() if i < batch_id]
        new = statistic_counts(log.read_batches([batch_id]), categories, marketplaces)
        counts.write(add_counts(new.unionByName(counts.read_batches(earlier[-1:]))) if earlier else new, batch_id)
        statistics = statistics_from_counts(counts.read_batches([batch_id]), categories, marketplaces)
        rows = log.read_batches([i for i in log.committed() if i <= batch_id])
        path = f"{output_dir}/rows/batch={batch_id}"
        write_splits_csv(add_fitted_features(rows, statistics, categories, marketplaces, by=["split"]), path)
        published.write(spark.createDataFrame([(path,)], "path string"), batch_id)
        written.append(path)
        if len(written) > 2:
            remove(spark, written.pop(0))

    return (
        review_stream(spark, landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
        .start()
    )


def read_published_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """The feature table as last published."""
    published = BatchLog(spark, f"{output_dir}/published")
    path = published.read_batches(published.committed()[-1:]).first()["path"]
    return read_splits_csv(spark, path, FEATURE_SCHEMA, keep_empty=True).select(*FEATURE_COLUMNS)
