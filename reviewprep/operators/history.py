"""Every delivered version of a row with the time it was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_history(df: DataFrame, key: str = "review_id", at: str = "ingested_at", tie: str = "_c0") -> DataFrame:
    """The versions of each non-NULL ``key``, numbered by ``version`` in the order of ``at`` and ``tie``.

    Rows equal in ``key`` and ``tie`` are one version. A version is valid from its ``at`` (``valid_from``)
    until that of the next (``valid_to``, NULL for the last). Other columns are kept; a key's versions
    meet in one task, so leave out long texts that are not needed.
    """
    versions = df.where(F.col(key).isNotNull()).dropDuplicates([key, tie])
    in_order = Window.partitionBy(key).orderBy(at, tie)
    return versions.select(
        *[c for c in df.columns if c != at],
        F.row_number().over(in_order).alias("version"),
        F.col(at).alias("valid_from"),
        F.lead(at).over(in_order).alias("valid_to"),
    )


def with_previous(history: DataFrame, column: str, key: str = "review_id") -> DataFrame:
    """Add ``previous_<column>``, the value of the version before."""
    return history.withColumn(f"previous_{column}", F.lag(column).over(Window.partitionBy(key).orderBy("version")))


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The versions that were the latest at ``moment``."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def totals_before(rows: DataFrame, by: str, measures: Sequence[str], key: str = "review_id", at: str = "ingested_at", tie: str = "_c0") -> DataFrame:
    """For each row, what was known about its ``by`` when it landed: sums over the latest versions until then.

    Adds ``prior_<measure>``: the sum of ``measure`` over all other keys whose latest version strictly
    before the row's ``at`` has the row's ``by``. NULL measures count as 0. Rows with a NULL ``by`` get 0;
    rows with a NULL ``key`` get sums but are in none. Rows equal in ``tie`` must be copies.

    A version adds its measures when it lands and takes them back when the next one does. Running sums
    are taken within each day and start from the sum of the days before, so that a value of ``by`` with
    very many rows is spread over its days.
    """
    versions = Window.partitionBy(key, F.when(F.col(key).isNull(), F.col(tie)))
    rows = rows.withColumns({"__at": F.unix_micros(at), **{m: F.coalesce(F.col(m).cast("long"), F.lit(0)) for m in measures}})
    earlier = versions.orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(
        {
            "__own": F.max(F.struct("__at", tie, by, *measures)).over(earlier),
            "__next": F.lead("__at").over(versions.orderBy("__at", tie)),
        }
    )
    counted = F.col(key).isNotNull() & F.col(by).isNotNull()
    step = lambda moment, sign: F.struct(F.col(moment).alias("at"), F.lit(sign).alias("sign"))
    steps = F.array(
        step("__at", 0), F.when(counted, step("__at", 1)), F.when(counted & F.col("__next").isNotNull(), step("__next", -1))
    )
    steps = rows.withColumn("__step", F.explode(F.array_compact(steps))).withColumns(
        {
            "__day": F.floor(F.col("__step.at") / F.lit(86_400_000_000)),
            **{f"prior_{m}": F.col(m) * F.col("__step.sign") for m in measures},
        }
    )
    days = steps.groupBy(by, "__day").agg(*[F.sum(f"prior_{m}").alias(f"prior_{m}") for m in measures])
    days_before = Window.partitionBy(by).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(by, "__day", *[F.coalesce(F.sum(f"prior_{m}").over(days_before), F.lit(0)).alias(f"prior_{m}") for m in measures])
    # The sum of the days before comes first (its step is NULL), and rows come before what lands with them.
    until = Window.partitionBy(by, "__day").orderBy("__step.at", F.abs("__step.sign")).rowsBetween(Window.unboundedPreceding, 0)
    summed = steps.unionByName(days, allowMissingColumns=True).withColumns({f"prior_{m}": F.sum(f"prior_{m}").over(until) for m in measures})
    own = lambda m: F.when(F.col(f"__own.{by}") == F.col(by), F.col(f"__own.{m}")).otherwise(0)
    found = summed.where("__step.sign = 0").withColumns({f"prior_{m}": F.col(f"prior_{m}") - own(m) for m in measures})
    return found.drop("__at", "__own", "__next", "__step", "__day")
