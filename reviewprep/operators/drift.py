"""How far the values of new rows have moved from those of reference rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distribution_distances(values: DataFrame, group: str, ordered: Column) -> DataFrame:
    """Per ``group`` and feature the distance from the reference distribution: 0 (same) to 1 (disjoint).

    ``values`` has one row for each value: ``group`` (NULL for reference rows), ``feature``, ``value``.
    Features for which ``ordered`` holds are compared by the greatest difference between the shares of
    values up to any point, others by half the summed differences of each value's share. NULL values are
    left out; without a value on either side the distance is NULL. Columns: ``group``, feature, n_rows
    (values of the group), distance.

    Rows are counted by value first, so later steps handle distinct values only.
    """
    known = F.col("value").isNotNull()
    counts = values.groupBy("feature", "value", group).agg(F.count(F.lit(1)).alias("n"))
    reference = F.coalesce(F.sum(F.when(F.col(group).isNull() & known, F.col("n"))), F.lit(0))
    groups = F.collect_list(F.when(F.col(group).isNotNull(), F.struct(group, F.when(known, F.col("n")).otherwise(0).alias("n"))))
    per_value = counts.groupBy("feature", "value").agg(reference.alias("r"), groups.alias("groups"))
    feature = Window.partitionBy("feature")
    until = lambda window: window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumns({"r_until": F.sum("r").over(until(feature)), "r_all": F.sum("r").over(feature)})
    pairs = per_value.select("feature", "value", "r", "r_until", "r_all", F.inline("groups"))
    own = Window.partitionBy(group, "feature")
    pairs = pairs.withColumns({"n_until": F.sum("n").over(until(own)), "n_all": F.sum("n").over(own)})
    share = lambda n, r: F.abs(F.try_divide(n, F.col("n_all")) - F.try_divide(r, F.col("r_all")))
    n, r, n_until, r_until = (F.col(c) for c in ("n", "r", "n_until", "r_until"))
    # Between two values of the group its share stands still, so the greatest difference is at or just before one.
    steps = F.max(F.when(known, F.greatest(share(n_until, r_until), share(n_until - n, r_until - r))))
    # Values that only the reference has make up the rest of its rows.
    shares = (F.sum(F.when(known, share(n, r))) + F.try_divide(F.max("r_all") - F.sum("r"), F.max("r_all"))) / 2
    return pairs.groupBy(group, "feature").agg(F.sum("n").alias("n_rows"), F.when(ordered, steps).otherwise(shares).alias("distance"))
