"""Missing-value profiles: wide counts per group, and the long report per group and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def column_family(dtype: T.DataType) -> str | None:
    """"numeric" for integral, floating and decimal types; "categorical" for string,
    boolean, date and timestamp types; None for anything else."""
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(
        dtype, (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    ):
        return CATEGORICAL
    return None


def _missing_count(dtype: T.DataType, name: str):
    c = F.col(name)
    cond = c.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        cond = cond | F.isnan(c)
    return F.count_if(cond)


def profiled_columns(df: DataFrame, family: str | None, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if f.name not in exclude
        and column_family(f.dataType) is not None
        and (family is None or column_family(f.dataType) == family)
    ]


def missing_counts(
    df: DataFrame, family: str | None = None, by: Sequence[str] = (), prefix: str = "n_"
) -> DataFrame:
    """One row per group: ``<prefix><column>`` counts NULL (or NaN for floats) per column.

    ``family`` restricts the columns to "numeric" or "categorical". A single aggregation
    computes every count, so the table is scanned once.
    """
    cols = profiled_columns(df, family, exclude=by)
    return df.groupBy(*by).agg(
        *[_missing_count(df.schema[c].dataType, c).alias(f"{prefix}{c}") for c in cols]
    )


def missing_wide(df: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """One row per group: ``n_rows`` and ``m__<column>`` missing counts of every profiled
    column. A plain grouped aggregation, so it also runs as a streaming aggregation."""
    cols = profiled_columns(df, None, exclude=by)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[_missing_count(df.schema[c].dataType, c).alias(f"m__{c}") for c in cols],
    )


def missing_long(wide: DataFrame, families: dict[str, str], by: Sequence[str] = ("split",)) -> DataFrame:
    """Reshape :func:`missing_wide` output into one row per group and column.

    ``families`` maps each profiled column to its family, in report order.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(fam).alias("family"),
                F.lit(c).alias("column_name"),
                F.col(f"m__{c}").cast("bigint").alias("n_missing"),
            )
            for c, fam in families.items()
        ]
    )
    return wide.select(*by, F.col("n_rows").cast("bigint").alias("n_rows"), F.explode(entries).alias("e")).select(
        *by, "e.family", "e.column_name", "e.n_missing", "n_rows"
    )


def column_families(df: DataFrame, by: Sequence[str] = ("split",)) -> dict[str, str]:
    """Profiled columns of ``df`` (outside ``by``) with their families, in column order."""
    return {c: column_family(df.schema[c].dataType) for c in profiled_columns(df, None, exclude=by)}


def missing_report(df: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Long report: one row per group and profiled column with family, n_missing and n_rows.

    Counts are computed in one wide aggregation and only its small result is reshaped, so the
    input is never exploded per column.
    """
    return missing_long(missing_wide(df, by), column_families(df, by), by)
