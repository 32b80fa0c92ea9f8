"""Typing of text columns without changing any value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types that a text column may take, the first that fits.
CANDIDATES = ("int", "bigint", "double", "date", "boolean")
# What numbers and dates look like as text. Casting other texts fails, which is slow for each of many values.
SHAPES = {
    "int": r"^-?[0-9]{1,10}$",
    "bigint": r"^-?[0-9]{1,19}$",
    "double": r"^(-?[0-9][0-9.E-]{0,23}|NaN|-?Infinity)$",
    "date": r"^[-+]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}$",
    "boolean": r"^(true|false)$",
}


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with each of the text ``columns`` in the first type that gives back all its values exactly.

    So ``007``, ``1.0`` beside ``2``, or ``TRUE`` keep a column as text, as do blanks and columns without
    a value. All columns are tested in one aggregation.
    """
    fits = lambda c, t: F.when(F.col(c).rlike(SHAPES[t]), F.coalesce(F.col(c).try_cast(t).cast("string") == F.col(c), F.lit(False)))
    keeps = lambda c, t: F.coalesce(F.bool_and(F.coalesce(fits(c, t), F.col(c).isNull())), F.lit(False))
    tests = [(c, t) for c in columns for t in CANDIDATES]
    if not tests:
        return df
    found = df.agg(F.array(*[keeps(c, t) for c, t in tests]), *[F.count(c) for c in columns]).first()
    filled = {c for c, n in zip(columns, found[1:]) if n}
    fitting = {c: t for (c, t), fits in reversed(list(zip(tests, found[0]))) if fits and c in filled}
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in fitting.items()})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema`` in their types; absent ones are NULL, others stay as they are."""
    typed = {
        f.name: F.col(f.name).cast("string").try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        for f in schema.fields
        if f.name not in df.columns or df.schema[f.name].dataType != f.dataType
    }
    return df.withColumns(typed) if typed else df
