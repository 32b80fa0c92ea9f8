"""Yes/no flag encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yes_no(c: Column | str, yes: str = "Y") -> Column:
    """1 when the value is exactly ``yes``; 0 otherwise, NULL, case and padding variants included."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(yes)).cast("int")
