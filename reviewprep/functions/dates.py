"""Review-date parsing that never raises, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a rest that starts with 'T' or a space ("2016-05-04T00:00:00Z").
DATE_SHAPE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ].*)?\z"


def parse_review_date(c: Column | str) -> Column:
    """The date named by the first ten characters, or NULL when the value is no real day.

    Values in other layouts (``MM/dd/yyyy``), impossible days (30 February, month 13) and
    rests that start with neither 'T' nor a space give NULL. Date and timestamp columns are
    converted directly.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = c.cast("string")
    return F.when(s.rlike(DATE_SHAPE), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def day_of_week(c: Column | str) -> Column:
    """Weekday of a review date with Sunday as 0 and Saturday as 6; NULL for no date."""
    return (F.dayofweek(parse_review_date(c)) - 1).cast("int")
