"""Column expressions shared by the operators."""

from reviewprep.functions.dates import day_of_week, parse_review_date
from reviewprep.functions.flags import yes_no
from reviewprep.functions.routing import SPLITS, split_of_file
from reviewprep.functions.text import (
    clean_text,
    strip_emoji,
    strip_html,
    strip_symbols,
)

__all__ = [
    "SPLITS",
    "clean_text",
    "day_of_week",
    "parse_review_date",
    "split_of_file",
    "strip_emoji",
    "strip_html",
    "strip_symbols",
    "yes_no",
]
