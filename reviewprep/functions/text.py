"""Text cleaning as native regular-expression column expressions.

Cleaning deletes matches and inserts nothing: no trimming, case folding or entity decoding.
NULL stays NULL and "" stays "". The patterns are written for the JVM regex engine, which
matches supplementary code points (emoji) as single characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An HTML-like tag: from '<' to the next '>' without crossing a line feed (CR may occur inside).
TAG_PATTERN = r"<[^>\n]*>"

# Emoji code-point ranges deleted by the emoji step: U+24C2-U+1F251, U+1F300-U+1F64F and
# U+1F680-U+1F6FF. The first range also covers CJK ideographs, kana and Hangul.
EMOJI_PATTERN = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]+"

# Characters kept by the symbol step: Unicode letters, numbers and separators, the control
# characters U+0008-U+000D, U+001C-U+001F and U+0085, and the punctuation _ ' . , ; ( )
KEEP_CHARS = r"\p{L}\p{N}\p{Z}\x08-\x0D\x1C-\x1F\x85_'.,;()"
SYMBOL_PATTERN = "[^" + KEEP_CHARS + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: Column | str) -> Column:
    """Delete every tag span, brackets included; text between tags stays."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_emoji(c: Column | str, pattern: str = EMOJI_PATTERN) -> Column:
    """Delete characters in the emoji ranges (or in ``pattern``, a character-class regex)."""
    return F.regexp_replace(_col(c), pattern, "")


def strip_symbols(c: Column | str, max_runs: int | None = None) -> Column:
    """Delete runs of characters outside ``KEEP_CHARS``.

    With ``max_runs`` only the first ``max_runs`` maximal runs, scanning from the start, are
    deleted and later runs stay. ``split`` with a limit cuts at the first ``max_runs`` matches and
    keeps the remainder whole, so joining the pieces deletes exactly those runs.
    """
    c = _col(c)
    if max_runs is None:
        return F.regexp_replace(c, SYMBOL_PATTERN, "")
    if max_runs < 1:
        return c
    return F.array_join(F.split(c, SYMBOL_PATTERN, max_runs + 1), "")


def clean_text(c: Column | str, max_runs: int | None = None) -> Column:
    """Tags, then emoji, then symbols, in that order."""
    return strip_symbols(strip_emoji(strip_html(c)), max_runs=max_runs)


# A character that survives cleaning once tags are gone: kept by the symbol step and outside
# the emoji ranges (class intersection of the two).
SURVIVOR_PATTERN = (
    "[" + KEEP_CHARS + r"&&[^\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]]"
)


def cleans_to_empty(c: Column | str) -> Column:
    """Whether :func:`clean_text` turns a non-NULL value into "" (NULL for NULL).

    Equivalent to ``clean_text(c) == ""`` but cheaper: after tags are removed, one regex
    search for a surviving character, which usually stops at the first character.
    """
    return ~strip_html(c).rlike(SURVIVOR_PATTERN)
