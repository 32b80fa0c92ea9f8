"""Routing of shard files to the train, test and validation splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split names, in the order they are tried against a shard's stem.
SPLITS = ("train", "test", "validation")


def file_stem(c: Column | str) -> Column:
    """Base name of a path or file name up to its first '.', with '-' replaced by '_'."""
    c = F.col(c) if isinstance(c, str) else c
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.translate(F.substring_index(base, ".", 1), "-", "_")


def split_of_file(c: Column | str, splits: tuple[str, ...] = SPLITS) -> Column:
    """The first split name contained in the stem (case-sensitive), else NULL.

    ``latest-001.csv`` contains "test" and goes to test; ``TRAIN-legacy.csv`` matches nothing.
    """
    stem = file_stem(c)
    expr = None
    for name in splits:
        cond = stem.contains(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
