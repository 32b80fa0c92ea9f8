"""Review CSV shards: listing an input folder, routing files by name and stacking shards.

An input folder holds review CSV shards named like ``train-004-07.csv``, ``test-004.csv`` and
``validation-004.csv`` plus the two lookup files (``category.json``, ``marketplace.json``).
Each file's role is decided by name alone; the rows are then read in one scan over all shard
paths, and each row's split comes from the name of the file it was read from.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.functions.routing import SPLITS, split_of_file
from reviewprep.operators.types import infer_types
from reviewprep.sources.lookups import read_category_json, read_marketplace_json
from reviewprep.sources.tables import REVIEW_SCHEMA, spread

# Roles of input files, tried in this order against the file's stem.
LOOKUP_ROLES = ("category", "marketplace")
FILE_ROLES = SPLITS + LOOKUP_ROLES

# Timestamps are written and read with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The columns of a review shard: the review columns except the shard name, which is the file.
SHARD_SCHEMA = T.StructType([f for f in REVIEW_SCHEMA.fields if f.name != "source_file"])

# Read back "" as "" while an unquoted empty field stays NULL.
_NULL_TOKEN = "\u0000"


def csv_options(multi_line: bool = True, keep_empty: bool = False) -> dict[str, str]:
    """Reader options for header CSV with quotes escaped by doubling.

    ``multi_line`` lets quoted fields hold line breaks; such files are read whole by one task
    each, so parallelism follows the number of shards. Outer whitespace is kept. With
    ``keep_empty`` a quoted empty field reads as "" rather than NULL.
    """
    opts = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "mode": "PERMISSIVE",
    }
    if keep_empty:
        opts["nullValue"] = _NULL_TOKEN
    return opts


def column_names(header: Sequence[str]) -> tuple[str, ...]:
    """Column names of a header as Spark gives them: blank ones and repeats are named by their place."""
    seen = [name.lower() for name in header]
    return tuple(
        f"_c{i}" if not name else f"{name}{i}" if seen.count(name.lower()) > 1 else name
        for i, name in enumerate(header)
    )


def shard_headers(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The shards of each header: column names in file order -> paths. Empty files have none.

    One Spark job with a task for each file, which stops after the first record.
    """

    found = pa.schema([("path", pa.string()), ("header", pa.list_(pa.string()))])

    def first_record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        if first is not None:
            lines = (f"{line}\n" for batch in chain([first], batches) for line in batch["value"].to_pylist())
            header = column_names(next(csv.reader(lines)))
            yield pa.RecordBatch.from_pylist([{"path": first["path"][0].as_py(), "header": header}], found)

    # A session of its own, for settings that put each file whole into one task.
    own = spark.newSession()
    for name in ("openCostInBytes", "maxPartitionBytes"):
        own.conf.set(f"spark.sql.files.{name}", str(1 << 60))
    lines = own.read.text(list(paths)).select("value", F.col("_metadata.file_path").alias("path"))
    out: dict[tuple[str, ...], list[str]] = {}
    for path, header in sorted(lines.mapInArrow(first_record, "path string, header array<string>").collect()):
        out.setdefault(tuple(header), []).append(unquote(path))
    return out


def read_csv_shards(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType | None = SHARD_SCHEMA,
    multi_line: bool = True,
    keep_empty: bool = False,
) -> DataFrame:
    """Stack CSV shards by column name; each path is read exactly once.

    Shards may order their columns as they like. With a ``schema`` the result has its columns and
    types: columns that a shard lacks are NULL and others are left out. Without one, all columns of
    all shards are kept, with types that fit all shards and change no value (see
    :func:`reviewprep.operators.types.infer_types`). ``source_file`` is the name of the file a row came
    from. With ``keep_empty`` a quoted empty field reads as "" and only an unquoted one as NULL.
    """
    if not paths:
        raise ValueError("no CSV shard to read")
    opts = csv_options(multi_line, keep_empty)
    types = {f.name: f.dataType for f in schema.fields} if schema else {}
    parts = []
    for header, files in shard_headers(spark, paths).items():
        own = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
        part = spark.read.options(**opts).schema(own).csv(files)
        part = part.withColumn("source_file", F.col("_metadata.file_name"))
        if schema is not None:
            missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in header}
            part = part.withColumns(missing).select(*schema.names, "source_file")
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], T.StructType([*(schema or []), T.StructField("source_file", T.StringType())]))
    stacked = spread(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))
    return stacked if schema is not None else infer_types(stacked, [c for c in stacked.columns if c != "source_file"])


def list_input_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """``path, file_name, length, modification_time, role`` for every file of ``input_dir``.

    ``role`` is the first of train, test, validation, category and marketplace contained in the
    file's stem (case-sensitive), or NULL. File contents are not read.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "length", "modificationTime")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(
        "path",
        name.alias("file_name"),
        "length",
        F.col("modificationTime").alias("modification_time"),
        split_of_file(name, FILE_ROLES).alias("role"),
    )


@dataclass
class InputFiles:
    """Paths of an input folder grouped by role."""

    shards: dict[str, list[str]] = field(default_factory=dict)
    category: list[str] = field(default_factory=list)
    marketplace: list[str] = field(default_factory=list)
    ignored: list[str] = field(default_factory=list)


def route_input_files(spark: SparkSession, input_dir: str) -> InputFiles:
    """Group the files of ``input_dir`` by role; only file names reach the driver."""
    out = InputFiles(shards={s: [] for s in SPLITS})
    for row in list_input_files(spark, input_dir).select("path", "role").collect():
        if row.role in SPLITS:
            out.shards[row.role].append(row.path)
        elif row.role == "category":
            out.category.append(row.path)
        elif row.role == "marketplace":
            out.marketplace.append(row.path)
        else:
            out.ignored.append(row.path)
    return out


@dataclass
class LoadedInput:
    """The routed review rows (with ``split`` and ``source_file``) and both lookups."""

    reviews: DataFrame
    categories: DataFrame
    marketplaces: DataFrame
    files: InputFiles


def load_splits(
    spark: SparkSession,
    input_dir: str,
    schema: T.StructType | None = SHARD_SCHEMA,
    multi_line: bool = True,
) -> LoadedInput:
    """Load an input folder: every shard of the three splits and both lookups.

    Values are kept as written: "" stays "" and only an empty unquoted field is NULL. Raises ``ValueError`` naming the split or lookup for which no file was found.
    """
    files = route_input_files(spark, input_dir)
    empty = [s for s in SPLITS if not files.shards[s]]
    if empty:
        raise ValueError(f"no shard for split(s) {', '.join(empty)} in {input_dir}")
    for role in LOOKUP_ROLES:
        if len(getattr(files, role)) != 1:
            raise ValueError(f"expected one {role} lookup file in {input_dir}, found {len(getattr(files, role))}")
    paths = [p for s in SPLITS for p in files.shards[s]]
    reviews = read_csv_shards(spark, paths, schema, multi_line, keep_empty=True)
    reviews = reviews.withColumn("split", split_of_file("source_file"))
    categories = read_category_json(spark, files.category[0])
    marketplaces = read_marketplace_json(spark, files.marketplace[0])
    return LoadedInput(reviews, categories, marketplaces, files)
