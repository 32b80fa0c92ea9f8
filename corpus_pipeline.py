"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept. Its result is written as Parquet and
read again, so a stage can be repeated or looked into on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm import mixing, near_duplicates, packing, passages, quality_rules
from reviewprep.llm.tokens import default_tokenizer
from reviewprep.storage import discard, stored

# Work tables with whole texts that stages of this run have written.
_written: list[DataFrame] = []


def _work_table(df: DataFrame, name: str, docs: DataFrame) -> DataFrame:
    """``df`` stored, after removing the work tables of earlier stages, unless ``docs`` still read them.

    A stage's result must therefore be written before another stage starts on other documents.
    """
    files = set(docs.inputFiles())
    for table in [t for t in _written if t.sparkSession is docs.sparkSession and not files.intersection(t.inputFiles())]:
        _written.remove(table)
        discard(table)
    _written.append(stored(df, name))
    return _written[-1]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules for their language and source."""
    rows = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    counted = _work_table(quality_rules.with_counts(rows).drop("text"), "counted-documents", docs)
    return quality_rules.with_verdict(counted).where("kept").select("document.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row as doc_id; the ids they came with, null or repeated, are in id_."""
    return _work_table(docs.withColumnRenamed("doc_id", "id_").withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents", docs)


def _with_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select([F.col("id_").alias(c) if c == "doc_id" else F.col(c) for c in columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near-duplicates: one with the smallest doc_id, or a null one if all are."""
    rows = _numbered(docs)
    classes = near_duplicates.near_duplicates(rows).join(rows.select("doc_id", "id_"), "doc_id")
    first = F.min(F.struct(F.col("id_").isNull().alias("unnamed"), "id_", "doc_id")).alias("first")
    return _with_ids(rows.join(classes.groupBy("class_id").agg(first).select("first.doc_id"), "doc_id", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; emptied ones go."""
    rows = _numbered(docs)
    return _with_ids(passages.without_passages(rows, stored(passages.repeated_passages(rows), "passages")), docs.columns)


def _shares_of_good_text(scored: DataFrame) -> list[float]:
    """Each domain's share of the tokens in documents that are good text more likely than any other."""
    good = scored.where(F.col("posteriors")[0] == F.array_max("posteriors"))
    tokens = good.agg(*[F.coalesce(F.sum(F.col("n_tokens") * F.col("posteriors")[i]), F.lit(0.0)) for i in range(len(mixing.DOMAINS))]).first()
    return [t / max(sum(tokens), 1.0) for t in tokens]


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the domain shares that good text has, each at most once.

    These targets count the doubt that is left in good documents, so rates of clean ones stay near 1
    while poor and toxic ones fall to 0. Documents at one half or more are kept.
    """
    mixed = mixing.mix_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), mixing.DOMAINS, _shares_of_good_text)
    return mixed.where("rate >= 0.5").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of at most 1024 token ids with their place in a training sequence."""
    pieces = packing.token_pieces(docs, default_tokenizer(), end_id=0, capacity=1024)
    return packing.pack_pieces(pieces, docs.count(), capacity=1024)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("domain mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
