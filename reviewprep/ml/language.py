"""Inferring a review's marketplace from the language of its text.

Marketplaces mostly follow a language, so a multinomial naive Bayes model over hashed word
counts of the cleaned texts, trained on reviews whose marketplace is known, predicts the
marketplace of reviews that lack one. Word counts are hashed into a fixed-size vector, so the
model's size does not depend on the vocabulary; training is one distributed aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16
WORD_SPLIT = r"[^\p{L}\p{N}]+"
TEXT = "__text"


def with_text(df: DataFrame, columns=("product_title", "review_headline", "review_body")) -> DataFrame:
    """Add the texts joined with spaces (NULL parts skipped)."""
    return df.withColumn(TEXT, F.concat_ws(" ", *[F.col(c) for c in columns]))


def build_pipeline(label: str) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=TEXT, outputCol="__words", pattern=WORD_SPLIT),
            HashingTF(inputCol="__words", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(featuresCol="features", labelCol=label, modelType="multinomial", smoothing=1.0),
        ]
    )


def train(known: DataFrame, label: str = "marketplace_id") -> PipelineModel:
    """Fit on rows with a known label (the label must be a non-negative integer id)."""
    data = with_text(known).where(F.col(label).isNotNull()).withColumn(
        "__label", F.col(label).cast("double")
    )
    return build_pipeline("__label").fit(data)


def predict(model: PipelineModel, df: DataFrame, out: str = "inferred_marketplace_id") -> DataFrame:
    """Add ``out`` (the most likely id) and ``confidence`` (its posterior probability)."""
    scored = model.transform(with_text(df))
    probs = vector_to_array("probability")
    return scored.withColumns(
        {out: F.col("prediction").cast("int"), "confidence": F.array_max(probs)}
    ).drop(TEXT, "__words", "features", "rawPrediction", "probability", "prediction")
