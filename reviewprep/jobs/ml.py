"""Model jobs: the helpfulness classifier and marketplace inference from text language."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import _sql
from reviewprep.ml import helpfulness, language
from reviewprep.operators.lookup import key_known
from reviewprep.plans.fitted import fit_statistics, preprocess_fitted
from reviewprep.plans.preprocess import TEXT_COLUMNS, TRAIN, clean_texts, preprocess
from reviewprep.sources.tables import input_signature, table_path
from reviewprep.storage import job_dir

VOTES = ("helpful_votes", "total_votes")
# Share of rows with a known marketplace held out to measure the inference's accuracy.
HOLDOUT_SHARE = 0.2
HOLDOUT_SEED = 7


def _features_with_votes(spark: SparkSession, data_dir: str, fit_on_train: bool = False) -> DataFrame:
    return preprocess(
        inputs.routed(spark, data_dir),
        inputs.categories(spark, data_dir),
        inputs.marketplaces(spark, data_dir),
        fit_on_train=fit_on_train,
        keep=VOTES,
        checkpoint=True,
    )


def _model_path(spark: SparkSession, data_dir: str) -> str:
    key = input_signature(
        spark, *[table_path(data_dir, t) for t in ("reviews", "categories", "marketplaces")]
    )
    return f"{job_dir(spark, 'helpfulness_classifier')}/{key}/model"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return helpfulness.with_label(_features_with_votes(spark, data_dir))


def train_helpfulness(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> PipelineModel:
    """Train on the labelled preprocessed train split and save the model under the shared folder."""
    labelled = labelled if labelled is not None else _labelled(spark, data_dir)
    model = helpfulness.train(labelled.where(F.col("split") == TRAIN))
    model.write().overwrite().save(_model_path(spark, data_dir))
    return model


def _report(spark: SparkSession, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The per-split quality report as a small table (the metrics are a few values per split).

    Its metrics take several passes, so the scores are kept meanwhile and each text is read once.
    """
    scored = helpfulness.score(model, rows).select("split", helpfulness.LABEL, "prediction", "rawPrediction").persist()
    try:
        report = helpfulness.evaluate(scored)
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        scored.unpersist()


def helpfulness_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and report its fit on the training split.

    The preprocessed, labelled rows are computed once and kept for training and scoring.
    Columns: split, n_rows, n_helpful, accuracy, precision, recall, auc, model_path.
    """
    labelled = _labelled(spark, data_dir).persist()
    try:
        model = train_helpfulness(spark, data_dir, labelled)
        report = _report(spark, model, labelled.where(F.col("split") == TRAIN))
    finally:
        labelled.unpersist()
    return report.withColumn("model_path", F.lit(_model_path(spark, data_dir)))


def helpfulness_classifier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled test and validation reviews and report quality per split.

    Uses the saved model for this input when there is one, else trains it first. Columns:
    split, n_rows, n_helpful, accuracy, precision, recall, auc.
    """
    labelled = _labelled(spark, data_dir).persist()
    try:
        try:
            model = PipelineModel.load(_model_path(spark, data_dir))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            model = train_helpfulness(spark, data_dir, labelled)
        return _report(spark, model, labelled.where(F.col("split") != TRAIN))
    finally:
        labelled.unpersist()


def helpfulness_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed review with ``helpful``: 1 if at least half of its votes found it helpful, else 0;
    NULL without votes."""
    rows = inputs.routed(spark, data_dir)
    return rows.select("split", "_c0", "review_id", helpfulness.helpful_label().cast("int").alias("helpful"))


def helpfulness_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train several helpfulness classifiers on train, choose one by validation and report it on test.

    The chosen model is saved under the shared folder. Columns: candidate, split, n_rows, accuracy,
    log_loss, chosen.
    """
    labelled = helpfulness.with_label(_features_with_votes(spark, data_dir, fit_on_train=True))
    model, rows = helpfulness.select_model(labelled, TRAIN, "validation", "test")
    model.write().overwrite().save(f"{job_dir(spark, 'helpfulness_model_selection')}/model")
    return spark.createDataFrame(rows, "candidate string, split string, n_rows long, accuracy double, log_loss double, chosen boolean")


def fit_helpfulness_scorer(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit what scoring new reviews needs, and store it: statistics of the train rows in
    ``model_dir``/statistics and a classifier of the preprocessed columns in ``model_dir``/model."""
    tables = inputs.routed(spark, data_dir), inputs.categories(spark, data_dir), inputs.marketplaces(spark, data_dir)
    fit_statistics(*tables).write.mode("overwrite").parquet(f"{model_dir}/statistics")
    statistics = spark.read.parquet(f"{model_dir}/statistics")
    train = tables[0].where(F.col("split") == TRAIN)
    labelled = helpfulness.with_label(preprocess_fitted(train, statistics, *tables[1:], keep=VOTES)).drop(*VOTES)
    data = helpfulness.model_input(labelled).drop(*TEXT_COLUMNS).persist()
    pipeline = helpfulness.baseline(data) if data.isEmpty() else helpfulness.feature_pipeline()
    pipeline.fit(data).write().overwrite().save(f"{model_dir}/model")
    data.unpersist()


def _language_input(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_texts(inputs.routed(spark, data_dir)).select(
        "split", "_c0", "review_id", "marketplace_id", "product_title", "review_headline", "review_body"
    )
    return key_known(df, inputs.marketplaces(spark, data_dir), "marketplace_id", "__known")


def marketplace_from_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed review with its marketplace inferred from its text.

    The model is trained on reviews whose marketplace is a known lookup id. Columns: split,
    _c0, marketplace_id (as delivered), inferred_marketplace_id, confidence, and
    filled_marketplace_id: the delivered id, or the inferred one where it is NULL.
    """
    df = _language_input(spark, data_dir)
    model = language.train(df.where(F.col("__known")))
    out = language.predict(model, df)
    return out.select(
        "split",
        "_c0",
        "marketplace_id",
        "inferred_marketplace_id",
        "confidence",
        F.coalesce("marketplace_id", "inferred_marketplace_id").alias("filled_marketplace_id"),
    )


def held_out() -> Column:
    """Whether a review belongs to the held-out share."""
    key = F.coalesce("review_id", F.col("_c0").cast("string"))
    return F.pmod(F.xxhash64(key, F.lit(HOLDOUT_SEED)), F.lit(1000)) < HOLDOUT_SHARE * 1000


def marketplace_language_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the marketplace inference per split, against the mode baseline.

    A fifth of the reviews with a known marketplace is held out of training, chosen by a hash of
    the review id (of ``_c0`` where it is missing), so all deliveries of a review fall on one side.
    Columns:
    split, n_holdout, accuracy, mode_accuracy (always guessing the split's most frequent id).
    """
    df = _language_input(spark, data_dir).where(F.col("__known"))
    df = df.withColumn("__holdout", held_out())
    model = language.train(df.where(~F.col("__holdout")))
    held = language.predict(model, df.where(F.col("__holdout")))
    modes = (
        df.where(~F.col("__holdout"))
        .groupBy("split")
        .agg(F.mode("marketplace_id", True).alias("__mode"))
    )
    held = held.join(F.broadcast(modes), "split", "left")
    return held.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg((F.col("inferred_marketplace_id") == F.col("marketplace_id")).cast("double")).alias("accuracy"),
        F.avg((F.col("__mode") == F.col("marketplace_id")).cast("double")).alias("mode_accuracy"),
    )


# Reference SQL (DuckDB) for the labels.
HELPFULNESS_LABEL_SQL = (
    "SELECT split, _c0, review_id, CASE WHEN total_votes >= 1 AND helpful_votes IS NOT NULL THEN "
    "CAST(2 * CAST(helpful_votes AS BIGINT) >= total_votes AS INTEGER) END AS helpful "
    f"FROM {_sql.ROUTED}"
)
