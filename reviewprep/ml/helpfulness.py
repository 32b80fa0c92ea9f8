"""The helpful / not helpful review classifier.

A review is labelled when it received at least one vote; it is helpful when at least half of
its votes found it helpful. Features are the preprocessed numeric columns, one-hot encoded
keys and weekday, and TF-IDF weights of the cleaned body's words hashed into a fixed-size
vector, so the model's size does not grow with the vocabulary. Training and scoring are
distributed MLlib stages; only the small fitted model and the metrics reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.operators._stats import attach_stats
from reviewprep.operators.features import ratio

LABEL = "label"
MIN_VOTES = 1
HELPFUL_SHARE = 0.5
HASH_FEATURES = 1 << 16
# Words are runs of Unicode letters and digits.
WORD_SPLIT = r"[^\p{L}\p{N}]+"
NUMERIC_FEATURES = (
    "verified_purchase",
    "vine",
    "review_headline_length",
    "review_body_length",
)
CATEGORICAL_FEATURES = ("marketplace_id", "product_category_id", "review_date_day_of_week")
PROBABILITY = "probability_helpful"
BASELINE = "baseline"
# Weight, in rows, of the belief that features don't matter, for models fitted on few or many rows alike.
PRIOR_ROWS = 20


def helpful_label(helpful: str = "helpful_votes", total: str = "total_votes") -> Column:
    """1.0 when at least half of at least ``MIN_VOTES`` votes were helpful, 0.0 otherwise;
    NULL for reviews without votes."""
    h, t = F.col(helpful), F.col(total)
    return F.when(t >= MIN_VOTES, (h >= t * F.lit(HELPFUL_SHARE)).cast("double"))


def with_label(features: DataFrame) -> DataFrame:
    """Feature rows (kept with their vote columns) with ``label``; unlabelled rows dropped."""
    return features.withColumn(LABEL, helpful_label()).where(F.col(LABEL).isNotNull())


def build_pipeline(max_iter: int = 500, reg_param: float = 0.01) -> Pipeline:
    keys = [f"__{c}" for c in CATEGORICAL_FEATURES]
    onehot = [f"__{c}_oh" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="review_body", outputCol="__words", pattern=WORD_SPLIT),
            HashingTF(inputCol="__words", outputCol="__tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="__tf", outputCol="__tfidf", minDocFreq=2),
            OneHotEncoder(inputCols=keys, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(
                inputCols=["__tfidf", *onehot, *NUMERIC_FEATURES],
                outputCol="features",
                handleInvalid="keep",
            ),
            LogisticRegression(
                featuresCol="features", labelCol=LABEL, maxIter=max_iter, regParam=reg_param
            ),
        ]
    )


def feature_pipeline(classifier=None) -> Pipeline:
    """A classifier (default: logistic regression) on the preprocessed columns, without words."""
    keys = [f"__{c}" for c in CATEGORICAL_FEATURES]
    onehot = [f"__{c}_oh" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=keys, outputCols=onehot, handleInvalid="keep"),
            VectorAssembler(inputCols=[*onehot, *NUMERIC_FEATURES], outputCol="features"),
            classifier or LogisticRegression(labelCol=LABEL, regParam=0.001),
        ]
    )


def baseline(labelled: DataFrame) -> Pipeline:
    """Gives every review the same probability: the share of helpful ones among ``labelled``."""
    share = labelled.agg(F.avg(LABEL)).first()[0]
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {share or 0.0!r}D AS {PROBABILITY} FROM __THIS__")])


def candidates(train: DataFrame) -> dict[str, Pipeline]:
    """The classifiers to choose from, by name."""
    return {
        BASELINE: baseline(train),
        "features": feature_pipeline(),
        "forest": feature_pipeline(RandomForestClassifier(labelCol=LABEL, numTrees=40, maxDepth=6, seed=1)),
        "words": build_pipeline(max_iter=50, reg_param=0.2),
    }


def model_input(df: DataFrame) -> DataFrame:
    """Categorical keys as non-negative doubles (NULL as its own value) and NULL ratios as 0."""
    return df.withColumns(
        {
            **{f"__{c}": F.coalesce(F.col(c).cast("double") + 1, F.lit(0.0)) for c in CATEGORICAL_FEATURES},
            **{c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES},
        }
    )


def train(labelled: DataFrame, max_iter: int = 500, reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline on labelled feature rows; the input is cached across iterations."""
    data = model_input(labelled).persist()
    try:
        return build_pipeline(max_iter, reg_param).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``probability_helpful`` and the model's own columns to feature rows."""
    scored = model.transform(model_input(features))
    if PROBABILITY in scored.columns:
        return scored
    return scored.withColumn(PROBABILITY, vector_to_array("probability")[1])


def fit_quality(scored: DataFrame, by: str = "split") -> DataFrame:
    """Per group: rows, accuracy at a probability of one half, and mean log loss."""
    p = F.least(F.greatest(F.col(PROBABILITY), F.lit(1e-15)), F.lit(1 - 1e-15))
    helpful = F.col(LABEL) == 1.0
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(((F.col(PROBABILITY) >= 0.5) == helpful).cast("double")).alias("accuracy"),
        F.avg(-F.ln(F.when(helpful, p).otherwise(1 - p))).alias("log_loss"),
    )


def select_model(labelled: DataFrame, train: str, choose: str, report: str) -> tuple[PipelineModel, list[tuple]]:
    """Fit all candidates on the ``train`` split and choose the one with the least log loss on ``choose``.

    Returns the chosen model, and for each candidate and the splits ``choose`` and ``report``: name,
    split, rows, accuracy, log loss (NULL without rows) and whether it was chosen. Ties go to the
    smallest name. Without labelled train rows the baseline, which then says 0, is the only candidate.
    """
    data = model_input(labelled).persist()
    try:
        known = data.where(F.col("split") == train)
        pipelines = candidates(known) if not known.isEmpty() else {BASELINE: baseline(known)}
        models = {name: p.fit(known) for name, p in pipelines.items()}
        held = data.where(F.col("split").isin(choose, report))
        quality = {name: {r[0]: tuple(r[1:]) for r in fit_quality(score(m, held)).collect()} for name, m in models.items()}
    finally:
        data.unpersist()
    empty = (0, None, None)
    best = min(quality, key=lambda name: (quality[name].get(choose, empty)[2] or 0.0, name))
    rows = [(name, split, *found.get(split, empty), name == best) for name, found in quality.items() for split in (choose, report)]
    return models[best], rows


def backtest(rows: DataFrame) -> list[tuple]:
    """Train on all earlier years and test on each year's new reviews.

    ``rows`` has labelled reviews with the categorical columns, flags and text lengths, ``year`` and
    ``is_new`` (whether it can be judged: no version of the review landed in an earlier year). Lengths are
    taken relative to the earlier years' 95th percentile. Returns for each year with rows of both kinds:
    year, rows learned from, rows judged, accuracy, log loss, and the log loss of giving every review the
    earlier years' share of helpful ones. One model is fitted for each year.
    """
    lengths = ("review_headline_length", "review_body_length")
    learned = sorted(r[0] for r in rows.select("year").distinct().collect())[1:]
    found = []
    for year in learned:
        earlier = F.col("year") < year
        scale = rows.where(earlier).agg(*[F.percentile(c, F.lit(0.95)).alias(f"__p_{c}") for c in lengths], F.avg(LABEL).alias("__share"))
        scaled = attach_stats(rows.where(earlier | ((F.col("year") == year) & F.col("is_new"))), scale, by=())
        scaled = scaled.withColumns({c: ratio(F.col(c), F.col(f"__p_{c}")) for c in lengths})
        data = model_input(scaled.withColumn("judged", ~earlier)).persist()
        try:
            known, new = data.where("not judged"), data.where("judged")
            if new.isEmpty():
                continue
            n_train, share = known.agg(F.count(F.lit(1)), F.first("__share")).first()
            classifier = LogisticRegression(labelCol=LABEL, regParam=PRIOR_ROWS / n_train)
            model = (feature_pipeline(classifier) if 0 < share < 1 else baseline(known)).fit(known)
            judged = fit_quality(score(model, new), by="year").first()
            constant = fit_quality(new.withColumn(PROBABILITY, F.col("__share")), by="year").first()
            found.append((year, n_train, judged.n_rows, judged.accuracy, judged.log_loss, constant.log_loss))
        finally:
            data.unpersist()
    return found


def evaluate(scored: DataFrame, by: str = "split") -> DataFrame:
    """Per group: rows, positives, accuracy, precision, recall and area under the ROC curve.

    Counts come from one aggregation; the ROC area is computed by MLlib per group.
    """
    y, p = F.col(LABEL), F.col("prediction")
    counts = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == 1.0).alias("n_helpful"),
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.try_divide(F.count_if((y == 1.0) & (p == 1.0)), F.count_if(p == 1.0)).alias("precision"),
        F.try_divide(F.count_if((y == 1.0) & (p == 1.0)), F.count_if(y == 1.0)).alias("recall"),
    )
    groups = [r[0] for r in counts.select(by).collect()]
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction")
    aucs = []
    for g in groups:
        part = scored.where(F.col(by) == g)
        aucs.append((g, float(evaluator.evaluate(part))))
    spark = scored.sparkSession
    auc = spark.createDataFrame(aucs, f"{by} string, auc double")
    return counts.join(F.broadcast(auc), by, "left")
