"""Preprocessing by stored statistics, and choosing and storing helpfulness classifiers."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewprep.jobs import _inputs as inputs
from reviewprep.jobs import preprocess
from reviewprep.ml import helpfulness
from reviewprep.plans.fitted import (
    add_counts,
    add_fitted_features,
    cleaned_initial,
    fit_statistics,
    preprocess_fitted,
    statistic_counts,
    statistics_from_counts,
)
from reviewprep.plans.preprocess import preprocess as preprocess_rows


def test_stored_statistics_give_the_features_fitted_on_train(spark, data_root, tmp_dir):
    data = f"{data_root}/odd"
    tables = inputs.routed(spark, data), inputs.categories(spark, data), inputs.marketplaces(spark, data)
    fit_statistics(*tables).write.parquet(f"{tmp_dir}/statistics")
    statistics = spark.read.parquet(f"{tmp_dir}/statistics")
    want = preprocess.fit_on_train_preprocess(spark, data)
    got = preprocess_fitted(tables[0], statistics, *tables[1:])
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    # A part of the rows gets the same features as the whole.
    few = preprocess_fitted(tables[0].where("split = 'test' and _c0 % 5 = 0"), statistics, *tables[1:])
    want = want.where("split = 'test' and _c0 % 5 = 0")
    assert few.exceptAll(want).isEmpty() and want.exceptAll(few).isEmpty() and not few.isEmpty()


def test_statistics_follow_from_counts_of_batches(spark, data_root):
    data = f"{data_root}/odd"
    routed, *lookups = inputs.routed(spark, data), inputs.categories(spark, data), inputs.marketplaces(spark, data)
    initial = cleaned_initial(routed)
    parts = [statistic_counts(initial.where(F.col("_c0") % 3 == i), *lookups) for i in range(3)]
    counts = add_counts(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    for known in (lookups, [lookups[0].where("id <> 1"), lookups[1].where("id > 1")]):
        if known is not lookups:  # the usual keys of a split are unknown, so rows without a key go
            counts = statistic_counts(initial, *known)
        got = add_fitted_features(initial, statistics_from_counts(counts, *known), *known, by=["split"])
        want = preprocess_rows(routed, *known)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _reviews(spark, n):
    """Made-up feature rows; longer reviews are helpful more often. Few of them have the word "great"."""
    rows = spark.range(n).select(
        F.element_at(F.array(*map(F.lit, ["train", "train", "validation", "test"])), (F.col("id") % 4 + 1).cast("int")).alias("split"),
        F.col("id").alias("_c0"),
        F.when(F.col("id") % 11 == 0, "great words").otherwise("words").alias("review_body"),
        (F.pmod(F.xxhash64("id"), F.lit(100)) / 100).alias("review_body_length"),
        *[F.lit(1).alias(c) for c in (*helpfulness.CATEGORICAL_FEATURES, "verified_purchase", "vine", "review_headline_length")],
    )
    noise = F.pmod(F.xxhash64("_c0", F.lit(5)), F.lit(100)) / 100
    return rows.withColumn("label", (F.col("review_body_length") * 0.6 + noise * 0.4 > 0.5).cast("double"))


def test_the_candidate_with_the_least_validation_loss_is_chosen(spark, tmp_dir):
    labelled = _reviews(spark, 2000)
    model, rows = helpfulness.select_model(labelled, "train", "validation", "test")
    by_key = {(r[0], r[1]): r for r in rows}
    loss = {name: r[4] for (name, split), r in by_key.items() if split == "validation"}
    chosen = min(loss, key=loss.get)
    assert len(loss) == 4 and chosen != "baseline" and {r[0] for r in rows if r[5]} == {chosen}
    share = labelled.where("split = 'train'").agg(F.avg("label")).first()[0]
    test = labelled.where("split = 'test'").agg(F.avg("label"), F.count("*")).first()
    want = -test[0] * math.log(share) - (1 - test[0]) * math.log(1 - share)
    assert math.isclose(by_key["baseline", "test"][4], want) and by_key["baseline", "test"][2] == test[1]
    model.write().save(f"{tmp_dir}/model")
    probabilities = [
        {r[0]: r[1] for r in helpfulness.score(m, labelled).select("_c0", helpfulness.PROBABILITY).collect()}
        for m in (model, PipelineModel.load(f"{tmp_dir}/model"))
    ]
    assert probabilities[0] == probabilities[1]


def test_without_labelled_rows_the_baseline_is_left(spark):
    _, rows = helpfulness.select_model(_reviews(spark, 8).where("split = 'test'"), "train", "validation", "test")
    assert [(r[0], r[1], r[2], r[5]) for r in rows] == [("baseline", "validation", 0, True), ("baseline", "test", 2, True)]
    assert rows[0][3:5] == (None, None)
