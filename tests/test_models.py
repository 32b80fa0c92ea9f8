"""Model jobs evaluated on held-out rows."""

import os

from pyspark.sql import functions as F

from reviewprep.jobs import ml, preprocess


def test_language_beats_the_most_frequent_marketplace(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    rows = ml.marketplace_language_accuracy(spark, path).collect()
    assert len(rows) == 3
    for r in rows:
        assert r.n_holdout > 0 and r.accuracy > r.mode_accuracy + 0.2


def test_inference_fills_only_missing_marketplaces(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    df = ml.marketplace_from_language(spark, path)
    bad = df.where(
        (F.col("marketplace_id").isNotNull() & (F.col("filled_marketplace_id") != F.col("marketplace_id")))
        | F.col("filled_marketplace_id").isNull()
    )
    assert bad.count() == 0


def test_stage_reports_agree_with_row_losses(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    loss = {r.split: r for r in preprocess.row_loss_by_stage(spark, path).collect()}
    stages = preprocess.missing_report_by_stage(spark, path).where("column_name = '_c0'").collect()
    for r in stages:
        expected = {
            "initial": loss[r.split].n_loaded,
            "after_cleaning": loss[r.split].n_after_drop,
            "after_joining": loss[r.split].n_output,
            "after_marketplace": loss[r.split].n_output,
        }[r.stage]
        assert r.n_rows == expected and r.n_missing == 0


def test_helpfulness_reports_cover_the_labelled_rows(spark, data_root):
    from reviewprep.ml import helpfulness

    path = os.path.join(data_root, "sf0.001")
    trained = ml.helpfulness_classifier_train(spark, path).collect()
    scored = {r.split: r for r in ml.helpfulness_classifier_score(spark, path).collect()}
    labelled = helpfulness.with_label(ml._features_with_votes(spark, path))
    counts = {r.split: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert [r.split for r in trained] == ["train"] and trained[0].n_rows == counts["train"]
    assert set(scored) == {"test", "validation"}
    for split, r in scored.items():
        assert r.n_rows == counts[split]
        assert 0.0 <= r.accuracy <= 1.0 and (r.auc is None or 0.0 <= r.auc <= 1.0)
