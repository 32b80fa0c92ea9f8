from pyspark.sql import Row

from reviewprep.plans.preprocess import FEATURE_COLUMNS, preprocess
from reviewprep.sources.tables import REVIEW_SCHEMA
from reviewprep.plans.preprocess import route_splits


def _review(spark, **overrides):
    base = {f.name: None for f in REVIEW_SCHEMA.fields}
    base.update(
        _c0=1, source_file="train-000.csv", review_id="R1", product_id="B01", product_title="Lamp",
        vine="N", verified_purchase="Y", review_headline="Nice", review_body="Works well.",
        review_date="2016-05-04", marketplace_id=1, product_category_id=0,
    )
    base.update(overrides)
    return base


def _run(spark, rows):
    df = spark.createDataFrame([Row(**r) for r in rows], REVIEW_SCHEMA)
    cats = spark.createDataFrame([(0, "Home"), (1, "Toys")], "id bigint, product_category string")
    mkts = spark.createDataFrame([(0, None), (1, "UK")], "id bigint, marketplace string")
    return {r._c0: r for r in preprocess(route_splits(df), cats, mkts).collect()}


def test_markup_only_body_drops_train_row_but_not_test_row(spark):
    # Made-up review rows.
    rows = [
        _review(spark, _c0=1),
        _review(spark, _c0=2, review_body="<br />😀"),
        _review(spark, _c0=3, source_file="test-000.csv", review_body="<br />😀"),
        _review(spark, _c0=4, source_file="test-000.csv"),
    ]
    out = _run(spark, rows)
    assert set(out) == {1, 3, 4}
    assert out[3].review_body == ""
    assert list(out[1].asDict()) == list(FEATURE_COLUMNS)


def test_null_flag_is_zero_in_train_and_mode_elsewhere(spark):
    rows = [_review(spark, _c0=i) for i in range(1, 4)] + [_review(spark, _c0=4, verified_purchase=None)]
    rows += [_review(spark, _c0=10 + i, source_file="validation-1.csv") for i in range(3)]
    rows += [_review(spark, _c0=20, source_file="validation-1.csv", verified_purchase=None)]
    out = _run(spark, rows)
    assert out[4].verified_purchase == 0
    assert out[20].verified_purchase == 1


def test_unknown_and_null_keys(spark):
    rows = [
        _review(spark, _c0=1, marketplace_id=9),
        _review(spark, _c0=2, marketplace_id=None),
        _review(spark, _c0=3, marketplace_id=0),
        _review(spark, _c0=4, source_file="test-1.csv", marketplace_id=None),
        _review(spark, _c0=5, source_file="test-1.csv", marketplace_id=1),
    ]
    out = _run(spark, rows)
    assert set(out) == {3, 4, 5}
    assert out[4].marketplace_id == 1


def test_weekday_fill_and_ratios(spark):
    rows = [_review(spark, _c0=i, review_date="2024-01-07") for i in range(1, 4)]
    rows += [_review(spark, _c0=9, source_file="test-1.csv", review_date="2024-01-13")]
    rows += [_review(spark, _c0=10, source_file="test-1.csv", review_date="13/01/2024")]
    out = _run(spark, rows)
    assert out[1].review_date_day_of_week == 0
    assert out[10].review_date_day_of_week == 6
    assert all(0.0 <= r.review_body_length <= 1.0 for r in out.values())
