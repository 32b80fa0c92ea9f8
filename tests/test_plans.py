"""Plan shape: no Python evaluation, no single-partition exchange, broadcast statistics."""

import os

from reviewprep.jobs import preprocess, reports, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preprocess_plan_is_native_and_partitioned(spark, data_root):
    from reviewprep.jobs import _inputs as inputs
    from reviewprep.plans.preprocess import preprocess as build

    path = os.path.join(data_root, "sf0.001")
    lazy = build(inputs.routed(spark, path), inputs.categories(spark, path), inputs.marketplaces(spark, path))
    plan = _plan(lazy)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    plan = _plan(preprocess.preprocess_table(spark, path))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_text_plan_prunes_columns(spark, data_root):
    df = text.clean_text_columns(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "review_date" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_top_products_limits_before_the_shuffle(spark, data_root):
    df = reports.top_products(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_group_mode_fill_reads_its_input_three_times(spark, tmp_dir):
    from reviewprep.operators.group import impute_group_mode

    # Made-up rows: one product holds most of the reviews, and its usual parent is 1.
    rows = [(i, "hot" if i % 3 else f"p{i}", None if i % 5 == 0 else int(i % 4 > 0)) for i in range(60)]
    spark.createDataFrame(rows, "_c0 int, product_id string, product_parent int").write.parquet(f"{tmp_dir}/t")
    filled = impute_group_mode(spark.read.parquet(f"{tmp_dir}/t"), "product_id", "product_parent", fallback=-1)
    assert _plan(filled).count("FileScan") == 3
    got = {r._c0: r.product_parent for r in filled.collect()}
    assert got == {i: (1 if p == "hot" else -1) if v is None else v for i, p, v in rows}


def test_counts_of_distinct_rows_shuffle_no_text(spark, data_root):
    from reviewprep.jobs import quality

    for job in (quality.shard_inventory, quality.repeat_delivery_report):
        plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "xxhash64(review_body" in plan and "hashpartitioning" in plan


def test_review_counts_store_no_text(spark, data_root):
    features = preprocess.features_without_texts(spark, os.path.join(data_root, "sf0.001"))
    stored = spark.read.parquet(*features.inputFiles()[:1])
    assert "__n_review_body" in stored.columns and not {"product_title", "review_headline", "review_body"} & set(stored.columns)
