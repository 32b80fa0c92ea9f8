import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.operators.types import infer_types
from reviewprep.sources.lookups import read_category_json, read_marketplace_json
from reviewprep.sources.shards import load_splits, read_csv_shards, shard_headers
from reviewprep.sources.sinks import read_splits_csv, unsorted_writes, write_splits_csv
from reviewprep.sources.tables import spread

SCHEMA = T.StructType([T.StructField("_c0", T.LongType()), T.StructField("body", T.StringType())])


def test_csv_round_trip_keeps_awkward_values(spark, tmp_dir):
    # Made-up values with separators, quotes, line breaks and outer spaces.
    values = ['a,b', 'say "hi"', "line1\nline2", "cr\rlf\r\n", "  padded  ", "tab\tx", "ünï ✓", "", None]
    df = spark.createDataFrame(
        [("train" if i % 2 else "test", i, v) for i, v in enumerate(values)], "split string, _c0 long, body string"
    )
    out = os.path.join(tmp_dir, "out")
    write_splits_csv(df, out)
    write_splits_csv(df, out)  # a rerun replaces the output
    assert sorted(n for n in os.listdir(out) if n.startswith("split=")) == ["split=test", "split=train"]
    back = {r._c0: r.body for r in read_splits_csv(spark, out, SCHEMA, keep_empty=True).collect()}
    assert back == dict(enumerate(values))
    lossy = {r._c0: r.body for r in read_splits_csv(spark, out, SCHEMA).collect()}
    assert lossy[7] is None


def test_marketplace_names_align_by_key(spark, tmp_dir):
    path = os.path.join(tmp_dir, "marketplace.json")
    with open(path, "w") as f:
        json.dump({"id": {"0": 0, "1": 1, "2": 2}, "name": {"0": "A", "2": "C", "7": "X"}}, f)
    got = sorted((r.id, r.marketplace) for r in read_marketplace_json(spark, path).collect())
    assert got == [(0, "A"), (1, None), (2, "C")]


def test_category_records(spark, tmp_dir):
    path = os.path.join(tmp_dir, "category.json")
    with open(path, "w") as f:
        f.write(json.dumps([{"id": 0, "name": "Home "}, {"id": 1, "name": "Toys"}]))
    got = sorted((r.id, r.product_category) for r in read_category_json(spark, path).collect())
    assert got == [(0, "Home "), (1, "Toys")]


def _write_shards(spark, folder, sizes):
    from reviewprep.sources.shards import SHARD_SCHEMA

    os.makedirs(folder, exist_ok=True)
    n = 0
    for name, size in sizes.items():
        lines = [",".join(SHARD_SCHEMA.fieldNames())]
        for _ in range(size):
            n += 1
            lines.append(f'{n},,R{n},B1,,"T, {n}",N,Y,h,"b ""{n}""",2016-05-04,1,0,0,0')
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "category.json"), "w") as f:
        f.write('[{"id": 0, "name": "Home"}]')
    with open(os.path.join(folder, "marketplace.json"), "w") as f:
        f.write('{"id": {"0": 1}, "name": {"0": "UK"}}')


def test_load_splits_reads_every_shard_once(spark, tmp_dir):
    sizes = {"train-1.csv": 1, "train-2.csv": 2, "train-3.csv": 4, "test_x.csv": 1,
             "latest.csv": 2, "validation.csv": 3, "TRAIN-legacy.csv": 5, "notes.txt": 0}
    _write_shards(spark, tmp_dir, sizes)
    loaded = load_splits(spark, tmp_dir)
    counts = {r.split: r["count"] for r in loaded.reviews.groupBy("split").count().collect()}
    assert counts == {"train": 7, "test": 3, "validation": 3}
    row = loaded.reviews.where("_c0 = 1").collect()[0]
    assert (row.product_title, row.review_body, row.product_parent) == ("T, 1", 'b "1"', None)
    assert loaded.marketplaces.collect()[0].marketplace == "UK"


def test_missing_split_fails_clearly(spark, tmp_dir):
    _write_shards(spark, tmp_dir, {"train-1.csv": 1, "test.csv": 1})
    with pytest.raises(ValueError, match="validation"):
        load_splits(spark, tmp_dir)


def test_read_csv_shards_needs_paths(spark):
    with pytest.raises(ValueError):
        read_csv_shards(spark, [])


def test_shards_stack_by_column_name(spark, tmp_dir):
    # Made-up shards: columns in another order, and one without some of them but with an extra one.
    for name, text in {"a.csv": "_c0,body\n1,x\n", "b.csv": "body,_c0\ny,2\n", "c.csv": ",more\n3,z\n"}.items():
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write(text)
    paths = [os.path.join(tmp_dir, n) for n in ("a.csv", "b.csv", "c.csv")]
    got = read_csv_shards(spark, paths, SCHEMA).orderBy("_c0").collect()
    assert [tuple(r) for r in got] == [(1, "x", "a.csv"), (2, "y", "b.csv"), (3, None, "c.csv")]
    inferred = read_csv_shards(spark, paths, None)
    assert dict(inferred.dtypes)["_c0"] == "int" and set(inferred.columns) == {"_c0", "body", "more", "source_file"}


def test_rows_added_to_a_table_are_seen(spark, tmp_dir):
    from reviewprep.sources.tables import read_reviews

    path = os.path.join(tmp_dir, "reviews.parquet")
    spark.range(3).write.parquet(path)
    assert read_reviews(spark, tmp_dir).count() == 3
    spark.range(5).write.mode("append").parquet(path)
    assert read_reviews(spark, tmp_dir).count() == 8


def test_guessed_types_change_no_value(spark, tmp_dir):
    # Made-up shards: the second makes codes and marks texts, though each looks like numbers elsewhere.
    rows = {
        "train-1.csv": 'id,code,mark,price,day,empty\n1,7,1,1.5,2020-01-02,\n',
        "train-2.csv": 'mark,id,code,day,price\n"a ""b""\nc",3000000000,007,2020-02-29,0.25\nTRUE,,1.0,,\n',
        "train-3.csv": "",
    }
    for name, text in rows.items():
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write(text)
    got = read_csv_shards(spark, [os.path.join(tmp_dir, n) for n in rows], None)
    types = {"id": "bigint", "code": "string", "mark": "string", "price": "double", "day": "date", "empty": "string"}
    assert dict(got.dtypes) == types | {"source_file": "string"}
    values = {(str(r.id), r.code, r.mark, str(r.price), str(r.day)) for r in got.collect()}
    assert values == {
        ("1", "7", "1", "1.5", "2020-01-02"),
        ("3000000000", "007", 'a "b"\nc', "0.25", "2020-02-29"),
        ("None", "1.0", "TRUE", "None", "None"),
    }


def test_headers_with_odd_names_are_read_in_one_job(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "a b%20c")
    os.makedirs(folder)
    headers = {"é 1.csv": ',"a\nb",x,X', "%41.csv": 'y,"q""r"'}
    for name, header in headers.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(f"{header}\n1,2,3,4\n")
    found = shard_headers(spark, [os.path.join(folder, n) for n in headers])
    assert {h: [os.path.basename(p) for p in paths] for h, paths in found.items()} == {
        ("_c0", "a\nb", "x2", "X3"): ["é 1.csv"],
        ("y", 'q"r'): ["%41.csv"],
    }
    assert all(spark.read.text(p).count() >= 2 for paths in found.values() for p in paths)


def test_types_give_back_every_form_of_a_value(spark):
    values = {
        "double": ["1.0E10", "-2.5E-5", "NaN", "-Infinity"],
        "bigint": ["-9223372036854775808", "5", None, None],
        "date": ["+12000-01-01", "2020-02-29", None, None],
        "boolean": ["true", "false", None, None],
        "string": ["12\n", "+5", "1e5", "9223372036854775808"],
    }
    rows = list(zip(*values.values()))
    typed = infer_types(spark.createDataFrame(rows, ", ".join(f"`{t}` string" for t in values)), list(values))
    assert all(t == name for name, t in typed.dtypes)
    assert [tuple(r) for r in typed.select([F.col(c).cast("string") for c in values]).collect()] == rows


def test_writes_with_more_folders_than_open_files_keep_all_rows(spark, tmp_dir):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with unsorted_writes(spark, open_files=3):
        spark.range(100).selectExpr("id % 10 AS folder", "id").coalesce(1).write.partitionBy("folder").parquet(f"{tmp_dir}/out")
    back = spark.read.parquet(f"{tmp_dir}/out").collect()
    assert sorted(r.id for r in back) == list(range(100)) and all(r.folder == r.id % 10 for r in back)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_shard_rows_are_dealt_without_sorting(spark):
    rows = spread(spark.range(100).coalesce(1), 4)
    assert "RoundRobin" not in rows._jdf.queryExecution().toString()
    assert rows.rdd.getNumPartitions() == 4 and sorted(r.id for r in rows.collect()) == list(range(100))
