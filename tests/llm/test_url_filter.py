from pyspark.sql import functions as F

from reviewprep.llm import url_filter


def test_hosts_paths_and_rules(spark):
    # Made-up urls.
    urls = {
        "http://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "x://bad.net?a://b.org/": ("bad.net", "", None, "block"),
        "//bad.net/": ("", "", None, "allow"),
        "a\nb://É.com/de/\n/x": ("É.com", "/de/\n/x", "com/de/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    blocked = spark.createDataFrame([("bad.net",), ("absent.net",), (None,)], "listed string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, blocked).collect()}
    assert got == urls


def test_cascade_is_exact_for_all_keys(spark, monkeypatch):
    keys = spark.range(30_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("want"), F.lit(1).alias("listed"))
    keys = keys.union(keys.limit(100))
    listed = keys.where("want").select("key")
    assert url_filter.with_listed(keys, "key", listed, "found").where("want <> found").count() == 0
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", 2000)
    assert url_filter.with_listed(keys, "key", listed, "found").where("want = found").count() == 30_100


def test_empty_lists_and_tables(spark):
    keys = spark.createDataFrame([("a",), (None,)], "key string")
    assert [r.listed for r in url_filter.with_listed(keys, "key", keys.limit(0)).collect()] == [False, False]
    assert sorted(r.listed for r in url_filter.with_listed(keys, "key", keys).collect()) == [False, True]
    assert url_filter.with_listed(keys.limit(0), "key", keys).count() == 0


def test_suspicious_hosts(spark):
    pages = spark.createDataFrame([("http://m.casino-win.net/a",), ("http://loads.net/",), (None,)], "url string")
    assert [r.host for r in url_filter.suspicious_hosts(pages).collect()] == ["m.casino-win.net"]
