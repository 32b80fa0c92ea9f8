import pytest
from pyspark.sql import functions as F

from reviewprep.functions.text import clean_text, strip_emoji, strip_html, strip_symbols

# Made-up strings exercising each cleaning rule.
CASES = [
    (None, None),
    ("", ""),
    ("good<br />bad", "goodbad"),
    ("a < b and c > d", "a  d"),
    ("<a\nb>x", "a\nbx"),
    ("<a\rb>x", "x"),
    ("&amp; &#34;hi&#34;", "amp; 34;hi34;"),
    ("top 😀👍", "top "),
    ("😀 😀", " "),
    ("日本語 ok 한국", " ok "),
    ("🤔 hm", " hm"),
    ("très schön, ça va; (oui).", "très schön, ça va; (oui)."),
    ("é", "e"),
    ("it's it’s", "it's its"),
    ("5/5 - $9.99!", "55  9.99"),
    ("a_b\xa0c", "a_b\xa0c"),
    ("a!" * 34, "a" * 34),
    ("tab\there\r\nnext\x85line", "tab\there\r\nnext\x85line"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()]


def test_clean_text_cases(spark):
    got = _apply(spark, clean_text, [c for c, _ in CASES])
    assert got == [e for _, e in CASES]


def test_symbol_cap_keeps_later_runs(spark):
    got = _apply(spark, lambda c: strip_symbols(c, max_runs=32), ["a!" * 34, "x", None, "!!"])
    assert got == ["a" * 32 + "a!a!", "x", None, ""]


def test_steps_are_separate(spark):
    s = ["<b>😀!</b>"]
    assert _apply(spark, strip_html, s) == ["😀!"]
    assert _apply(spark, strip_emoji, s) == ["<b>!</b>"]
    assert _apply(spark, strip_symbols, s) == ["bb"]
    assert _apply(spark, strip_symbols, ["<b>x</b>"]) == ["bxb"]


@pytest.mark.parametrize("text", ["★ and ❤", "한국어 텍스트", "カタカナ"])
def test_emoji_range_covers_cjk_and_symbols(spark, text):
    out = _apply(spark, strip_emoji, [text])[0]
    assert not any(ch in out for ch in "★❤한국어텍스트カタナ")
