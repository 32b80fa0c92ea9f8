"""Properties over generated rows: imputers keep rows, ratios stay in [0, 1], partitioning
does not change results."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewprep.operators.features import length_ratio
from reviewprep.operators.missing import impute_mode

texts = st.one_of(st.none(), st.text(alphabet="ab ", max_size=12))
rows = st.lists(st.tuples(st.sampled_from(["train", "test"]), texts, st.one_of(st.none(), st.integers(0, 3))), max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_imputation_and_ratios(spark, data):
    df = spark.createDataFrame(data, "split string, t string, k int")
    imputed = impute_mode(df, ["k"], by=["split"]).collect()
    assert len(imputed) == len(data)
    kept = [r.k for r in impute_mode(df.where("k IS NOT NULL"), ["k"], by=["split"]).collect()]
    assert sorted(kept) == sorted(v for _, _, v in data if v is not None)
    ratios = length_ratio(df, ["t"]).collect()
    assert all(r.t_length is None or 0.0 <= r.t_length <= 1.0 for r in ratios)
    again = length_ratio(df.repartition(3), ["t"]).collect()
    assert sorted(map(str, ratios)) == sorted(map(str, again))


# Characters that exercise every cleaning rule: tag brackets, line breaks, emoji, CJK, kept
# letters, digits, spaces and punctuation, and deleted symbols.
TEXT_ALPHABET = ["<", ">", "\n", "\r", "a", "é", "7", " ", "\xa0", "_", "'", ".", "!", "$", "😀", "🤔", "日", "★"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=14), min_size=1, max_size=40))
def test_emptiness_shortcut_matches_cleaning(spark, values):
    from pyspark.sql import functions as F

    from reviewprep.functions.text import clean_text, cleans_to_empty

    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select((clean_text("s") == F.lit("")).alias("a"), cleans_to_empty("s").alias("b")).collect()
    assert all(r.a == r.b for r in rows)
