"""Quality rules with thresholds that adapt to each language and source.

Fixed limits suit one kind of text. Here the corpus sets them: quantile sketches of each measure, one
for each language and source, tell what is usual there, and documents far outside of it are
rejected. The sketches merge, so groups of any size cost little and small groups can borrow from
their language. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.storage import stored


SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Measures of a document, and the least distance from the usual range that counts as far, so that
#: groups in which nearly all documents agree reject nothing for a trifle.
MEASURES = {
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.05),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.2),
    "word_length": ("try_divide(word_chars, n_words)", 3.0),
}
#: Interquartile ranges above the upper or below the lower quartile that are still usual.
REACH = 3.0
#: With so many documents, the limits of a language and source lie halfway between its own and those of
#: its language; with more, its own count for more.
BORROWED_DOCUMENTS = 10


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each text: n_words, word_chars, n_symbols, n_lines, n_dup_lines and
    n_repeat_words. A null text has none.

    ``n_lines`` has lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in windows of three words that occur twice or more in the text.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = docs.withColumns({"words_": F.array_remove(F.split(text, SPACE, -1), ""), "lines_": lines})
    windows = F.transform("words_", lambda w, i: F.xxhash64(w, F.get("words_", i + 1), F.get("words_", i + 2)))
    counted = counted.withColumn("windows_", F.slice(windows, F.lit(1), F.greatest(F.size("words_") - 2, F.lit(0))))
    # Only texts with a repeated window need their windows sorted.
    repeats = F.size(F.array_distinct("windows_")) < F.size("windows_")
    placed = F.transform("windows_", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    counted = counted.withColumn("sorted_", F.when(repeats, F.array_sort(placed)))
    twin = lambda x, i: (x.h == F.get("sorted_", i - 1).h) | (x.h == F.get("sorted_", i + 1).h)
    counted = counted.withColumn("starts_", F.transform(F.filter("sorted_", lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x.i))
    covered = F.array_distinct(F.flatten(F.array("starts_", F.transform("starts_", lambda i: i + 1), F.transform("starts_", lambda i: i + 2))))
    counts = {
        "n_words": F.size("words_"),
        "word_chars": F.char_length(F.array_join("words_", "")),
        "n_symbols": F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, "")),
        "n_lines": F.size("lines_"),
        "n_dup_lines": F.size("lines_") - F.size(F.array_distinct("lines_")),
        "n_repeat_words": F.when(F.col("sorted_").isNull(), 0).otherwise(F.size(covered)),
    }
    return counted.withColumns({name: value.cast("long") for name, value in counts.items()}).drop("words_", "lines_", "windows_", "sorted_", "starts_")


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_verdict(counted: DataFrame) -> DataFrame:
    """``counted`` (see `with_counts`, with lang and source) with base_failed and kept.

    A document is kept if it passes the base rule and each measure lies in the usual range of its
    language and source: between the quartiles, or at most `REACH` interquartile ranges (and at
    least the measure's own distance) outside. The limits of a small group are blended with those of its
    language, by a weight that changes smoothly with its size. Documents that fail the base rule don't shape the
    ranges. A null language or source is a group of its own.
    """
    rows = counted.withColumn("base_failed", base_failed())
    sketches = [F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, _) in MEASURES.items()]
    own = rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches)
    own = stored(own, "quality-sketches")
    merged = own.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MEASURES])

    ranges = own.select(F.col("lang").alias("lang_"), "source", "n", *MEASURES).join(merged, F.col("lang_").eqNullSafe(F.col("lang"))).drop("lang")
    limits = []
    for name, (_, least) in MEASURES.items():
        ends = []
        for sketch in (name, f"all_{name}"):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            far = F.greatest(REACH * (high - low), F.lit(least))
            ends.append((low - far, high + far))
        own_share = F.col("n") / (F.col("n") + BORROWED_DOCUMENTS)
        limits += [(own_share * a + (1 - own_share) * b).alias(f"{end}_{name}") for end, a, b in zip(("least", "most"), *ends)]
    ranges = ranges.select("lang_", F.col("source").alias("source_"), *limits)
    usual = [F.expr(value).between(F.col(f"least_{name}"), F.col(f"most_{name}")) for name, (value, _) in MEASURES.items()]
    kept = ~F.col("base_failed")
    for inside in usual:
        kept = kept & F.coalesce(inside, F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_"))
    return rows.join(ranges, same, "left").withColumn("kept", kept).select(*rows.columns, "kept")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = with_counts(docs.select("doc_id", "text", "lang", "source")).drop("text")
    judged = with_verdict(stored(counted, "quality-counts"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
