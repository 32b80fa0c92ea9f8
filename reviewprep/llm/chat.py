"""Chat formatting with a grammar that reads back exactly, in DataFrame functions only.

Grammar of a formatted conversation::

    conversation = turn*
    turn         = open role "\\n" text "</s>"
    open         = "<s>"       role and text stand as they are
                 | "<s\\>"      role and text are escaped

A turn is first written as it is and read back. If the parser does not recover exactly this turn,
because its content holds control strings, the turn is written escaped. Escaping writes a backslash
as ``\\b``, ``<`` as ``\\l`` and a line feed as ``\\n``, so no control string is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLAIN, ESCAPED, CLOSE = "<s>", "<s\\>", "</s>"
#: What escaping replaces, the escape sign itself first.
ESCAPES = {"\\": "\\b", "<": "\\l", "\n": "\\n"}


def escape(text: Column) -> Column:
    for raw, safe in ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for raw, safe in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def turn(written: Column) -> Column:
        escaped = written.startswith(ESCAPED)
        body = F.when(escaped, F.substr(written, F.lit(len(ESCAPED) + 1))).otherwise(F.substr(written, F.lit(len(PLAIN) + 1)))
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.char_length(role) + 2)
        return F.struct(F.when(escaped, unescape(role)).otherwise(role).alias("role"), F.when(escaped, unescape(text)).otherwise(text).alias("text"))

    written = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted, and loss_spans.

    ``turns`` has conv_id, turn, role and text; rows are ordered by turn, then role and text, and
    repeated rows stay. A null role or text counts as empty. Rows with a null conv_id form one
    conversation. ``loss_spans`` is the loss mask: the places (start from 0 and length, in
    characters) of the texts of ``trained_role`` in ``formatted``, and whether they are escaped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = F.concat(F.lit(PLAIN), "role", F.lit("\n"), "text", F.lit(CLOSE))
    safe = parse(plain) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("safe", safe).select(
        "conv_id",
        "turn",
        "role",
        "text",
        "safe",
        F.when(F.col("safe"), plain).otherwise(F.concat(F.lit(ESCAPED), escape(F.col("role")), F.lit("\n"), escape(F.col("text")), F.lit(CLOSE))).alias("written"),
        F.when(F.col("safe"), F.char_length("text")).otherwise(F.char_length(escape(F.col("text")))).alias("length"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.char_length("written").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    span = F.struct((F.col("end") - len(CLOSE) - F.col("length")).alias("start"), F.col("length").cast("long").alias("length"), (~F.col("safe")).alias("escaped"))
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn("end", end)
    one = F.struct("place", "written", F.when(F.col("role") == trained_role, span).alias("span"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.written", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of formatted conversations gets back from them, as counts and digests.

    One row for each conversation: conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed for each turn), loss_chars and loss_sha256 (of the unescaped text under the loss mask) and
    formatted_chars.
    """

    def under(span: Column) -> Column:
        text = F.substr("formatted", (span.start + 1).cast("int"), span.length.cast("int"))
        return F.when(span.escaped, unescape(text)).otherwise(text)

    read = chats.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), F.array_join(F.transform("loss_spans", under), "").alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
