r"""Chat transcripts as training text, with the spans that count for the loss.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings within a
role or text are escaped: ``<|`` gains a backslash, ``<\|`` a further one, and so on,
which can always be undone.  Each turn makes a grammar round trip: it is written as
it is and read back by the parser, and only what does not come back unchanged is
escaped.  Writing stops with an error should a turn still come back changed.

Odd rows: a null role or text counts as an empty one, and rows without a turn
number come first.  Rows with the same turn number are ordered by role and text;
repeated rows are turns of their own.  Rows with a null conv_id are one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_MARKS = r"<\|(?:turn|text|end)\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, an array of (role, text).

    Between its marks a text falls into an empty part, a role and a text for
    each turn, and an empty part at the end.
    """
    parts = F.split(formatted, _MARKS, -1)
    heads = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda at: (at % 3 == 1))
    return F.transform(heads, lambda at: F.struct(unescape(F.get(parts, at)).alias("role"), unescape(F.get(parts, at + 1)).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``formatted``, and ``loss_spans``, start and length of each assistant text in code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(F.col("role"), F.col("text")))

    def same(written: Column) -> Column:
        return F.coalesce(parse(written) == source, F.lit(False))

    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")) \
        .withColumn("plain", same(_write(F.col("role"), F.col("text")))) \
        .withColumn("role_out", F.when(F.col("plain"), F.col("role")).otherwise(escape(F.col("role")))) \
        .withColumn("text_out", F.when(F.col("plain"), F.col("text")).otherwise(escape(F.col("text")))) \
        .withColumn("written", _write(F.col("role_out"), F.col("text_out"))) \
        .withColumn("written", F.when(F.col("plain") | same(F.col("written")), F.col("written"))
                    .otherwise(F.raise_error(F.lit("a chat turn does not survive formatting"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select(
        "conv_id", "written", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).alias("at"),
        F.when(F.col("role") == "assistant", F.struct(
            (F.sum(F.char_length("written")).over(order) - F.char_length("text_out") - len(END)).alias("start"),
            F.char_length("text_out").cast("long").alias("length"))).alias("span"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "written"))), lambda row: row["written"]), "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the formatted text: turns, and the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda span: unescape(
        F.substring(F.col("formatted"), (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
    return formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("learnt", learnt).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
