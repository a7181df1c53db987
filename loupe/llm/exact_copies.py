"""Exact duplicates of texts, found by progressive refinement.

Texts are equal when they are the same after lower-casing A-Z only.  Rows are
compared by length first, then by a hash of their beginnings, and only rows that
still share both with another row are compared by a hash of their whole content.

Odd rows: a null text counts as an empty one.  Of equal texts the row with the
largest id stays; a row without an id stays only if no copy has one.  Rows that
repeat both id and text are one document: all are marked as kept, and
``without_copies`` returns one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.hot_keys import join_groups
from loupe.session import checkpoint, read_table

#: Code points of a text's beginning that are hashed before the whole text is.
BEGINNING = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def text_digest(text: Column) -> Column:
    """SHA-256 of the folded text, in lower-case hex."""
    return F.sha2(fold_ascii(F.coalesce(text, F.lit(""))), 256)


def described(docs: DataFrame) -> DataFrame:
    """A stored table of what ``docs`` (doc_id, text) are compared by, so that texts are read once and never shuffled."""
    text = F.coalesce("text", F.lit(""))
    return checkpoint(docs.select("doc_id", F.octet_length(text).alias("bytes"), F.xxhash64(fold_ascii(F.substring(text, 1, BEGINNING))).alias("beginning"),
                                  text_digest(F.col("text")).alias("text_sha256")))


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Values of ``keys`` that several rows hold, with the number of rows and their largest id."""
    return rows.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: the row of its text that stays, and how many rows hold the text."""
    rows = described(docs)
    same_length = join_groups(rows, _shared(rows, "bytes").drop("keep_id"), ["bytes"])
    same_beginning = join_groups(rows, _shared(same_length, "bytes", "beginning").drop("keep_id"), ["bytes", "beginning"])
    groups = _shared(same_beginning, "text_sha256")
    return join_groups(rows, groups, ["text_sha256"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_rows", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, dropped and kept ones alike."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each text, with all columns of ``docs``."""
    id_key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id")]
    keys = ["id", "no_id", "text_sha256"]
    dropped = exact_copies(docs).where(~F.col("kept")).select(*id_key, "text_sha256").distinct()
    # Joined on ids, so that a text with very many copies is spread over all tasks.
    return docs.select(F.struct("*").alias("document"), *id_key, text_digest(F.col("text")).alias("text_sha256")) \
        .join(dropped, keys, "left_anti").dropDuplicates(keys).select("document.*")
