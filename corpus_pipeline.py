"""From raw documents to packed training sequences.

Toxic documents go, then exact copies and near copies; the sources of what is left are
mixed to their target weights, and the mix is packed.  Every stage works on all that the
stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loupe.llm.exact_copies import without_copies
from loupe.llm.mixing import mixed_documents
from loupe.llm.near_copies import without_near_copies
from loupe.llm.packing import packed_corpus
from loupe.llm.toxicity import without_toxic
from loupe.session import delete_scratch, read_table, scratch_dir

STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_documents),
    ("packing", packed_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a table in the shared folder until the next one is written."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete_scratch(spark, before)
        before = path
    return docs
