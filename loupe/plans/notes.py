"""What officers' free-text notes say about delinquency.

A logistic regression learns from the words of whole notes: which words a note holds, whatever their case
and the space between them.  Applicants with a known outcome are judged by a classifier that never saw them.
"""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.draws import md5_uniform
from loupe.operators.classifiers import content_digest, shared_folder
from loupe.plans.applicants import SEED, applicants
from loupe.session import make_once, scratch_dir

#: Words share this many places in a classifier.  Rare words keep small weights, since weights are
#: held back by their size alone and not by how often a word occurs.
WORDS = dict(numFeatures=2 ** 16, binary=True)
LEARNING = dict(regParam=0.01, standardization=False, maxIter=25, tol=1e-6)
FOLDS = 3


def note_words(note: Column) -> Column:
    """The different words of a note, in order: runs of letters, marks and digits of any script, case ignored."""
    folded = F.lower(F.upper(F.coalesce(note, F.lit(""))))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(folded, F.lit(r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"), 0)))


def _judged(known: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with the chance of outcome 1, from the classifier for the ``known`` rows, which is kept in ``folder``."""
    low, high = known.agg(F.min("outcome"), F.max("outcome")).first()
    if low == high:
        return rows.select("applicant_id", "outcome", F.lit(None).cast("double").alias("probability"))
    about = json.dumps([WORDS, LEARNING, content_digest(known, ["outcome", "words"])], sort_keys=True)
    path = f"{folder.rstrip('/')}/notes-{hashlib.sha256(about.encode()).hexdigest()[:32]}"
    stages = [HashingTF(inputCol="words", outputCol="features", **WORDS), LogisticRegression(labelCol="outcome", **LEARNING)]
    make_once(known.sparkSession, path, lambda unfinished: Pipeline(stages=stages).fit(known).write().save(unfinished))
    # Sums over partitions differ in their last digits from run to run.
    chance = F.round(vector_to_array(F.col("probability"))[1], 4)
    return PipelineModel.load(path).transform(rows).select("applicant_id", "outcome", chance.alias("probability"))


def officer_note_risk(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Chance of delinquency of every applicant whose note holds a word, from the note alone.

    The classifier trained on all outcomes judges applicants without one, and stays in ``model_dir``
    (by default with the session's checkpoints) for later notes.
    """
    folder = model_dir or shared_folder(spark)
    path = scratch_dir(spark, "note-words")
    fold = F.floor(md5_uniform(SEED, "note", F.col("applicant_id")) * FOLDS).cast("int")
    applicants(spark, data_dir).select("applicant_id", F.when(F.col("delinquent").isin(0, 1), F.col("delinquent")).alias("outcome"),
                                       note_words(F.col("officer_note")).alias("words")) \
        .where(F.size("words") > 0).withColumn("fold", fold).write.parquet(path)
    rows = spark.read.parquet(path)
    known = rows.where("outcome IS NOT NULL")
    parts = [_judged(known, rows.where("outcome IS NULL"), folder)]
    parts += [_judged(known.where(F.col("fold") != k), known.where(F.col("fold") == k), folder) for k in range(FOLDS)]
    return reduce(DataFrame.unionAll, parts)
