"""Toxicity of documents, learned from document labels by multiple-instance learning.

A document is a bag of sentences.  Each sentence gets a probability from a
logistic model over hashed words and word beginnings, and the document's score
is their noisy-or: the chance that at least one sentence is toxic.  The model is
trained through that formula, so labels of whole documents are enough to find
the sentences at fault.

The model is fitted on at most ``MAX_DOCUMENTS_PER_LABEL`` labelled documents of
either label, weighted back to their true shares; scoring reads every text whole.

Odd rows: a null or empty text, or one without words, has no sentence and scores
0.  Rows may repeat and ids may be null; every input row gives one output row.
Labelled rows with a null id or label are left out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.llm.text_arrays import IN_WORD, as_strings, hash_spans, runs, text_blocks
from loupe.session import read_table

MAX_DOCUMENTS_PER_LABEL = 4_000
FEATURE_BITS = 18
WORD_BEGINNINGS = (4, 5, 6)

_IN_SENTENCE = np.ones(256, dtype=bool)
_IN_SENTENCE[list(b".!?\n")] = False


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


@dataclass
class Sentences:
    """The sentences that hold words, of a run of texts."""

    features: np.ndarray  # one row for each word, a column for each kind of feature
    first_word: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    starts, ends, _ = runs(IN_WORD[data], offsets)
    opens, closes, _ = runs(_IN_SENTENCE[data], offsets)
    stops = np.stack([ends, *(np.minimum(ends, starts + size) for size in WORD_BEGINNINGS)])
    features = (hash_spans(data, starts, stops) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) if len(starts) \
        else np.empty((1 + len(WORD_BEGINNINGS), 0), dtype=np.int32)
    owner = np.searchsorted(opens, starts, side="right") - 1
    first_word = np.flatnonzero(np.diff(owner, prepend=-1))
    held = owner[first_word]
    return Sentences(features, first_word, np.searchsorted(offsets, opens[held], side="right") - 1, opens[held], closes[held])


def _hazards(model: ToxicityModel, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """Each sentence's logit z and log(1 + exp(z)), which is -log(1 - probability)."""
    if not len(sentences.first_word):
        return np.empty(0), np.empty(0)
    by_word = model.weights[sentences.features].sum(axis=0)
    logits = np.add.reduceat(by_word, sentences.first_word, dtype=np.float64) + model.bias
    return logits, np.logaddexp(0, logits)


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, steps: int = 60, rate: float = 0.3,
          damping: float = 1e-3, sparsity: float = 2e-4) -> ToxicityModel:
    """Fit the sentence model to document labels by Adam steps on all given documents."""
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS, dtype=np.float32), -5.0)
    if not labels.any() or labels.all():
        return ToxicityModel(model.weights, 5.0 if len(labels) and labels.all() else -5.0)
    blocks = [(row, end, read_sentences(data, offsets)) for row, end, data, offsets in text_blocks(texts, 1 << 20)]
    share = weights / weights.sum()
    size = len(model.weights)
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        slope = np.zeros(size + 1)
        for row, end, sentences in blocks:
            logits, hazards = _hazards(model, sentences)
            clean = np.exp(-np.bincount(sentences.text, hazards, end - row))
            pull = np.where(labels[row:end], -clean / np.maximum(1 - clean, 1e-9), 1.0) * share[row:end]
            by_sentence = pull[sentences.text] * np.exp(logits - hazards)
            counts = np.diff(sentences.first_word, append=sentences.features.shape[1])
            by_word = np.repeat(by_sentence, counts)
            for kind in sentences.features:
                slope[:size] += np.bincount(kind, by_word, size)
            slope[size] += by_sentence.sum()
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        pace = rate / (np.sqrt(spread / (1 - 0.99 ** step)) + damping)
        moved = np.append(model.weights, model.bias) - pace * mean / (1 - 0.9 ** step)
        # Soft thresholding keeps words that hardly matter at exactly zero.
        model.weights = (np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0))[:size].astype(np.float32)
        model.bias = float(moved[size])
    return model


def is_held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = MAX_DOCUMENTS_PER_LABEL) -> ToxicityModel:
    """Train on labelled documents that are not held out, a bounded number of each label."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).select(F.col("doc_id").alias("labelled_id"), "toxic")
    shares = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_label)
        chosen = part if chosen is None else chosen.unionAll(part)
    # At most two times per_label ids, so the documents themselves are not shuffled.
    rows = docs.select(F.col("doc_id").alias("labelled_id"), "text").join(F.broadcast(chosen), "labelled_id") \
        .groupBy("labelled_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic")) \
        .orderBy("labelled_id").select("text", "toxic").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    counts = {False: max(1, int((~toxic).sum())), True: max(1, int(toxic.sum()))}
    weights = np.where(toxic, shares.get(1, 0) / counts[True], shares.get(0, 0) / counts[False])
    return train(as_strings(rows["text"]), toxic, weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` but for those of these names, and ``toxicity`` (0 to 1) and ``offending``: the
    sentences that are toxic with a probability of a half or more."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    added = [T.StructField("toxicity", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))]
    kept = docs.drop(*(field.name for field in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found, sizes = [], [], []
            for row, end, data, offsets in text_blocks(batch["text"]):
                sentences = read_sentences(data, offsets)
                logits, hazards = _hazards(shared.value, sentences)
                scores.append(1 - np.exp(-np.bincount(sentences.text, hazards, end - row)))
                toxic = np.flatnonzero(logits >= 0)
                sizes.append(np.bincount(sentences.text[toxic], minlength=end - row))
                found += [data[sentences.starts[at]:sentences.ends[at]].tobytes().decode().strip() for at in toxic]
            ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.empty(0), *scores])),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found, pa.string()))],
                names=[*batch.schema.names, *(field.name for field in added)])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the labelled documents that training did not see marked as held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, data_dir, "labels"))
    scored = score(docs, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose toxicity is below a half."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return score(rows, fit(docs, read_table(spark, data_dir, "labels"))).where(F.col("toxicity") < 0.5).select("document.*")
