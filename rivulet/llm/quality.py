"""Document quality from supervised subword embeddings.

Words and their character n-grams are hashed to learned vectors, and so is a word's repetition. A document is the mean
of its vectors, and a softmax over it gives the label. Training is stochastic gradient
descent in numpy on a bounded sample. Scoring needs only each vector's pull towards
label 1, so that a word seen before costs one lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.labelled import held_out, labelled_sample
from rivulet.tables import load

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3,)
#: The bucket of all word pairs that repeat one word.
AGAIN = 0
LONGEST_WORD = 40
SAMPLE_DOCUMENTS = 2000
SAMPLE_WORDS = 200
EPOCHS = 6
LEAST_STEPS = 500
CACHED_WORDS = 500_000
THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2


def subwords(word: str) -> list[int]:
    """The buckets of a word and its character n-grams, its ends marked.

    Of words longer than ``LONGEST_WORD`` every part of that length is a word of its own.
    """
    if len(word) > LONGEST_WORD:
        return [b for at in range(0, len(word), LONGEST_WORD) for b in subwords(word[at : at + LONGEST_WORD])]
    marked = f"<{word}>"
    parts = [marked, *(marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


@dataclass
class QualityModel:
    """Each bucket's pull towards label 1, and the pull of a document without words."""

    pull: np.ndarray
    bias: float


def train(features: list[np.ndarray], labels: np.ndarray, seed: int = 3, batch: int = 32) -> QualityModel:
    """Learn bucket vectors and softmax weights; with one label only, its share is the score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, 2)), np.array([0.0, model.bias])
    squares = np.full(BUCKETS, 1e-3)
    steps = max(LEAST_STEPS, EPOCHS * -(-len(labels) // batch))
    for step in range(steps):
        if step * batch % len(labels) < batch:
            order = rng.permutation(len(labels))
        at = order[(step * batch) % len(labels) :][:batch]
        rate = 0.5 * (1 - step / steps)
        sizes = np.array([len(features[i]) for i in at])
        buckets = np.concatenate([features[i] for i in at])
        owner = np.repeat(np.arange(len(at)), sizes)
        means = np.stack([np.bincount(owner, vectors[buckets, d], len(at)) for d in range(DIMENSIONS)], 1)
        means /= np.maximum(sizes, 1)[:, None]
        logits = means @ weights + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        miss = odds / odds.sum(1, keepdims=True) - np.eye(2)[labels[at]]
        back = (miss @ weights.T) / np.maximum(sizes, 1)[:, None]
        weights -= rate * means.T @ miss / len(at) * 4
        bias -= rate * miss.mean(0)
        used, inverse = np.unique(buckets, return_inverse=True)
        slope = np.stack([np.bincount(inverse, back[owner, d]) for d in range(DIMENSIONS)], 1)
        squares[used] += (slope**2).mean(1) * 1e4
        vectors[used] -= rate * 10 * slope / np.sqrt(squares[used])[:, None]
    return QualityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class _Pulls(dict):
    """Summed pull and number of buckets of each word seen, as one complex number."""

    def __init__(self, model: QualityModel):
        super().__init__()
        self.pull = model.pull.tolist()  # single entries of a list are read much faster

    def __missing__(self, word: str) -> complex:
        buckets = subwords(word)
        self[word] = found = complex(sum([self.pull[b] for b in buckets]), len(buckets))
        return found


def score(texts: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every whole text: the probability of label 1."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pulls = _Pulls(model)
        for batch in batches:
            scores = []
            for text in batch["text"]:
                if len(pulls) > CACHED_WORDS:
                    pulls.clear()
                words = (text.as_py() or "").split()
                total = sum(map(pulls.__getitem__, words), 0j)
                total += sum(map(eq, words, words[1:])) * complex(float(model.pull[AGAIN]), 1)
                logit = total.real / max(total.imag, 1.0) + model.bias
                scores.append(1 / (1 + np.exp(-np.clip(logit, -40, 40))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    key = dict(texts.dtypes)["doc_id"]
    return texts.select("doc_id", "text").mapInArrow(scored, f"doc_id {key}, score double")


def fit(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on at most ``SAMPLE_DOCUMENTS`` of each label, ``SAMPLE_WORDS`` words of each."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words = text.split()
                kept = range(0, len(words), max(1, -(-len(words) // SAMPLE_WORDS)))
                again = [AGAIN for i in kept if i and words[i] == words[i - 1]]
                rows.append(again + [b for i in kept for b in subwords(words[i])])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch["label"]], names=["f", "label"])

    sample = labelled_sample(documents, labels, "quality", SAMPLE_DOCUMENTS, FOLDS, HELD_OUT_FOLD)
    found = sample.mapInArrow(featured, "f array<int>, label int").toArrow()
    features = [np.asarray(x.values, np.int64) for x in found["f"]]
    order = sorted(range(len(features)), key=lambda i: features[i].tobytes())
    return train([features[i] for i in order], found["label"].to_numpy()[order].astype(np.int64))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) of every document.

    Null and empty texts get the score of no evidence. Without labels all scores are one
    half; an empty table gives no rows.
    """
    scores = score(documents, fit(documents, labels))
    return scores.select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents."""
    return score_documents(load(spark, folder, "documents"), load(spark, folder, "labels"))
