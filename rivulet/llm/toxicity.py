"""Toxic spans by a linear-chain conditional random field.

A chain of two tags runs over the words of a text: clean and toxic. Words speak through
hashed features, the word and its beginnings, and neighbouring tags through transition
weights. Forward-backward marginals give each word's probability of being toxic; the
most certain word and the expected number of toxic words give the document's score.

Labels mark whole documents. Words to learn from are those of toxic documents with a
feature that only toxic documents have, in more of them than chance explains.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.labelled import held_out, labelled_sample
from rivulet.tables import load

BUCKETS = 1 << 18
BEGINNINGS = (3, 4, 5, 6)
SAMPLE_DOCUMENTS = 1500
SAMPLE_WORDS = 1000
SAMPLE_RUNS = 10
SEGMENT = 16
STEPS = 400
CACHED_WORDS = 500_000
TOGETHER = 1024
#: Words times texts that are tagged together at most, a single text apart.
CELLS = 1 << 21
THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def word_features(word: str) -> list[str]:
    """The lower-case word without punctuation at its ends, and its beginnings."""
    bare = word.strip(_EDGES).lower()
    return [f"{bare}$", *(bare[:n] for n in BEGINNINGS if len(bare) >= n)]


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


@dataclass
class ToxicityModel:
    """Emission weight of each feature for the toxic tag, tag transitions, and the document's score."""

    weights: np.ndarray
    bias: float = -6.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))


def unlike(texts: list[list[str]]) -> list[int]:
    """The texts to learn from: of near copies only the first, so that one counts once.

    Copies share the smallest hash of their word pairs, by at least one of four hashes.
    """
    kept, seen = [], set()
    for i, words in enumerate(texts):
        hashes = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words] or [0], np.uint64)
        pairs = hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, 1)
        marks = {(n, int((pairs * np.uint64(n * 0x2545F4914F6CDD1D % 2**64)).min())) for n in (1, 3, 5, 7)}
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def telling_words(texts: list[list[str]], labels: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its words are toxic, judged by the labels of all texts."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for words, label in zip(texts, labels):
        seen[label].update({f for w in set(words) for f in word_features(w)})
    share = min(max(labels.mean(), 1e-3), 0.9)
    least = math.log(max(len(seen[1]), 1) / 0.01) / -math.log(share)
    telling = {f for f, n in seen[1].items() if n - 3 * seen[0][f] >= least and n > 50 * seen[0][f]}
    return [
        np.array([label == 1 and any(f in telling for f in word_features(w)) for w in words], bool)
        for words, label in zip(texts, labels)
    ]


def marginals(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The probability of the toxic tag at each place of each row; rows run longest first.

    ``emissions`` has one row per place and one column per text. Messages are log odds,
    so texts of any length keep their precision.
    """
    (a, b), (c, d) = transitions
    steps, texts = emissions.shape
    forward, backward = np.zeros((steps, texts)), np.zeros((steps, texts))
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    for t in range(steps):
        n = active[t]
        forward[t, :n] = emissions[t, :n]
        if t:
            last = forward[t - 1, :n]
            forward[t, :n] += np.logaddexp(b, d + last) - np.logaddexp(a, c + last)
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        ahead = backward[t + 1, :n] + emissions[t + 1, :n]
        backward[t, :n] = np.logaddexp(c, d + ahead) - np.logaddexp(a, b + ahead)
    return 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))


def _summary(odds: np.ndarray) -> np.ndarray:
    """What a document's score looks at: its most certain word, and the toxic words expected."""
    top = min(max(float(odds.max(initial=0.0)), 1e-9), 1 - 1e-9)
    return np.array([math.log(top / (1 - top)), math.log1p(float(odds[odds > 0.5].sum())), 1.0])


def train(texts: list[list[str]], labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit the chain on segments of words by stochastic gradient ascent, then the document score."""
    model = ToxicityModel(np.zeros(BUCKETS))
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        model.document = np.array([0.0, 0.0, math.log(share / (1 - share))])
        return model
    rng = np.random.default_rng(seed)
    kept = unlike(texts)
    texts, labels = [texts[i] for i in kept], labels[kept]
    tags = telling_words(texts, labels)
    segments = []
    for words, tag in zip(texts, tags):
        hits = np.flatnonzero(tag)
        starts = {max(0, int(h) - int(rng.integers(SEGMENT))) for h in hits[:6]}
        starts |= {int(rng.integers(max(1, len(words) - SEGMENT + 1))) for _ in range(3)}
        segments += [(words[s : s + SEGMENT], tag[s : s + SEGMENT]) for s in starts if len(words) >= s + SEGMENT]
    if not segments:
        segments = [((words * SEGMENT)[:SEGMENT], np.resize(tag, SEGMENT)) for words, tag in zip(texts, tags) if words]
    width = len(BEGINNINGS) + 1
    features = np.full((len(segments), SEGMENT, width), BUCKETS)
    for i, (words, _) in enumerate(segments):
        for j, word in enumerate(words):
            found = [_bucket(f) for f in word_features(word)]
            features[i, j, : len(found)] = found
    truth = np.stack([tag for _, tag in segments]).astype(float)
    weights, squares, lengths = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2), np.full(128, SEGMENT)
    for _ in range(STEPS):
        at = rng.integers(len(segments), size=128)
        emissions = weights[features[at]].sum(2) + model.bias
        odds = marginals(emissions.T, lengths, model.transitions).T
        miss = truth[at] - odds
        used, inverse = np.unique(features[at], return_inverse=True)
        slope = np.bincount(inverse.ravel(), np.repeat(miss.ravel(), width)) - 1e-3 * weights[used]
        squares[used] += slope**2
        weights[used] += 0.5 * slope / np.sqrt(squares[used])
        weights[BUCKETS] = 0
        # Neighbouring tags: seen pairs less the pairs that the marginals expect.
        y, p = truth[at], odds
        for i in (0, 1):
            for j in (0, 1):
                seen = (y[:, :-1] == i) * (y[:, 1:] == j)
                expected = np.abs(1 - i - p[:, :-1]) * np.abs(1 - j - p[:, 1:])
                model.transitions[i, j] += 0.05 * (seen - expected).mean()
    model.weights = weights[:BUCKETS]
    emission = _Emissions(model)
    rows = np.stack([_summary(x) for x in _tagged(texts, emission)])
    coefficients = np.zeros(3)
    for _ in range(30):  # Newton's method, with a little ridge as the labels may be separable
        odds = 1 / (1 + np.exp(-np.clip(rows @ coefficients, -40, 40)))
        slope = rows.T @ (labels - odds) - 0.05 * coefficients
        coefficients += np.linalg.solve((rows.T * (odds * (1 - odds))) @ rows + 0.05 * np.eye(3), slope)
    model.document = coefficients
    return model


class _Emissions(dict):
    """The emission of each word seen."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.weights = model.weights.tolist()  # single entries of a list are read much faster

    def __missing__(self, word: str) -> float:
        found = sum([self.weights[_bucket(f)] for f in word_features(word)], self.model.bias)
        self[word] = found
        return found


def _tagged(texts: list[list[str]], emission: _Emissions) -> list[np.ndarray]:
    """The toxic probability of every word of every text.

    Texts of like length go together, as many as ``CELLS`` allows; the longest has never
    more than four times the words of the shortest, but for short texts.
    """
    out: list[np.ndarray] = [np.zeros(0)] * len(texts)
    order = sorted((i for i in range(len(texts)) if texts[i]), key=lambda i: -len(texts[i]))
    while order:
        longest = len(texts[order[0]])
        most = min(TOGETHER, max(1, CELLS // longest))
        group = [i for i in order[:most] if 4 * len(texts[i]) >= longest or longest < 64]
        order = order[len(group) :]
        lengths = np.array([len(texts[i]) for i in group])
        emissions = np.zeros((len(group), longest))
        for row, i in enumerate(group):
            emissions[row, : lengths[row]] = np.fromiter(map(emission.__getitem__, texts[i]), float, lengths[row])
        odds = marginals(np.ascontiguousarray(emissions.T), lengths, emission.model.transitions)
        for row, i in enumerate(group):
            out[i] = odds[: lengths[row], row]
    return out


def _spans(text: str, odds: np.ndarray) -> list[dict[str, int]]:
    """Runs of toxic words as code-point offsets into the text."""
    spans, at = [], 0
    for word, toxic in zip(text.split(), (odds > 0.5).tolist()):
        at = text.index(word, at)
        if toxic:
            if spans and not text[spans[-1]["stop"] : at].strip():
                spans[-1]["stop"] = at + len(word)
            else:
                spans.append({"start": at, "stop": at + len(word)})
        at += len(word)
    return spans


def tag(documents: DataFrame, model: ToxicityModel, score: str = "score", spans: str = "spans") -> DataFrame:
    """The documents with a score and the spans of their toxic words, as offsets.

    ``score`` and ``spans`` name the two columns; columns that have these names already are replaced.
    """

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emission = _Emissions(model)
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                if len(emission) > CACHED_WORDS:
                    emission.clear()
                texts = [t or "" for t in batch["text"].to_pylist()]
                odds = _tagged([t.split() for t in texts], emission)
                logits = np.array([_summary(x) @ model.document for x in odds])
                found = [_spans(t, x) if (x > 0.5).any() else [] for t, x in zip(texts, odds)]
                scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -40, 40))), pa.float64())
                columns = [*batch.columns, scores, pa.array(found, span)]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, score, spans])

    rows = documents.drop(score, spans)
    added = StructType.fromDDL(f"`{score}` double, `{spans}` array<struct<start:int,stop:int>>")
    schema = StructType(rows.schema.fields + added.fields)
    return rows.mapInArrow(tagged, schema)


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on at most ``SAMPLE_DOCUMENTS`` of each label, ``SAMPLE_WORDS`` words of each.

    The words of a longer text come in runs that are spread over all of it.
    """
    sample = labelled_sample(documents, labels, "toxic", SAMPLE_DOCUMENTS, FOLDS, HELD_OUT_FOLD)
    words, run = F.split("text", r"\s+"), SAMPLE_WORDS // SAMPLE_RUNS
    starts = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_RUNS - 1)), lambda i: (i * (F.size("all") - run) / (SAMPLE_RUNS - 1)).cast("int"))
    runs = F.flatten(F.transform(starts, lambda at: F.slice("all", at + 1, run)))
    sample = sample.withColumn("all", words)
    words = F.when(F.size("all") <= SAMPLE_WORDS, F.col("all")).otherwise(runs)
    rows = sorted(sample.select(words.alias("words"), "label").toArrow().to_pylist(), key=lambda r: (r["label"], r["words"]))
    return train([r["words"] for r in rows], np.array([r["label"] for r in rows], np.int64))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted (1 from a score of 0.7) and toxic spans of every document.

    Null and empty texts have no toxic words and score as such. Without labels every
    score is one half; an empty table gives no rows.
    """
    return tag(documents.select("doc_id", "text"), fit(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents."""
    return score_documents(load(spark, folder, "documents"), load(spark, folder, "labels"))
