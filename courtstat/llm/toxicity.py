"""Toxicity scores from a small convolutional network over hashed word embeddings.

Filters of one, two and three words slide over the whole text; the strongest answer of
each feeds a logistic output. The network is trained in numpy on a bounded sample of
labelled texts and then scores every text in the tasks that read it. Thresholds for a
yes or no are set for each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
SIZE = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
#: At most so many labelled texts of either class are used for training.
TEXTS_PER_CLASS = 3000
EPOCHS = 6
RATE = 0.05
STRETCH = 50_000
THRESHOLD = 0.3

WORD = re.compile(r"[^\W\d_]+")


def word_buckets(text: str) -> np.ndarray:
    """The bucket of each word, a run of letters in lower case; padded to the widest filter."""
    found = np.fromiter((xxhash.xxh32_intdigest(w.encode()) for w in WORD.findall(text.lower())), np.int64)
    return np.pad(found % BUCKETS, (0, max(0, WIDTHS[-1] - len(found))), constant_values=BUCKETS)


@dataclass
class Network:
    """`embedding` has a row for each bucket and one of zeros for padding; words never seen in training are zeros too."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray

    def answers(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter, and the position of its first word."""
        best = np.full(len(self.bias), -np.inf, np.float32)
        where = np.zeros(len(self.bias), np.int64)
        for begin in range(0, len(buckets) - WIDTHS[-1] + 1, STRETCH):
            x = self.embedding[buckets[begin : begin + STRETCH + WIDTHS[-1] - 1]]
            for k, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                n = len(x) - width + 1
                found = sum(x[o : o + n] @ weights[o] for o in range(width))
                at = found.argmax(axis=0)
                top, mine = found[at, range(FILTERS)], slice(k * FILTERS, (k + 1) * FILTERS)
                better = top > best[mine]
                best[mine] = np.where(better, top, best[mine])
                where[mine] = np.where(better, at + begin, where[mine])
        return best + self.bias, where

    def score(self, buckets: np.ndarray) -> float:
        answers, _ = self.answers(buckets)
        return float(_sigmoid(np.maximum(answers, 0) @ self.output[:-1] + self.output[-1]))

    def learn(self, buckets: np.ndarray, label: float, rate: float) -> None:
        """One step of gradient descent; only the words that gave the strongest answers change."""
        answers, where = self.answers(buckets)
        hidden = np.maximum(answers, 0)
        error = _sigmoid(hidden @ self.output[:-1] + self.output[-1]) - label
        back = error * self.output[:-1] * (answers > 0)
        self.output -= rate * error * np.append(hidden, 1)
        self.bias -= rate * back
        for j in np.flatnonzero(back):
            weights, column = self.filters[j // FILTERS], j % FILTERS
            for o in range(len(weights)):
                bucket = buckets[where[j] + o]
                word = self.embedding[bucket].copy()
                if word.any():
                    self.embedding[bucket] -= rate * back[j] * weights[o, :, column]
                weights[o, :, column] -= rate * back[j] * word


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> Network:
    """A network whose embeddings start with how much more often a word is in texts with label 1."""
    draw = np.random.default_rng(seed)
    seen = np.zeros((2, BUCKETS + 1), np.float32)
    for buckets, label in zip(texts, labels, strict=True):
        seen[int(label), np.unique(buckets)] += 1
    sizes = [max(1, (labels == k).sum()) for k in (0, 1)]
    balanced = [seen[k] * max(sizes) / sizes[k] + 10 for k in (0, 1)]
    embedding = draw.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32)
    embedding[:, 0] = np.log(balanced[1] / balanced[0])
    embedding[seen.sum(axis=0) < 3] = 0
    embedding[BUCKETS] = 0
    filters = [draw.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
    return Network(embedding, filters, np.zeros(FILTERS * len(WIDTHS), np.float32), np.append(np.full(FILTERS * len(WIDTHS), 0.1), -1.0))


def train(texts: list[np.ndarray], labels: np.ndarray) -> Network:
    network = new_network(texts, labels)
    draw = np.random.default_rng(1)
    for epoch in range(EPOCHS):
        for i in draw.permutation(len(texts)):
            network.learn(texts[i], labels[i], RATE / (1 + epoch))
    return network


def thresholds(scores: np.ndarray, labels: np.ndarray, languages: list[str | None]) -> dict[str, float]:
    """For each language the threshold with the best F1; the middle one of equals."""
    found = {}
    for language in {x for x in languages if x}:
        own = np.array([x == language for x in languages])
        s, y = scores[own], labels[own]
        if 0 < y.sum() < len(y):
            steps = np.arange(5, 100, 5) / 100
            f1 = [2 * (y[s >= t]).sum() / (y.sum() + (s >= t).sum()) for t in steps]
            found[language] = float(np.median(steps[np.array(f1) == max(f1)]))
    return found


def training_texts(docs: DataFrame, labels: DataFrame) -> list:
    """At most TEXTS_PER_CLASS rows of either label, chosen by a hash of their ids, as (text, lang, toxic)."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    some = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(TEXTS_PER_CLASS) for k in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", language.alias("lang")).join(chosen, "doc_id").orderBy("doc_id").select("text", "lang", "toxic").collect()


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, flagged): for each row how likely it is toxic, and whether that reaches its language's threshold.

    Learns from the rows of `labels` (doc_id, toxic); to hold some out, leave them out
    there. The score depends on the text alone. NULL and empty texts get the score of a
    text without words, and so does everything if no label is known. Each row is scored
    by itself, so repeated rows and NULL ids stay as they are.
    """
    rows = training_texts(docs, labels)
    texts, marks = [word_buckets(r["text"] or "") for r in rows], np.array([r["toxic"] for r in rows], np.float32)
    network = train(texts, marks)
    scores = np.array([network.score(t) for t in texts])
    limits = thresholds(scores, marks, [r["lang"] for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(word_buckets(t or "")) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], ["doc_id", "lang", "score"])

    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    scored = docs.select("doc_id", language.cast("string").alias("lang"), "text").mapInArrow(run, "doc_id long, lang string, score double")
    return scored.select("doc_id", "score", (F.col("score") >= _threshold(limits)).alias("flagged"))


def _threshold(limits: dict[str, float]) -> Column:
    value = F.lit(THRESHOLD)
    for language, limit in limits.items():
        value = F.when(F.col("lang") == language, limit).otherwise(value)
    return value
