"""Quality scores from word vectors made by random indexing and a small network.

Every hashed word has a fixed sparse vector of ones and minus ones. A word's own vector
is the sum of those of its neighbours over the whole corpus, so words used alike have
like vectors. A document is described by the mean and spread of its words' vectors and by how much
they change from word to word. A network with one hidden layer, trained in numpy on a
bounded sample of labelled documents, turns that into a probability; its temperature is
set on documents left out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstat.llm.spans import crc32s, runs, text_groups

WORDS = 1 << 14
SIZE = 32
ONES = 4
NEIGHBOURS = 2
ROWS_AT_ONCE = 256
#: At most so many labelled documents of either label are used for training.
TEXTS_PER_CLASS = 4000
HIDDEN = 24
EPOCHS = 60
BATCH = 64
RATE = 0.003
THRESHOLD = 0.3

#: The kind of each byte: 1 for those of words, 2 for punctuation, 0 for white space and control characters.
KINDS = np.array([1 if b >= 128 or chr(b).isalnum() else 2 * (b > 32) for b in range(256)], np.uint8)


def index_vectors(seed: int = 0) -> np.ndarray:
    """A row for each hashed word, with ONES entries of 1 or -1 and zeros elsewhere."""
    draw = np.random.default_rng(seed)
    found = np.zeros((WORDS, SIZE), np.int32)
    places = draw.random((WORDS, SIZE)).argsort(axis=1)[:, :ONES]
    np.put_along_axis(found, places, draw.choice(np.array([-1, 1], np.int32), (WORDS, ONES)), axis=1)
    return found


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) of the texts `data[bounds[i]:bounds[i + 1]]`: runs of letters and digits or of punctuation, hashed."""
    starts, ends, text = runs(KINDS[data], bounds)
    return text, (crc32s(data, starts, ends) % WORDS).astype(np.int64) if len(text) else text


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A row for each hashed word: how its neighbours in all documents differ from those of the average word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((WORDS, SIZE + 1), np.int64)
        for batch in batches:
            for data, bounds in text_groups(batch.column(0)):
                text, word = words(data, bounds)
                near = np.zeros((len(word), SIZE), np.int32)
                for step in range(1, NEIGHBOURS + 1):
                    same = (text[step:] == text[:-step])[:, None]
                    near[step:] += index[word[:-step]] * same
                    near[:-step] += index[word[step:]] * same
                for k in range(SIZE):
                    total[:, k] += np.bincount(word, near[:, k], WORDS).astype(np.int64)
                total[:, SIZE] += np.bincount(word, minlength=WORDS)
        yield from _parts({k: total[k : k + ROWS_AT_ONCE] for k in range(0, WORDS, ROWS_AT_ONCE) if total[k : k + ROWS_AT_ONCE].any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[first] = sums.get(first, 0) + np.frombuffer(part, np.int64).reshape(-1, SIZE + 1)
        yield from _parts(sums)

    schema = "first int, sums binary"
    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, schema)
    total = np.zeros((WORDS, SIZE + 1))
    for first, part in counted.repartition("first").mapInArrow(add, schema).collect():
        total[first : first + ROWS_AT_ONCE] = np.frombuffer(part, np.int64).reshape(-1, SIZE + 1)
    n = total[:, SIZE:]
    vectors = total[:, :SIZE] / np.maximum(n, 1) - total[:, :SIZE].sum(axis=0) / max(n.sum(), 1)
    vectors[n[:, 0] == 0] = 0
    return (vectors / max(vectors.std(), 1e-9)).astype(np.float32)


def _parts(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for first, part in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["first", "sums"])


def pooled(data: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean and spread of its words' vectors, their mean change from word to word, and its length."""
    text, word = words(data, bounds)
    n = np.bincount(text, minlength=len(bounds) - 1)
    found = np.zeros((len(n), 3 * SIZE + 1), np.float32)
    some = np.flatnonzero(n)
    if len(some):
        own, first, count = vectors[word], np.searchsorted(text, some), n[some, None]
        change = np.abs(np.diff(own, axis=0, prepend=own[:1]))
        change[first] = 0
        mean = np.add.reduceat(own, first, axis=0, dtype=np.float64) / count
        square = np.add.reduceat(own * own, first, axis=0, dtype=np.float64) / count
        spread = np.sqrt(np.maximum(square - mean * mean, 0))
        changed = np.add.reduceat(change, first, axis=0, dtype=np.float64) / np.maximum(count - 1, 1)
        found[some] = np.concatenate([mean, spread, changed, np.log1p(count)], axis=1)
    return found


@dataclass
class Network:
    """Inputs are brought to mean 0 and spread 1; `temperature` divides the answer before it becomes a probability."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def answers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, hidden values and log odds."""
        inputs = np.clip((x - self.mean) / self.spread, -8, 8)
        hidden = np.tanh(inputs @ self.weights[0] + self.weights[1])
        return inputs, hidden, hidden @ self.weights[2] + self.weights[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _chance(self.answers(x)[2] / self.temperature)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(x: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """A network for the rows of x and their labels. Every fifth row only sets the temperature."""
    draw = np.random.default_rng(seed)
    kept_back = np.arange(len(x)) % 5 == 4
    own, y = x[~kept_back], labels[~kept_back]
    sizes = [x.shape[1] if len(x) else 3 * SIZE + 1, HIDDEN]
    start = [draw.normal(0, sizes[0] ** -0.5, sizes), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    if not len(own):
        return Network(np.zeros(sizes[0]), np.ones(sizes[0]), [w * 0 for w in start])
    network = Network(own.mean(axis=0), own.std(axis=0) + 1e-3, start)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in start]
    steps = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(own))
        for some in np.array_split(order, -(-len(order) // BATCH)):
            inputs, hidden, odds = network.answers(own[some])
            error = (_chance(odds) - y[some]) / len(some)
            back = np.outer(error, network.weights[2]) * (1 - hidden**2)
            slopes = [inputs.T @ back + 1e-4 * network.weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            steps += 1
            for weight, (m, v), slope in zip(network.weights, moments, slopes, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weight -= RATE * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    if kept_back.any():
        odds, y = network.answers(x[kept_back])[2], labels[kept_back]
        loss = lambda t: -np.log(np.where(y == 1, _chance(odds / t), 1 - _chance(odds / t)) + 1e-12).mean()
        network.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return network


def _per_text(docs: DataFrame, columns: str, values) -> DataFrame:
    """doc_id and what `values(bytes, bounds)` gives for each text, as (doc_id, <columns>)."""
    schema = f"doc_id long, {columns}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for group in text_groups(batch.column(1)) for x in values(*group)]
            kind = pa.list_(pa.float32()) if "array" in columns else pa.float64()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", columns.split()[0]])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): for each row how likely its text is of good quality.

    Learns from the rows of `labels` (doc_id, quality); to hold some out, leave them out
    there. The score depends on the text alone. NULL and empty texts get the score of a
    text without words; without any label everything scores 0.5. Each row is scored by
    itself, so repeated rows and NULL ids stay as they are. An empty table gives none.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "quality").dropDuplicates(["doc_id"])
    some = [known.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_CLASS) for k in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    texts = docs.select("doc_id", "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    described = _per_text(texts, "x array<float>", lambda data, bounds: list(pooled(data, bounds, vectors.value)))
    rows = described.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("x", "quality").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, 3 * SIZE + 1)
    network = docs.sparkSession.sparkContext.broadcast(train(x, np.array([r["quality"] for r in rows], float)))
    return _per_text(docs, "score double", lambda data, bounds: network.value.score(pooled(data, bounds, vectors.value)))
