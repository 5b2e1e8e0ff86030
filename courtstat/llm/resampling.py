"""Drawing the documents that read most like a target text, by importance resampling.

Texts are bags of hashed runs of one to three words. A bucket's gain compares its share
in the target with its share in the corpus; a document weighs the sum of its gains.
Gumbel noise that depends only on the id turns the highest sums into a draw without
replacement in proportion to the weights. The buckets are CRC-32 values, computed for
all runs of a batch of texts at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstat.llm.ranking import ranked, stored
from courtstat.llm.spans import crc32s, runs, text_groups

BUCKETS = 10_000
LONGEST_RUN = 3
FEWEST_WORDS = 20
PERCENT = 5
SEED = 42
SPACE = 0x20

#: Each byte as part of a word: letters in lower case, digits and all of UTF-8 beyond ASCII; others are 0.
LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b >= 128) for b in range(256)], np.uint8)


def run_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every run of words in the texts `data[bounds[i]:bounds[i + 1]]`, and the words of each text."""
    letters = LETTERS[data]
    starts, ends, text = runs((letters != 0).view(np.uint8), bounds)
    sizes = ends - starts
    # The words again, now with one space between them, so that every run of words is one stretch.
    to = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), SPACE, np.uint8)
    joined[np.repeat(to - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())] = letters[letters != 0]
    found = []
    for more in range(min(LONGEST_RUN, len(text))):
        first = np.flatnonzero(text[: len(text) - more] == text[more:])
        found.append((text[first], crc32s(joined, to[first], (to + sizes)[first + more]) % BUCKETS))
    texts, buckets = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (zip(*found) if found else ((), ())))
    return texts, buckets, np.bincount(text, minlength=len(bounds) - 1)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words all texts together have in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data, bounds in text_groups(batch.column(0)):
                total += np.bincount(run_buckets(data, bounds)[1], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "bucket int, n long")
    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket the log of its share in the target over its share in the corpus, in thousandths, rounded down.

    Every bucket is taken to have one run more than it has.
    """
    n_corpus, n_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * n_corpus / ((s + 1) * n_target))) for s, t in zip(map(float, corpus), map(float, target), strict=True)],
        np.int64,
    )


def weighed(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the sum of the gains of each document's runs of words."""
    shared = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs), bucket_counts(target)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((3, 0), np.int64)]
            for data, bounds in text_groups(batch.column(1)):
                text, bucket, n_words = run_buckets(data, bounds)
                n = len(n_words)
                weights = np.bincount(text, shared.value[bucket], n).astype(np.int64)
                found.append(np.stack([n_words, np.bincount(text, minlength=n), weights]))
            columns = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): one row per document row; `rank` numbers the drawn ones from 1.

    Drawn are `percent` of the documents with at least FEWEST_WORDS words, those with
    the highest scores; of equals, those with smaller ids. NULL and empty texts weigh 0
    and are never drawn. Rows without an id share one noise value and come last among
    equals. An empty target gives every bucket the share it has by chance.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))
    scored = weighed(docs, target).select("*", score.alias("score"), (F.col("n_words") >= FEWEST_WORDS).alias("enough"))
    placed = ranked(stored(scored, "weights"), "enough", [F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = F.col("enough") & (F.col("rank") < F.floor(F.col("size") * percent / 100))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank") + 1).alias("rank"))
