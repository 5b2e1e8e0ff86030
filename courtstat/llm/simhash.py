"""Near-duplicate documents by SimHash fingerprints and a multi-index over their segments.

A fingerprint has two segments of 32 bits. Each fingerprint is entered under every
value at most one bit away in one segment, with the other segment as it is: 65
entries. Two fingerprints share an entry exactly when they differ in at most two
bits, and at most 65 fingerprints can share one. So the members of an entry are
linked to its smallest one, and no group of copies is ever expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstat.llm.graph import components
from courtstat.llm.text import NO_ID, id_key, packed, row_key
from courtstat.sources.tables import checkpointed

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 2


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if more than half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)]
    if len(words) > shingle_words:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_key, print): one row per document row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_key", "print"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(id_key().alias("doc_key"), text.alias("text")).mapInArrow(run, "doc_key long, print long")


def links(prints: DataFrame) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints at most two bits apart, directly or by a third."""
    near = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    entries = prints.select(
        "print",
        F.explode(F.array_append(F.transform(near, lambda bit: F.col("print").bitwiseXOR(bit)), F.col("print"))).alias("entry"),
    )
    first = entries.withColumn("first", F.min("print").over(Window.partitionBy("entry")))
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("first")))
    return first.where(apart.between(1, MOST_BITS)).select(F.col("print").alias("src"), F.col("first").alias("dst")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per document row.

    `fingerprint` is written as 16 hexadecimal digits. `component_id` is the smallest
    doc_id that can be reached over fingerprints at most two bits apart. NULL and
    empty texts have the fingerprint zero and are linked like any other. A row
    without doc_id keeps it NULL and never names a group that has an id.
    """
    per_doc = checkpointed(fingerprints(docs, shingle_words))
    ids = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return _groups(per_doc).select(
        ids("doc_key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), ids("component").alias("component_id")
    )


def _groups(per_doc: DataFrame) -> DataFrame:
    """(doc_key, print, component) of the rows of (doc_key, print)."""
    prints = checkpointed(per_doc.groupBy("print").agg(F.min("doc_key").alias("least")))
    roots = components(links(prints))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    component = rooted.groupBy("root").agg(F.min("least").alias("component"))
    labelled = rooted.join(component, "root").select("print", "component")
    return per_doc.join(labelled, "print")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, all columns kept, with one of each group of near copies: the one with the smallest id.

    Repeated rows of the same id are one document and stay together.
    Rows without an id are one document only if their texts are equal.
    """
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    per_doc = checkpointed(fingerprints(keyed, shingle_words))
    copies = _groups(per_doc).where("doc_key != component").select("doc_key").distinct()
    rows = packed(docs).withColumn("doc_key", row_key(F.col("row.doc_id"), F.col("text")))
    return rows.join(copies, "doc_key", "left_anti").select("row.*")
