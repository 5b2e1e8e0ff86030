"""Finding benchmark items in training documents, also where single words were changed.

Each seed mask selects six words within nine and ignores the others, so a changed word
in an ignored place doesn't matter. The hashes of the selected words of all benchmark
positions are joined with those of all document positions. Around each hit the item
and the document are laid over each other and compared word by word.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstat.llm.ranking import stored
from courtstat.llm.text import id_key, packed, row_key

#: Offsets of the words that count. Either mask alone finds any two changed words in fifteen.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 1, 4, 6, 7, 8))
LEAST_SCORE = 10
COST_OF_CHANGE = 4
#: So many changed words in so many are allowed where an item is compared as a whole.
CHANGES, CHANGES_IN = 2, 15
#: Items shorter than a seed are looked for word for word. Fewer words than these occur by chance.
FEWEST_WORDS = 5
SEED_WORDS = max(m[-1] for m in MASKS) + 1
PART_WORDS = 256
BLOCK_WORDS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(hashes: Column) -> Column:
    """(pos, seed) for every position and mask that fit in the text."""
    def at(i: Column) -> list[Column]:
        return [F.xxhash64(F.lit(k), *(F.get(hashes, i + o) for o in mask)) for k, mask in enumerate(MASKS)]

    last = F.size(hashes) - SEED_WORDS
    positions = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda i: F.struct(i.alias("pos"), F.array(*at(i)).alias("seeds")))


def best_run(same: Column) -> Column:
    """The score of the best run in a list of comparisons.

    An equal word counts 1 and a changed one -COST_OF_CHANGE, so in any run that
    scores above zero, more than four in five words are equal.
    """
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(a: Column, equal: Column) -> Column:
        now = F.greatest(a["now"] + F.when(equal, 1).otherwise(-COST_OF_CHANGE), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(a["best"], now).alias("best"))

    return F.aggregate(same, start, step, lambda a: a["best"])


def item_parts(benchmark: DataFrame) -> DataFrame:
    """(item_key, part_start, item): the items' word hashes; items over PART_WORDS words in overlapping parts."""
    overlap = 2 * LEAST_SCORE
    hashes = benchmark.select(id_key("item_id").alias("item_key"), word_hashes(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - overlap, F.lit(0)), F.lit(PART_WORDS - overlap))
    return hashes.select("item_key", "words", F.explode(starts).alias("part_start")).select(
        "item_key", "part_start", F.slice("words", F.col("part_start") + 1, F.lit(PART_WORDS)).alias("item")
    )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_key, item_key, score, doc_start, item_start): one row per document and item that share a passage.

    `score` is the best run of words that agree. It is at least LEAST_SCORE, or else the
    whole item is there with at most CHANGES in CHANGES_IN words changed, as short items
    can't reach that score. Items of FEWEST_WORDS words or more, but fewer than a seed
    spans, must be there word for word; still shorter ones match nothing. The starts are word positions of the compared stretch. Case and punctuation don't count. Repeated
    rows of an id are one document or item. NULL, empty and shorter texts match
    nothing, and neither does anything with an empty table.

    The benchmark is broadcast, in blocks of about BLOCK_WORDS words if it has more.
    """
    parts = item_parts(benchmark)
    n_words = parts.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = max(1, math.ceil(n_words / BLOCK_WORDS))
    found = [_overlaps(docs, parts.where(F.pmod(F.xxhash64("item_key", "part_start"), F.lit(blocks)) == k)) for k in range(blocks)]
    all_found = reduce(DataFrame.unionByName, [*found, *short_item_overlaps(docs, parts)])
    best = F.max(F.struct("score", "doc_start", "item_start")).alias("best")
    return all_found.groupBy("doc_key", "item_key").agg(best).select("doc_key", "item_key", "best.*")


def short_item_overlaps(docs: DataFrame, parts: DataFrame) -> list[DataFrame]:
    """The same for items of FEWEST_WORDS words or more that are shorter than a seed, one table for each length that occurs."""
    short = parts.where(F.size("item").between(FEWEST_WORDS, SEED_WORDS - 1)).select("item_key", F.size("item").alias("n"), F.xxhash64("item").alias("whole"))
    lengths = [r["n"] for r in short.select("n").distinct().collect()]
    if not lengths:
        return []
    short = stored(short, "short-items")

    def of_length(n: int) -> DataFrame:
        texts = docs.select(id_key().alias("doc_key"), word_hashes(F.col("text")).alias("words")).where(F.size("words") >= n)
        stretches = F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda i: F.xxhash64(F.slice("words", i + 1, n)))
        places = texts.select("doc_key", F.posexplode(stretches).alias("doc_start", "whole"))
        hits = places.join(short.where(F.col("n") == n), "whole")
        return hits.select("doc_key", "item_key", F.lit(n).alias("score"), "doc_start", F.lit(0).alias("item_start"))

    return [of_length(n) for n in lengths]


def _overlaps(docs: DataFrame, parts: DataFrame) -> DataFrame:
    known = (
        parts.select("item_key", "part_start", "item", F.inline(seeds(F.col("item"))))
        .select("item_key", "part_start", F.col("pos").alias("item_pos"), F.explode("seeds").alias("seed"))
    )
    hits = (
        docs.select(id_key().alias("doc_key"), word_hashes(F.col("text")).alias("words"))
        .select("doc_key", "words", F.inline(seeds(F.col("words"))))
        .select("doc_key", "words", "pos", F.explode("seeds").alias("seed"))
        .join(F.broadcast(known), "seed")
        .join(F.broadcast(parts), ["item_key", "part_start"])
    )
    shift = F.col("pos") - F.col("item_pos")
    aligned = hits.select(
        "doc_key",
        "item_key",
        "item",
        F.greatest(-shift, F.lit(0)).alias("skip"),
        F.greatest(shift, F.lit(0)).alias("doc_start"),
        F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.size("item")).alias("stretch"),
        "part_start",
    )
    same = F.transform("stretch", lambda w, i: F.coalesce(w == F.get("item", i + F.col("skip")), F.lit(False)))
    changed = F.size("item") - F.size(F.filter("same", lambda equal: equal))
    whole = changed * CHANGES_IN <= F.size("item") * CHANGES
    return (
        aligned.withColumn("same", same)
        .select("*", best_run(F.col("same")).alias("score"), whole.alias("whole"))
        .where((F.col("score") >= LEAST_SCORE) | F.col("whole"))
        .select("doc_key", "item_key", "score", "doc_start", (F.col("part_start") + F.col("skip")).alias("item_start"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept. Rows without an id are judged by their texts."""
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    leaked = benchmark_overlaps(keyed, benchmark).select("doc_key").distinct()
    rows = packed(docs).withColumn("doc_key", row_key(F.col("row.doc_id"), F.col("text")))
    return rows.join(leaked, "doc_key", "left_anti").select("row.*")
