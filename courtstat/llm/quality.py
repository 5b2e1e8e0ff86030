"""Quality rules: word statistics of each text, and how much it reads like trusted text.

The second rule compares two multinomials over hashed n-grams: of trusted documents
and of the whole corpus. A text's score is the mean log ratio of its n-grams, so it
doesn't depend on length. Every text below the threshold is rejected; nothing is drawn
at random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstat.llm.ranking import stored
from courtstat.llm.text import let, packed, words

BUCKETS = 8192
MAX_BROADCAST_IDS = 2_000_000
#: Trusted text is taken to have so many more n-grams, spread as in the whole corpus.
PRIOR_NGRAMS = 100
THRESHOLD = -0.2
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


def mean_log_ratio(hashes: Column, ratios: Column) -> Column:
    """The mean over a text's tokens of the log ratios of each and of its pair with the one before; 0 without any."""
    none = F.xxhash64(F.lit(""))

    def mean(hashes: Column) -> Column:
        before = lambda i: F.coalesce(F.get(hashes, i - 1), none)
        both = F.transform(hashes, lambda h, i: F.get(ratios, bucket(h)) + F.get(ratios, bucket(before(i), h)))
        return F.aggregate(both, F.lit(0.0), lambda a, b: a + b) / F.greatest(F.size(hashes), F.lit(1))

    return let(hashes, mean)


def repeated_words(hashes: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words, given by their hashes, lie in a window of so many words that the text has more than once."""
    def covered(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window)))
        )
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(let(in_order(w), among)))

    def in_order(w: Column) -> Column:
        return F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def among(s: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(s, at)["h"] == x["h"], F.lit(False))
        again = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(again, lambda x: x["i"])), widths)

    def widths(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(window)), F.lit(window)))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    return let(hashes, lambda h: F.when(F.size(h) > window, covered(h)).otherwise(0)).cast("long")


def word_statistics(docs: DataFrame, ratios: Column) -> DataFrame:
    """packed() documents with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and score."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("words", words(F.col("text")))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("tokens", F.transform(tokens(F.col("text")), lambda t: F.xxhash64(t)))
        .select(
            "row",
            "doc_key",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("hashes")).alias("n_repeat_words"),
            mean_log_ratio(F.col("tokens"), ratios).alias("score"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def tokens(text: Column) -> Column:
    """The lower-cased words and punctuation runs of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))


def bucket(*parts: Column) -> Column:
    """The bucket of an n-gram, given the hashes of its tokens: the lowest bits, as BUCKETS is a power of two."""
    return F.xxhash64(*parts).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def log_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """For each bucket, log of its share in trusted text over its share in all text; zeros without trusted text.

    All documents are counted. Trusted are those with the quality label 1. Up to
    MAX_BROADCAST_IDS of their ids are sent to every executor; more are joined by shuffle.
    """
    known = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_key"))
    trusted = stored(known.distinct().withColumn("trusted", F.lit(1)), "trusted")
    if trusted.count() <= MAX_BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    token_list = docs.select("doc_key", tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    earlier = F.concat(F.array(F.lit("")), F.slice("tokens", F.lit(1), F.size("tokens") - 1))
    neighbours = F.arrays_zip(earlier.alias("last"), F.col("tokens").alias("token"))
    counts = (
        token_list.join(trusted, "doc_key", "left")
        .select("trusted", F.inline(neighbours))
        .select("trusted", F.xxhash64("last").alias("a"), F.xxhash64("token").alias("b"))
        .select("trusted", F.explode(F.array(bucket(F.col("b")), bucket(F.col("a"), F.col("b")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.count("trusted").alias("trusted"))
        .collect()
    )
    n_all, n_trusted = (sum(r[k] for r in counts) for k in ("all", "trusted"))
    ratios = [0.0] * BUCKETS
    if n_trusted:
        for r in counts:
            raw = r["all"] / n_all
            target = (r["trusted"] + PRIOR_NGRAMS * raw) / (n_trusted + PRIOR_NGRAMS)
            ratios[r["bucket"]] = math.log(target / raw)
    return ratios


def quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents with their statistics, `score` and the verdict `kept`; all input columns are in the struct `row`.

    NULL, empty and blank texts have no words, fail the word rule and score 0.
    Each row is judged by itself, so repeated rows and NULL ids stay as they are. An
    empty table gives none.
    """
    docs = packed(docs)
    table = ",".join(f"{x:.4f}" for x in log_ratios(docs, labels))
    ratios = F.split(F.lit(table), ",").cast("array<double>")
    return word_statistics(docs, ratios).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, all columns kept."""
    return quality_rules(docs, labels).where("kept").select("row.*")
