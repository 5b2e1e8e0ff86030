"""The manifest, the resampling and the quality classifier on made-up documents, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtstat.llm import manifest, quality_classifier, queries, resampling, spans
from courtstat.llm.ranking import ranked

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, `rank` string, `size` int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random words with accents, digits and marks, empty and missing ones, one very long word."""
    draw = random.Random(3)
    letters = "abcDEé1ß字"
    word = lambda: "".join(draw.choice(letters) for _ in range(draw.randint(1, 4)))
    plain = [draw.choice([" ", "  ", "-", "\n"]).join(word() for _ in range(draw.choice([1, 2, 19, 20, 60]))) for _ in range(150)]
    return [*plain, None, "", "...", "x" * 5000 + " y", "A b\x00C", plain[0], "same word " * 30]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    languages = ["en", "en", "en", None, "fr", "é"]
    rows = [(i * 3 + 1, t, languages[i % 6] if i else "one", None if i % 9 == 0 else "web", None if i % 7 == 0 else len(t or ""), "r", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[3]), (2, texts[5]), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def plain_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the hashes, and for each its siblings on the way up as (before, after)."""
    paths: list[list[tuple[str, str]]] = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        runs = [level[i : i + 2] for i in range(0, len(level), 2)]
        for path, i in zip(paths, at, strict=True):
            run = runs[i // 2]
            path.append(("".join(run[: i % 2]), "".join(run[i % 2 + 1 :])))
        at = [i // 2 for i in at]
        level = [sha("".join(run)) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_manifest(spark, data_dir, monkeypatch, bits):
    monkeypatch.setattr(manifest, "LEAF_BITS", bits)
    monkeypatch.setattr(manifest, "GROUP_BITS", min(bits, 3))
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: sha("".join(map(told, (r["doc_id"], r["source"], r["lang"], None if r["n_chars"] is None else r["n_chars"] + more, r["text"]))))
    groups: dict = {}
    for r in sorted(spark.read.parquet(f"{data_dir}/documents.parquet").collect(), key=lambda r: r["doc_id"]):
        groups.setdefault(r["lang"], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf(r) for r in groups[g]]) for g in order}
    root, over = plain_tree([trees[g][0] for g in order])
    want = []
    for g, top in zip(order, over, strict=True):
        for r, path in zip(groups[g], trees[g][1], strict=True):
            changed = zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0
            fold = leaf(r, int(changed))
            for before, after in path + top:
                fold = sha(before + fold + after)
            want.append((r["doc_id"], leaf(r), trees[g][0], root, sha("".join(a + b for a, b in path + top)), fold, fold == root))
    got = queries.dataset_manifest(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert 0 < sum(r["verified"] for r in got) < len(got)


def test_manifest_of_odd_tables(spark):
    schema = "group string, key long, leaf string, item int"
    assert manifest.manifest(spark.createDataFrame([], schema)).count() == 0
    one = manifest.manifest(spark.createDataFrame([("a", 1, "00", 5)], schema)).first()
    assert (one["item"], one["leaf"], one["subroot"], one["root"], one["path"]) == (5, "00", "00", "00", [])
    rows = [(None, None, "03", 1), (None, 4, "02", 2), (None, 4, "01", 3), (None, 4, "01", 3)]
    got = manifest.manifest(spark.createDataFrame(rows, schema)).collect()
    assert {r["root"] for r in got} == {sha(sha("0301") + sha("0102"))}
    assert len(got) == 4


def test_row_numbers_over_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 3 == 0).alias("group"), F.xxhash64("id").alias("value"), F.lit("x").alias("part"))
    got = ranked(rows.repartition(7), "group", [F.desc("value")]).collect()
    for group in (True, False):
        own = sorted((r for r in got if r["group"] == group), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(len(own))) and {r["size"] for r in own} == {len(own)}
        assert [r["value"] for r in own] == sorted((r["value"] for r in own), reverse=True)


def test_crc_of_stretches():
    draw = np.random.default_rng(0)
    data = draw.integers(0, 256, 40_000, dtype=np.uint8)
    starts = draw.integers(0, 20_000, 400)
    ends = starts + draw.choice([1, 2, 3, 4, 5, 255, 256, 257, 259, 260, 512, 513, 20_000], 400)
    assert [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)] == spans.crc32s(data, starts, ends).tolist()


def plain_features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("size", [100, 1 << 20])
def test_resampling(spark, data_dir, monkeypatch, size):
    monkeypatch.setattr(spans, "BYTES_AT_ONCE", size)
    docs = [(r["doc_id"], *plain_features(r["text"])) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    corpus = Counter(b for _, _, f in docs for b in f)
    target = Counter(b for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect() for b in plain_features(r["text"])[1])
    n, m = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (n + 10_000) / ((corpus[b] + 1) * (m + 10_000))))
    want = {}
    for doc_id, _, found in docs:
        weight, h = sum(map(gain, found)), int(sha(f"42:{doc_id}")[:8], 16)
        want[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((-want[d][2], d) for d, words, _ in docs if words >= 20)
    for k, (_, doc_id) in enumerate(long[: len(long) * 5 // 100]):
        want[doc_id][3] = k + 1
    got = queries.target_like_documents(spark, data_dir).collect()
    assert {r["doc_id"]: list(r[1:]) for r in got} == want and len(got) == len(docs)
    assert max(r["rank"] or 0 for r in got) == len(long) * 5 // 100 > 1


def test_resampling_of_odd_tables(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert resampling.resampled(empty, empty).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (2, None)], schema)
    got = resampling.resampled(rows, empty, percent=50).collect()
    assert sorted((r["n_features"], r["rank"] or 0) for r in got) == [(0, 0), (87, 0), (87, 1)]


def test_quality_classifier_on_held_out_texts(spark):
    """Made-up good texts are mixed words; poor ones repeat a word, shout or are full of marks."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeioutnrs") for _ in range(draw.randint(1, 7)))
    good = lambda: " ".join(word() for _ in range(80)).capitalize() + "."
    poor = [lambda: (word() + " ") * 80, lambda: good().upper().replace(" ", "!! "), lambda: good().replace(" ", "%%% ")]
    rows = [(i, draw.choice(poor)() if i % 3 == 0 else good(), int(i % 3 != 0), "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, 1, "x"), (901, "", 1, "x"), (902, "b" * 100_000, 1, "x")], "doc_id long, text string, quality int, score string")
    labels = docs.where("doc_id < 600").select("doc_id", "quality")
    got = quality_classifier.quality_scores(docs.drop("quality"), labels).collect()
    assert len(got) == 903 and all(0 <= r["score"] <= 1 for r in got)
    held_out = [(r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in got if r["doc_id"] is not None and 600 <= r["doc_id"] < 900]
    assert np.mean(held_out) > 0.95


def test_quality_classifier_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality_classifier.quality_scores(docs, labels).collect()] == [0.5, 0.5]
    assert quality_classifier.quality_scores(docs.limit(0), labels).count() == 0


def test_pooling_does_not_depend_on_the_batch():
    vectors = np.random.default_rng(0).normal(size=(quality_classifier.WORDS, quality_classifier.SIZE)).astype(np.float32)
    texts = [b"one two, three", b"", b"four", b"!! !!"]
    alone = [quality_classifier.pooled(np.frombuffer(t, np.uint8), np.array([0, len(t)]), vectors)[0] for t in texts]
    together = quality_classifier.pooled(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), vectors)
    assert np.allclose(alone, together, atol=1e-5)
