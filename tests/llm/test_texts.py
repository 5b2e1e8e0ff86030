"""The text operators on small made-up documents, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtstat.llm import decontaminate, licences, lines, packing, passages, private_data, quality, simhash
from courtstat.llm.graph import components
from courtstat.llm.text import NO_ID

SCHEMA = "doc_id long, text string, kept string, `doc_key` string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, shared lines and passages, odd white space, empty and missing ones."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("aeioUtnrsé") for _ in range(draw.randint(1, 6)))
    passage = " ".join(word() for _ in range(70))
    found = [" ".join(word() for _ in range(draw.choice([3, 40, 200]))).replace(" a", "\n") for _ in range(60)]
    found += [found[3], found[4] + " end", f"{found[5]} {passage}", f"{passage} {found[6]}", "x y " * 40]
    found += [f"{t}\nThis Line is in many texts " for t in found[:5]] + ["", None, " \t\n", "one", "\n\n", "b" * 50_000]
    rows = [(i, t) for i, t in enumerate(found)]
    return [*rows, rows[0], (None, "no id\nthis line is in many texts"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "yes", "clash") for k, t in texts], SCHEMA)


def key_of(doc_id: int | None) -> int:
    return NO_ID if doc_id is None else doc_id


def test_line_removal(docs, texts):
    plain = lambda line: line.strip(" \t\n\v\f\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    owner: dict[str, int] = {}
    for doc_id, text in sorted(texts, key=lambda r: key_of(r[0])):
        for line in (text or "").split("\n"):
            owner.setdefault(plain(line), key_of(doc_id))
    want = []
    for doc_id, text in texts:
        old = (text or "").split("\n")
        new = [x for x in old if len(plain(x)) < 10 or owner[plain(x)] == key_of(doc_id)]
        want.append((key_of(doc_id), len(old), len(old) - len(new), "\n".join(new)))
    got = lines.drop_seen_lines(docs).select("doc_key", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(r["n_dropped"] for r in got) > 0


def test_runs_are_compacted_and_keep_the_first_owner(spark, docs):
    store = lines.LineRuns(lines.work_area(spark, "runs-test"))
    for batch in range(5):
        store = store.add(spark.createDataFrame([(1, 1, batch), (10 + batch, 1, batch)], "line_hash long, line_check int, owner long"))
    assert [r.level for r in store.runs] == [1, 0, 0]
    assert {r["line_hash"]: r["owner"] for r in store.read(spark).collect()} == {1: 0, **{10 + k: k for k in range(5)}}


def test_simhash_groups(docs, texts):
    prints = {(k, t): simhash.fingerprint((t or "").encode()) for k, t in texts}
    group = {key_of(k): key_of(k) for k, _ in texts}
    for _ in texts:
        for (a, _), p in prints.items():
            for (b, _), q in prints.items():
                if (p ^ q).bit_count() <= 2:
                    group[key_of(a)] = group[key_of(b)] = min(group[key_of(a)], group[key_of(b)])
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(texts)
    # Rows without an id share a key but not a text, so they are left to the check of the prints.
    assert all(key_of(r["component_id"]) == group[r["doc_id"]] for r in got if r["doc_id"] is not None)
    assert Counter(r["fingerprint"] for r in got) == Counter(f"{prints[r]:016x}" for r in texts)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() < docs.count()


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 45), (60, 60)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), 40: 40, 45: 40, 50: 40}


def test_word_statistics(spark, docs, texts):
    labels = spark.createDataFrame([(k, 1) for k in range(0, 60, 2)], "doc_id long, quality int")
    want = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)} if len(words) < 1000 else set()
        filled = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        want.append((key_of(doc_id), len(words), sum(map(len, words)), len(filled) - len(set(filled)), len(again)))
    found = quality.quality_rules(docs, labels)
    got = found.select("doc_key", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    good = quality.keep_good_documents(docs, labels)
    assert good.columns == docs.columns and good.count() == found.where("kept").count()
    assert quality.quality_rules(docs, labels.limit(0)).where("score != 0").count() == 0


def test_symbol_noise_is_rejected_and_plain_text_kept(spark):
    """Made-up noise: words with symbols attached."""
    draw = random.Random(3)
    plain = [" ".join(draw.choices(["the", "river", "town", "was", "built", "old", "near", "by"], k=60)) for _ in range(40)]
    noisy = [t.replace(" ", "*** ") for t in plain[:10]]
    docs = spark.createDataFrame(list(enumerate(plain + noisy)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 40, 2)], "doc_id long, quality int")
    got = quality.quality_rules(docs, labels).select("doc_key", (F.col("score") >= quality.THRESHOLD).alias("good")).collect()
    assert {r["doc_key"] for r in got if r["good"]} == set(range(40))


def test_benchmark_passages_with_changed_words(spark, docs):
    """Made-up items: one is quoted with changed words, one only in a phrase."""
    draw = random.Random(5)
    item = ["".join(draw.choices("klmnop", k=5)) for _ in range(20)]
    changed = [w if i not in (6, 14) else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Short one"), (3, None)], "item_id long, text string")
    rows = [(900, "before " + ", ".join(changed).upper() + " after"), (901, " ".join(item[:7]))]
    all_docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    got = decontaminate.benchmark_overlaps(all_docs, benchmark).collect()
    assert [(r["doc_key"], r["item_key"], r["score"], r["doc_start"]) for r in got] == [(900, 1, 10, 1)]
    assert decontaminate.drop_contaminated(all_docs, benchmark).count() == all_docs.count() - 1
    assert decontaminate.benchmark_overlaps(all_docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_with_changed_words(spark):
    """Made-up items of 11 to 19 words, quoted with one or two words replaced."""
    draw = random.Random(8)
    items = {n: ["".join(draw.choices("klmnop", k=6)) for _ in range(n)] for n in range(9, 20)}
    changes = lambda n: () if n < 11 else (n // 2,) if n < 15 else (n // 3, 2 * n // 3)
    quoted = {n: " ".join("other" if i in changes(n) else w for i, w in enumerate(item)) for n, item in items.items()}
    docs = spark.createDataFrame([(n, f"before {t} after") for n, t in quoted.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = decontaminate.benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_key"], r["item_key"]) for r in got} == {(n, n) for n in items}


def test_benchmark_items_shorter_than_a_seed(spark):
    """Made-up items of 4 to 8 words; the shortest says nothing, and a changed word makes another text of it."""
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(4, 9)}
    rows = [(n, f"so {' '.join(item)}, and") for n, item in items.items()] + [(20, " ".join(items[6][:3] + ["other"] + items[6][4:]))]
    benchmark = spark.createDataFrame([(n, " ".join(item).upper()) for n, item in items.items()], "item_id long, text string")
    got = decontaminate.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, got)) == [(n, n, n, 1, 0) for n in range(5, 9)]


def test_rows_without_id_are_dropped_one_by_one(spark):
    """Made-up texts: one row without an id is a copy, or holds a benchmark item; the others are unrelated."""
    draw = random.Random(9)
    a, b, c = (" ".join("".join(draw.choices("klmnop", k=6)) for _ in range(40)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (None, a), (None, b), (None, c)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.drop_near_duplicates(docs).collect()} == {(1, a), (None, b), (None, c)}
    benchmark = spark.createDataFrame([(1, b)], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {(1, a), (None, a), (None, c)}


def test_shared_passages(docs, texts):
    holders = defaultdict(set)
    for doc_id, text in texts:
        words = (text or "").lower().split()
        for i in range(len(words) - 49):
            holders[tuple(words[i : i + 50])].add(key_of(doc_id))
    want = {k for found in holders.values() if len(found) > 1 for k in found}
    got = passages.shared_passages(docs).collect()
    assert {k for r in got for k in (r["doc_id"], r["other_id"])} == want and want
    assert all(r["n_words"] >= 50 and r["similarity"] >= 0.8 for r in got)


def test_changed_passages_are_nearly_always_found(spark):
    """Made-up passages of 60 words, each in two texts, once with one word changed; and a phrase that every text has."""
    draw = random.Random(11)
    some = lambda n: [f"{draw.getrandbits(40):x}" for _ in range(n)]
    phrase, rows = some(20), []
    for i in range(150):
        passage = some(60)
        changed = [*passage[: (k := draw.randrange(60))], "changed", *passage[k + 1 :]]
        rows += [(2 * i, " ".join(some(9) + phrase + passage + some(30))), (2 * i + 1, " ".join(some(40) + changed + phrase + some(5)))]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {r["doc_id"] // 2 for r in got if r["doc_id"] // 2 == r["other_id"] // 2}
    assert len(pairs) >= 0.9 * 150
    assert all(r["doc_id"] // 2 == r["other_id"] // 2 for r in got)


def test_equal_passages_among_changed_copies(spark):
    """Made-up families of four: the first and last text have two words replaced, the two between are equal."""
    draw, rows = random.Random(11), []
    for family in range(0, 300, 10):
        text = ["".join(draw.choices("klmnop", k=6)) for _ in range(50)]
        changed = [w if i not in (16, 33) else "other" for i, w in enumerate(text)]
        rows += [(family + k, " ".join(t)) for k, t in ((1, changed), (5, text), (6, text), (9, changed))]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {k for r in got for k in (r["doc_id"], r["other_id"])} == {k for k, _ in rows}


def test_changed_passages_that_the_first_texts_lack(spark):
    """Made-up families of four: the first two texts have 40 words of a passage each, the others all 60, once with one changed."""
    draw, rows = random.Random(5), []
    some = lambda n: [f"{draw.getrandbits(40):x}" for _ in range(n)]
    for family in range(0, 1000, 10):
        passage = some(60)
        changed = [*passage[: (k := draw.randrange(15, 45))], "changed", *passage[k + 1 :]]
        rows += [(family + i, " ".join(some(30) + t + some(30))) for i, t in enumerate((passage[:40], passage[20:], passage, changed))]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(r["doc_id"], r["other_id"]) for r in got if r["doc_id"] < r["other_id"]}
    assert pairs <= {(family + 2, family + 3) for family in range(0, 1000, 10)}
    assert len(pairs) >= 90


def test_added_words_in_passages_that_the_first_texts_lack(spark):
    """Made-up families as above, but the last text has two words more inside the passage."""
    draw = random.Random(12)
    some, rows = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)], []
    for family in range(0, 400, 4):
        passage = some(60)
        longer = [*passage[: (k := draw.randrange(15, 45))], "two", "more", *passage[k:]]
        rows += [(family + i, " ".join(some(30) + t + some(30))) for i, t in enumerate((passage[:40], passage[20:], passage, longer))]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in got if r.doc_id % 4 == 3}) >= 90


def test_a_common_phrase_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up texts that have 40 words in common and no passage: at most 22 short frames each, where all pairs would be 19,900."""
    draw = random.Random(11)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    phrase = some(40)
    rows = [(i, " ".join(some(60) + phrase + some(60))) for i in range(200)]
    pairs, compared = [], passages.compared

    def counted(docs, meetings):
        pairs.append(meetings.select("doc_key", "other_key").distinct().count())
        return compared(docs, meetings)

    monkeypatch.setattr(passages, "compared", counted)
    assert passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert 0 < pairs[-1] <= 22 * len(rows)


def test_compact_windows():
    draw = np.random.default_rng(0)
    for _ in range(100):
        values = draw.permutation(int(draw.integers(1, 50))).astype(np.uint64) + np.uint64(1)
        values[draw.random(len(values)) < 0.05] = 0
        width, want = int(draw.integers(1, 12)), set()
        for at, value in enumerate(values):
            first = last = at
            while value and first and values[first - 1] > value:
                first -= 1
            while value and last + 1 < len(values) and values[last + 1] > value:
                last += 1
            if value and last - first + 1 >= width:
                want.add((at, first, last))
        assert set(passages.compact_windows(values, width)) == want


RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_private_data(spark):
    """Made-up addresses, numbers and tokens."""
    token = hashlib.sha1(b"made up").hexdigest()
    found = [
        "a@b.c+d@e.f x@y.z. é q@r.st",
        "1.2.3.4.5.6.7.8 300.1.1.1 +49 (30) 123-45678)) +1 22",
        "4111 1111 1111 1111, 4111 1111 1111 1112",
        *(f'word{i} token = "{token}" rest' for i in range(20)),
        *(f"the item-number-20{i}-of-the-list is here" for i in range(20)),
        "1" * 30_000, "a@b" * 3000, "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id int, text string")
    spans = private_data.listed(F.col("spans")).alias("spans")
    got = {r["doc_id"]: r["spans"].split(",") for r in private_data.private_spans(docs).select("doc_id", spans).collect()}
    for i, text in enumerate(found):
        small = lambda kind, m: kind != "ip" or max(map(int, m.split("."))) < 256
        enough = lambda kind, m: kind != "phone" or 10 <= len(re.sub("[^0-9]", "", m)) <= 15
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in RULES.items() for m in re.finditer(p, text or "") if small(k, m[0]) and enough(k, m[0])]
        assert sorted(s for s in got[i] if s.split(":")[0] in RULES) == sorted(want)
    assert got[2] == ["card:0:19"]
    assert all(any(s.startswith("secret") for s in got[i]) == (3 <= i < 23) for i in got)


def test_licences():
    text = 'Intro.\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in\ncompliance with the License.\nReleased under the MIT License.'
    got = licences.match_rules(licences.known_sentences(text))
    assert [x[0] for x in got] == ["Apache-2.0", "MIT"] and text[got[1][1] : got[1][2]] == "Released under the MIT License."
    assert licences.match_rules(licences.known_sentences("A license is needed to drive.")) == []


def test_wrapped_licence_notices():
    gnu = """This {what} is free software{a} you can redistribute it and/or modify
it under the terms of the GNU {name}General Public License as published by
the Free Software Foundation{b} either version {version} of the License, or
(at your option) any later version.

This {what} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {name}General Public License for more details."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    names = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    epl = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/

More text."""
    notices = {
        "GPL-3.0-or-later": gnu.format(what="program", a=":", b=",", name="", version="3"),
        "GPL-2.0-or-later": gnu.format(what="program", a=";", b=";", name="", version="2"),
        "LGPL-2.1-or-later": gnu.format(what="library", a=";", b=";", name="Lesser ", version="2.1"),
        "AGPL-3.0-or-later": gnu.format(what="program", a=":", b=",", name="Affero ", version="3"),
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + names,
        "EPL-2.0": epl,
    }
    for licence, text in notices.items():
        for written in (text, "# " + text.replace("\n", "\n# ").replace("\n# \n", "\n\n")):
            assert [x[0] for x in licences.match_rules(licences.known_sentences(written))] == [licence]
    assert all(licences.plain(s) == s for s in licences.SENTENCES.values())


def test_packing_gives_back_every_id(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs).collect()
    ids, ends = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    for r in sorted(rows, key=lambda r: r["start"]):
        if r["doc_id"] not in (None, 0):
            ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert all(n == 4096 or n.bit_count() == 1 for n in ends.values())
    assert dict(ids) == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in texts if k}


def test_packing_keeps_all_limits():
    draw, limits = random.Random(2), packing.Limits(64, 4, 30)
    sizes = [(n, draw.randint(0, n)) for n in (draw.randint(1, 150) for _ in range(1500))]
    pieces = (packing.Piece(i, 0, memoryview(bytes(4 * n)), n, prompt) for i, (n, prompt) in enumerate(sizes))
    packed = list(packing.pack_pieces(pieces, limits))
    assert sum(p.length for s in packed for p in s) == sum(n for n, _ in sizes)
    for s in packed:
        assert all(sum(x) <= y for x, y in zip(zip(*(p.needs() for p in s)), (64, 4, 30)))


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for found in (
        lines.drop_seen_lines(none), simhash.simhash_groups(none), quality.quality_rules(none, labels),
        decontaminate.benchmark_overlaps(none, items), passages.shared_passages(none), private_data.private_spans(none),
        licences.licences(none), packing.pack_documents(none),
    ):
        assert found.count() == 0


STATED = {
    "# SPDX-License-Identifier: MIT": ["MIT"],
    "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0-or-later"],
    "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
    "Distributed under the Apache License 2.0. Enjoy.": ["Apache-2.0"],
    "The code is released under the terms of the GNU General Public License v3.": ["GPL-3.0-only"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n": ["Apache-2.0"],
    "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\n Copyright (C) 1991": ["LGPL-2.1-only"],
    "The licence fee is due. You need a license to fish. Available under the counter.": [],
}


@pytest.mark.parametrize("text", STATED)
def test_usual_licence_statements(text):
    assert [x[0] for x in licences.match_rules(licences.known_sentences(text))] == STATED[text]


def test_runs_that_overlap_personal_data_are_no_candidates(spark):
    """Made-up runs of letters and digits; those inside an address or next to a number of a card or phone are not looked at."""
    pieces = ["abcdefghijklmnop1@mail.org", "tokenabcdefghij123", "+49 170 1234567", "key_4111111111111111_abcdefgh", "x9x9x9x9x9x9x9x9x9", "10.0.0.1", "a1b2c3d4e5f6a7b8c9"]
    text = " and ".join(pieces * 3)
    rows = spark.createDataFrame([(text,)], "text string").withColumn("known", private_data.rule_spans(F.col("text")))
    row = rows.select("known", private_data.candidates(F.col("text"), F.col("known")).alias("found"), private_data.matches(F.col("text"), "secret").alias("all")).first()
    want = [c for c in row["all"] if not any(s["start"] < c["end"] and c["start"] < s["end"] for s in row["known"])]
    assert row["found"] == want and [c["value"] for c in want] == [pieces[1], pieces[4], pieces[6]] * 3


def test_time_grows_with_the_length_of_a_text(spark):
    """Made-up texts with 100,000 private spans, lines or licences each end in seconds; squares of these would not."""
    schema, n = "doc_id long, text string", 50_000
    mails = spark.createDataFrame([(1, " ".join(f"user{i}@mail{i}.org key=abcdef{i:010d}XYZ" for i in range(n)))], schema)
    log = spark.createDataFrame([(k, "\n".join(f"line number {i}" for i in range(k * n, (k + 2) * n))) for k in (0, 1)], schema)
    begin = time.monotonic()
    assert private_data.private_spans(mails).select(F.size("spans")).first()[0] == 2 * n
    assert {r["n_dropped"] for r in lines.drop_seen_lines(log).select("n_dropped").collect()} == {0, n}
    assert len(licences.match_rules(licences.known_sentences("Licensed under the MIT License.\n" * 2 * n))) == 2 * n
    assert time.monotonic() - begin < 90
