"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

import corpus_pipeline


def test_clean_documents_come_through_whole_and_others_go(spark, tmp_path):
    """Made-up texts: 38 clean ones, a copy, a copy with another line break, symbol noise, and a benchmark leak."""
    from tokenizers import Tokenizer

    draw = random.Random(3)
    plain = [" ".join(draw.choices(["the", "river", "town", "was", "built", "old", "near", "by"], k=60)) for _ in range(38)]
    item = " ".join("".join(draw.choices("klmnop", k=5)) for _ in range(20))
    shared = "\nThe old town was near"
    texts = plain.copy()
    texts[1] += shared
    texts[2] += shared
    words = plain[4].split(" ")
    texts += [plain[3], " ".join(words[:30]) + "\n" + " ".join(words[30:])]
    texts += [t.replace(" ", "*** ") for t in plain[10:20]]
    texts += [plain[5] + " " + plain[6] + " " + item]
    leak = len(texts) - 1
    tables = {
        "documents": ([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, 0) for i in [*range(0, 38, 2), leak]], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    ids = defaultdict(list)
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r["start"]):
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    left = dict(enumerate(plain)) | {1: texts[1], 38: ""}
    assert dict(ids) == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in left.items()}
