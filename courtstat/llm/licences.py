"""Licences named or quoted in documents, recognised sentence by sentence.

Every sentence is brought to a plain form and looked up among known licence sentences.
What remains of a text is a short sequence of sentence identifiers, in which each
licence's rule looks for its own identifiers in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences in plain form by identifier: lower case, words and version numbers only, cut where _END cuts.
SENTENCES = {
    "apache-named": "licensed under the apache license version 2.0",
    "apache-grant": "licensed under the apache license version 2.0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-see": "see the license for the specific language governing permissions and limitations under the license",
    "mit-named": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "gpl3-named": "this work is licensed under the gnu general public license version 3",
    "gpl2-named": "this work is licensed under the gnu general public license version 2",
    "gnu-free": "this program is free software",
    "gnu-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gnu-even": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl2.1-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2.1 of the license or at your option any later version",
    "lgpl3-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "agpl3-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "later-2": "either version 2 of the license or at your option any later version",
    "later-2.1": "either version 2.1 of the license or at your option any later version",
    "later-3": "either version 3 of the license or at your option any later version",
    "epl2": "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0 which is available at https www eclipse org legal epl 2.0",
    "epl2-with": "this program and the accompanying materials are made available under the terms of the eclipse public license v 2.0 which accompanies this distribution and is available at https www eclipse org legal epl 2.0",
    "epl1-with": "this program and the accompanying materials are made available under the terms of the eclipse public license v 1.0 which accompanies this distribution and is available at http www eclipse org legal epl v 10 html",
    "cc-by": "licensed under cc by 4.0",
    "cc-by-sa": "licensed under cc by sa 4.0",
    "cc-by-nc": "licensed under cc by nc 4.0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "mpl-named": "this source code form is subject to the terms of the mozilla public license v. 2.0",
}

#: GNU licences that allow later versions, and the identifiers of their terms: one sentence, or two if a semicolon parts them.
GNU = tuple(
    (f"{name}-{version}{'' if '.' in version else '.0'}-or-later", terms)
    for name, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3"))
    for terms in ((f"{name.lower()}{version}-terms",), (f"{name.lower()}-terms", f"later-{version}"))
)

#: Names in running text by licence, without the words "license" and "version".
NAMES = {
    "MIT": ("mit",),
    "ISC": ("isc",),
    "Unlicense": ("unlicense",),
    "Apache-2.0": ("apache 2.0", "apache software 2.0"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd"),
    "MPL-2.0": ("mozilla public 2.0", "mpl 2.0"),
    "EPL-2.0": ("eclipse public 2.0", "epl 2.0"),
    "GPL-2.0-only": ("gnu general public 2", "gnu gpl 2", "gpl 2", "gpl 2.0"),
    "GPL-3.0-only": ("gnu general public 3", "gnu gpl 3", "gpl 3", "gpl 3.0"),
    "GPL-2.0-or-later": ("gnu general public 2 or later", "gpl 2 or later", "gpl 2.0 or later"),
    "GPL-3.0-or-later": ("gnu general public 3 or later", "gpl 3 or later", "gpl 3.0 or later"),
    "LGPL-2.1-only": ("gnu lesser general public 2.1", "lgpl 2.1"),
    "LGPL-3.0-only": ("gnu lesser general public 3", "lgpl 3", "lgpl 3.0"),
    "AGPL-3.0-only": ("gnu affero general public 3", "agpl 3", "agpl 3.0"),
    "CC0-1.0": ("cc 0 1.0", "cc 0 1.0 universal", "creative commons zero 1.0 universal"),
    "CC-BY-4.0": ("cc by 4.0", "creative commons attribution 4.0 international"),
    "CC-BY-SA-4.0": ("cc by sa 4.0", "creative commons attribution sharealike 4.0 international"),
    "CC-BY-NC-4.0": ("cc by nc 4.0", "creative commons attribution noncommercial 4.0 international"),
    "CC-BY-ND-4.0": ("cc by nd 4.0", "creative commons attribution noderivatives 4.0 international"),
}

#: The first two lines of licence texts that begin with a title and a version.
HEADS = {
    "Apache-2.0": ("apache license", "version 2.0 january 2004"),
    "GPL-2.0-only": ("gnu general public license", "version 2 june 1991"),
    "GPL-3.0-only": ("gnu general public license", "version 3 29 june 2007"),
    "LGPL-2.1-only": ("gnu lesser general public license", "version 2.1 february 1999"),
    "LGPL-3.0-only": ("gnu lesser general public license", "version 3 29 june 2007"),
    "AGPL-3.0-only": ("gnu affero general public license", "version 3 19 november 2007"),
}

#: Licences and the identifiers that state them, in order; other sentences may lie between. Longer rules come first.
RULES = (
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy", "apache-as-is", "apache-see")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    *((licence, ("gnu-free", *terms, "gnu-hope", "gnu-even")) for licence, terms in GNU),
    *GNU,
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-named",)),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-only", ("gpl3-named",)),
    ("GPL-2.0-only", ("gpl2-named",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("MPL-2.0", ("mpl-named",)),
    ("EPL-2.0", ("epl2",)),
    ("EPL-2.0", ("epl2-with",)),
    ("EPL-1.0", ("epl1-with",)),
    ("Unlicense", ("unlicense",)),
    *HEADS.items(),
    *((licence, (licence,)) for licence in NAMES),
)

#: A rule's sentences may be at most so many known sentences apart.
FURTHEST = 3
SCHEMA = "doc_id long, licences array<struct<licence:string,start:int,end:int>>"

#: Sentences stand for their identifiers, heads for themselves, and names for their licence.
_IDENTIFIER = {text: name for name, text in SENTENCES.items()} | {line: line for head in HEADS.values() for line in head}
_LICENCE = {name: licence for licence, names in NAMES.items() for name in names}
#: The name in "licensed under ..." and the like, and after an SPDX mark.
_NAMED = re.compile(
    r"(?:(?:this|the|our|all) [a-z ]{1,60}(?:is|are) )?(?:made )?(?:licensed|released|distributed|published|available) under (?:the terms of )?(?:the |an? )?"
    r"(?P<name>.+?)(?: see .*)?|spdx license identifier (?P<spdx>.+)"
)
_NO_NAME = re.compile(r"\b(?:license|licence|version|v|the)\b ?")
#: Words that differ between copies of a sentence, and what known sentences have instead.
_VARIANTS = (
    (re.compile(r"^this (?:file|library|software) is (?=free software$|distributed in the hope)"), "this program is "),
    (re.compile(r"^neither the names? of .* may be used to endorse"), "neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
)
_WORD = re.compile(r"[a-z]+(?:\.(?= [0-9]))?|[0-9]+(?:\.[0-9]+)*")
#: What every known sentence has; a text without any of these needs no look at its sentences.
_HINT = re.compile("licen|permi|redistribut|warrant|copyright|free software|free and unencumbered|under .*(?:gpl|cc|mpl|epl)|version [0-9.]+, [0-9a-z]", re.IGNORECASE)
#: A sentence ends at a mark before white space, a colon or semicolon, or an empty line; lines are wrapped.
_END = re.compile(r"(?<!\bv)(?<!Identifier)[.;:!?](?=[\s\"')*#$%&!]|$)|\n\s*\n")
_LINE_END = re.compile(r"(?=\n)")
_LETTER = re.compile("[A-Za-z]")


def plain(sentence: str) -> str:
    found = " ".join(_WORD.findall(sentence.lower()))
    for variant, usual in _VARIANTS:
        found = variant.sub(usual, found)
    return found


def identifier(sentence: str) -> str | None:
    """What a sentence says about licences: the identifier of a known one, or the licence that it names."""
    found = plain(sentence)
    if found in _IDENTIFIER:
        return _IDENTIFIER[found]
    named = _NAMED.fullmatch(found)
    return _LICENCE.get(_NO_NAME.sub("", named["name"] or named["spdx"]).removesuffix(" only").strip()) if named else None


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of the known sentences of a text, in order. Wrapped and single lines are both tried."""
    found = {}
    if _HINT.search(text):
        for ends in (_END, _LINE_END):
            start = 0
            for end in [*(m.end() for m in ends.finditer(text)), len(text)]:
                if _HINT.search(text, start, end) and (name := identifier(text[start:end])):
                    found.setdefault((name, _LETTER.search(text, start).start()), end)
                start = end
    return sorted(((name, start, end) for (name, start), end in found.items()), key=lambda x: x[1:])


def match_rules(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """(licence, start, end) for every rule that finds its identifiers; each sentence counts for one rule."""
    places: dict[str, list[int]] = {}
    for i, (name, _, _) in enumerate(sentences):
        places.setdefault(name, []).append(i)
    taken, found = set(), []
    for licence, wanted in RULES:
        for first in places.get(wanted[0], ()):
            used = _in_order(sentences, taken, first, wanted)
            if used:
                found.append((licence, sentences[first][1], sentences[used[-1]][2]))
                taken.update(used)
    return sorted(found, key=lambda x: x[1:])


def _in_order(sentences: list[tuple[str, int, int]], taken: set[int], first: int, wanted: tuple[str, ...]) -> list[int]:
    """The positions of the wanted identifiers from `first` on, none of them taken and each close to the last; or nothing."""
    used: list[int] = []
    at = first
    while at < len(sentences) and len(used) < len(wanted) and (not used or at - used[-1] <= FURTHEST):
        if at not in taken and sentences[at][0] == wanted[len(used)]:
            used.append(at)
        elif not used:
            return []
        at += 1
    return used if len(used) == len(wanted) else []


def licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences): for each row the licences it states, with start and end in code points.

    NULL and empty texts state none. Each row stands for itself, so repeated rows and
    NULL ids stay as they are. An empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [match_rules(known_sentences(t or "")) for t in batch.column(1).to_pylist()]
            rows = pa.array([[dict(zip(("licence", "start", "end"), x, strict=True)) for x in f] for f in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "licences"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)
