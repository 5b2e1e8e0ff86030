"""Passages that documents share, word for word or nearly so.

A text is a row of overlapping five-word shingles. Under one hash function, all stretches
of the text with the same smallest hash form a compact window: from just after the last
smaller hash on the left to just before the next smaller one on the right. A Cartesian
tree over the hashes gives these windows, about two for each shortest passage length.
Texts that share a passage have windows with the same smallest hash around it, under most
hash functions if the passage was changed a little.

A common phrase alone can be the smallest hash of many texts. So windows are brought
together in classes that also agree on the shingles next to it, on one side or the
other. The first document of a class stands for it, and the others are compared with that
one, shingle by shingle, where their windows lie. Windows without a passage after that
are looked through once more for equal stretches of the shortest length. For changed
passages, they and the others of their classes are brought together again where two short
stretches agree, one on each side of a gap. One document stands for all that agree, a
different one for each pair of stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstat.llm.ranking import stored
from courtstat.llm.text import NO_ID, id_key, words

SHINGLE_WORDS = 5
SHORTEST_PASSAGE = 50
FEWEST_SHINGLES = SHORTEST_PASSAGE - SHINGLE_WORDS + 1
LEAST_SIMILARITY = 0.8
#: Texts this similar share at least this part of each one's shingles, if both have as many.
SHARED_PART = 2 * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)
HASHES = 2
#: So many shingles from the smallest hash on must agree, to the left or to the right.
NEXT_SHINGLES = 10
#: Documents are compared so many shingles around the smallest hash of a window; other windows cover longer passages.
REACH = 2 * FEWEST_SHINGLES
CLOSE = 32
BLOCK = 5
#: Where the two blocks of a frame start, counted from the smallest hash, and whether only windows that are alone give it.
#: Long frames reach over a changed word, and one word may have been added or left out there. Short ones lie beside any
#: change, as some 20 shingles in a row always agree; moved by up to two shingles, they fit those of the other text.
LONG, SHORT = 7, 2
MOVES = {LONG: [(0, 0), (-1, 0), (1, 0), (0, -1), (0, 1)], SHORT: [(m, m) for m in (0, -2, -1, 1, 2)]}
FRAME_STARTS, FRAME_ENDS, FRAME_ALONE = np.array(
    [(BLOCK * k + a, BLOCK * (k + n) + b, (a, b) != (0, 0)) for n in MOVES for a, b in MOVES[n] for k in range(-9, 8 - n)]
).T
WORDS_AT_ONCE = 1_000_000
POSITION_BITS = 28

WINDOWS = "class long, doc_key long, at int, first int, last int"
FRAMES = "frame long, doc_key long, first int, last int, alone boolean"
PASSAGES = "doc_key long, start int, n_words int, other_key long, other_start int, similarity double"
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text_words: list[bytes]) -> np.ndarray:
    """Hashes of the shingles of a text's words; none if it has fewer words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, text_words), "<u8", len(text_words))
    n = len(text_words) - SHINGLE_WORDS + 1
    if n <= 0:
        return hashes[:0]
    return _combined(hashes, SHINGLE_WORDS)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def compact_windows(values: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(at, first, last) of each compact window of at least `width` values, both ends included.

    `values` are distinct but for zeros, which separate texts. Only values that are the
    smallest of some stretch of `width` can have such a window, and so can only those
    that end one; the tree is built over these.
    """
    if len(values) < width:
        return []
    least, span = values, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = np.flatnonzero(np.isin(values, least[np.append(True, least[1:] != least[:-1])]) | (values == 0))
    found, open_at, open_value = [], [-1], [-1]
    for at, value in zip([*place.tolist(), len(values)], [*values[place].tolist(), 0], strict=True):
        while open_value[-1] > value:
            smallest = open_at.pop()
            open_value.pop()
            if at - open_at[-1] - 1 >= width:
                found.append((smallest, open_at[-1] + 1, at - 1))
        open_at.append(at)
        open_value.append(value)
    return found


def _combined(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each stretch of `width` hashes, made from two shorter stretches that cover it."""
    found, span = hashes, 1
    while span < width <= len(hashes):
        step = min(span, width - span)
        found = _mixed(found[:-step]) + found[step:]
        span += step
    return _mixed(found) if width <= len(hashes) else hashes[:0]


def _batch(signatures: np.ndarray, keys: np.ndarray, *places: np.ndarray) -> pa.RecordBatch:
    columns = [signatures.view(np.int64), keys, *(p.astype(np.int32) for p in places)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in WINDOWS.split(", ")])


def _window_rows(keys: list[int], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The windows of several texts, laid end to end with a zero before each."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    joined = np.concatenate([x for t in texts for x in (np.zeros(1, np.uint64), t)])
    position = np.arange(len(joined), dtype=np.uint64)
    near = _combined(joined, NEXT_SHINGLES)
    places = []
    for k in range(HASHES):
        signature = _mixed(joined + np.uint64((2 * k + 1) * int(ODD) % 2**64))
        values = (signature >> np.uint64(POSITION_BITS + 1) << np.uint64(POSITION_BITS)) | position
        values[starts[:-1]] = 0
        places += [at for at, _, _ in compact_windows(values, FEWEST_SHINGLES)]
    at = np.unique(np.array(places, np.int64))
    text = np.searchsorted(starts, at, "right") - 1
    begin, end = starts[text] + 1, starts[text + 1]
    first, last = np.maximum(at - REACH, begin) - begin, np.minimum(at + REACH, end - 1) - begin
    for side, start in enumerate((at - NEXT_SHINGLES + 1, at)):
        whole = np.flatnonzero((start >= begin) & (start + NEXT_SHINGLES <= end))
        classes = near[start[whole]] + np.uint64(side)
        # A class that comes again a few words on, as in a text of one word, is covered by its first window.
        block = (text[whole] << 32 | (at - begin)[whole] // CLOSE).astype(np.uint64)
        whole, classes = (x[np.unique(_mixed(classes) + _mixed(block), return_index=True)[1]] for x in (whole, classes))
        yield _batch(classes, np.array(keys, np.int64)[text[whole]], (at - begin)[whole], first[whole], last[whole])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = shingles(text.lower().split())
            if len(found) > SHORTEST_PASSAGE - SHINGLE_WORDS:
                keys.append(key)
                texts.append(found)
                size += len(found)
            if size >= WORDS_AT_ONCE:
                yield from _window_rows(keys, texts)
                keys, texts, size = [], [], 0
    if texts:
        yield from _window_rows(keys, texts)


def common_passages(a: np.ndarray, b: np.ndarray, order: np.ndarray) -> list[tuple[int, int, int, float]]:
    """(start in a, shingles, start in b, similarity) of the passages that two texts share.

    Runs of shingles that b has too are joined over gaps as long as enough of the whole
    are shared. The similarity is that of the two sets of shingles. `order` sorts b.
    """
    at = np.searchsorted(b, a, sorter=order)
    where = order[np.minimum(at, len(b) - 1)]
    shared = b[where] == a
    edges = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]])))
    runs = edges.reshape(-1, 2).tolist()
    joined: list[list[list[int]]] = []
    for run in runs:
        length = run[1] - joined[-1][0][0] if joined else 0
        if joined and sum(e - s for s, e in [*joined[-1], run]) >= SHARED_PART * length:
            joined[-1].append(run)
        else:
            joined.append([run])
    found = []
    for group in joined:
        whole = _passage(a, b, where, group)
        found += whole or [p for run in group for p in _passage(a, b, where, [run])]
    return found


def _passage(a: np.ndarray, b: np.ndarray, where: np.ndarray, runs: list[list[int]]) -> list[tuple[int, int, int, float]]:
    """The passage from the first run to the last, if it is long and similar enough."""
    start, end = runs[0][0], runs[-1][1]
    if end - start <= SHORTEST_PASSAGE - SHINGLE_WORDS:
        return []
    inside = np.concatenate([np.arange(*run) for run in runs])
    shifts = where[inside] - inside
    if len(runs) == 1 and (shifts == shifts[0]).all():
        return [(start, end - start, start + int(shifts[0]), 1.0)]
    mine, found = np.unique(a[start:end]), []
    for shift in {int(np.median(shifts)), int(shifts[0])}:
        other = max(0, start + shift)
        theirs = np.unique(b[other : max(other, end + shift)])
        both = len(np.intersect1d(mine, theirs, assume_unique=True))
        found.append((both / (len(mine) + len(theirs) - both), start, end - start, other))
    similarity, *place = max(found)
    return [(*place, similarity)] if similarity >= LEAST_SIMILARITY else []


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in PASSAGES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64()]
    for batch in batches:
        rows, last, other_words, b, order = [], None, [], None, None
        for key, text, begin, other, other_text, other_begin in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if other_text != last:
                last, other_words, b = other_text, other_text.lower().split(), None
            own_words = text.lower().split()
            if own_words == other_words and len(own_words) >= SHORTEST_PASSAGE:
                rows.append((key, begin, len(own_words), other, other_begin, 1.0))
                continue
            if b is None:
                b = shingles(other_words)
                order = np.argsort(b, kind="stable")
            if len(b):
                for start, n, at, similarity in common_passages(shingles(own_words), b, order):
                    rows.append((key, begin + start, n + SHINGLE_WORDS - 1, other, other_begin + at, similarity))
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of the shortest passage length inside the windows of (doc_key, text, windows), as classes of their own.

    A stretch that a text has several times is given where it first is.
    """
    for batch in batches:
        for key, text, windows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = _combined(shingles(text.lower().split()), FEWEST_SHINGLES)
            inside = np.zeros(len(found) + 1, np.int64)
            for w in windows:
                inside[min(w["first"], len(found))] += 1
                inside[min(max(w["first"], w["last"] - FEWEST_SHINGLES + 2), len(found))] -= 1
            at = np.flatnonzero(np.cumsum(inside)[:-1])
            at = at[np.unique(found[at], return_index=True)[1]]
            yield _batch(found[at], np.full(len(at), key, np.int64), at, at, at + FEWEST_SHINGLES - 1)


def _frame_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frames around the windows of (doc_key, text, windows), as in FRAMES: two blocks with a gap between, hashed together.

    Texts that share a changed passage have a frame in common over or beside the change. A
    frame that a text has several times is one row, from its first window to its last.
    """
    names = [f.split()[0] for f in FRAMES.split(", ")]
    for batch in batches:
        for key, text, windows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            blocks = _combined(shingles(text.lower().split()), BLOCK)
            at, first, last, alone = (np.array([w[c] for w in windows], np.int64) for c in ("at", "first", "last", "alone"))
            left, right = at[:, None] + FRAME_STARTS, at[:, None] + FRAME_ENDS
            w, k = np.nonzero((left >= 0) & (right < len(blocks)) & (alone[:, None] >= FRAME_ALONE))
            signature = _mixed(_mixed(blocks[left[w, k]]) + blocks[right[w, k]])
            order = np.argsort(signature, kind="stable")
            signature, w = signature[order], w[order]
            start = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[: len(signature)])
            if len(start):
                columns = [signature[start].view(np.int64), np.full(len(start), key, np.int64)]
                columns += [np.minimum.reduceat(first[w], start).astype(np.int32), np.maximum.reduceat(last[w], start).astype(np.int32)]
                columns += [np.maximum.reduceat(alone[w], start).astype(bool)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def met(windows: DataFrame) -> DataFrame:
    """The windows in classes of several documents, each with where the first of these has it: other_key, other_first, other_last."""
    place = F.struct("doc_key", "first", "last")
    classes = windows.groupBy("class").agg(F.min(place).alias("other"), F.max("doc_key").alias("high")).where("other.doc_key < high")
    others = [F.col(f"other.{c}").alias(f"other_{c.removeprefix('doc_')}") for c in ("doc_key", "first", "last")]
    return windows.join(classes, "class").select(*windows.columns, *others)


def _cut(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of `ranges` (doc_key, first, last, ...) with the words from the first shingle to the last as `text`."""
    stretch = F.slice(words(F.col("text")), F.col("first") + 1, F.col("last") - F.col("first") + SHINGLE_WORDS)
    text = F.array_join(stretch, " ").cast("binary").alias("text")
    return docs.join(ranges, "doc_key").select(*(c for c in ranges.columns), text)


def compared(docs: DataFrame, meetings: DataFrame) -> DataFrame:
    """The passages, as in PASSAGES, that documents share with those they meet."""
    pairs = stored(
        meetings.where("doc_key != other_key")
        .groupBy("doc_key", "other_key")
        .agg(*(f(c).alias(c) for f, c in ((F.min, "first"), (F.max, "last"), (F.min, "other_first"), (F.max, "other_last")))),
        "pairs",
    )
    firsts = pairs.groupBy(F.col("other_key").alias("doc_key")).agg(F.min("other_first").alias("first"), F.max("other_last").alias("last"))
    others = _cut(docs, firsts).select(F.col("doc_key").alias("other_key"), F.col("text").alias("other_text"), F.col("first").alias("other_first"))
    both = _cut(docs, pairs.select("doc_key", "first", "last", "other_key")).join(others, "other_key")
    columns = ["doc_key", "text", "first", "other_key", "other_text", "other_first"]
    return stored(both.select(*columns).mapInArrow(_compare, PASSAGES), "passages")


def _unmatched(meetings: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_key, windows): all windows of those classes that have one outside every passage found, which is `alone`."""
    mine = found.select("doc_key", "start", "n_words")
    theirs = found.select(F.col("other_key").alias("doc_key"), F.col("other_start").alias("start"), "n_words")
    places = mine.unionByName(theirs).distinct().select(F.col("doc_key").alias("of"), "start", (F.col("start") + F.col("n_words") - SHINGLE_WORDS).alias("end"))
    common = F.least("last", "end") - F.greatest("first", "start") + 1
    inside = (F.col("doc_key") == F.col("of")) & (common >= FEWEST_SHINGLES)
    window = ["class", "doc_key", "at", "first", "last"]
    alone = stored(meetings.join(places, inside, "left_anti").select(*window).distinct(), "alone")
    rest = meetings.select(*window).join(alone.select("class").distinct(), "class", "left_semi")
    marked = rest.join(alone.withColumn("alone", F.lit(True)), window, "left").withColumn("alone", F.coalesce("alone", F.lit(False)))
    return marked.groupBy("doc_key").agg(F.collect_set(F.struct("class", "at", "first", "last", "alone")).alias("windows"))


def alike(frames: DataFrame) -> DataFrame:
    """Pairs of documents that have a frame in common, one of them alone with it, in the columns of `met`.

    One document stands for all that have a frame, so there are no more pairs than
    frames. It is another one for each frame: two texts that share a passage share
    several frames, and a third that lacks the passage does not stand for all of these.
    """
    place = F.struct(F.xxhash64("frame", "doc_key"), "doc_key", "first", "last", "alone")
    shared = frames.groupBy("frame").agg(F.min(place).alias("other"), F.min("doc_key").alias("low"), F.max("doc_key").alias("high")).where("low < high")
    pairs = frames.join(shared, "frame").where("doc_key != other.doc_key AND (alone OR other.alone)")
    one, other = F.struct("doc_key", "first", "last"), F.struct("other.doc_key", "other.first", "other.last")
    pairs = pairs.select(F.greatest(one, other).alias("one"), F.least(one, other).alias("other"))
    names = [F.col(f"other.{c}").alias(f"other_{c.removeprefix('doc_')}") for c in ("doc_key", "first", "last")]
    return pairs.select("one.*", *names)


def equal_passages(stretches: DataFrame) -> DataFrame:
    """The passages, as in PASSAGES, that follow from equal stretches: neighbours at the same distance are one."""
    shift = (F.col("other_first") - F.col("first")).alias("shift")
    pairs = met(stretches).where("doc_key != other_key").select("doc_key", "other_key", "first", shift)
    along = Window.partitionBy("doc_key", "other_key", "shift").orderBy("first")
    passage = F.col("first") - F.row_number().over(along)
    n_words = F.max("first") - F.min("first") + SHORTEST_PASSAGE
    return (
        pairs.withColumn("passage", passage)
        .groupBy("doc_key", "other_key", "shift", "passage")
        .agg(F.min("first").alias("start"), n_words.cast("int").alias("n_words"))
        .select("doc_key", "start", "n_words", "other_key", (F.col("start") + F.col("shift")).alias("other_start"), F.lit(1.0).alias("similarity"))
    )


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_words, other_id, other_start, similarity): the passages of each document that others hold too.

    Starts count words. A passage has at least SHORTEST_PASSAGE words, and the five-word
    shingles of its two places have a similarity of at least LEAST_SIMILARITY. Each place
    is listed once, with one other document that has it; following these links leads to
    all that share it. Rows without an id and repeated rows of an id are one document,
    which may have several texts. NULL, empty and shorter texts share nothing, and an
    empty table gives no rows. Equal passages are always found, changed ones nearly always.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(id_key().alias("doc_key"), text.alias("text"))
    windows = stored(docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(_windows, WINDOWS), "windows")
    meetings = stored(met(windows), "meetings")
    found = compared(docs, meetings)
    rest = stored(docs.join(_unmatched(meetings, found), "doc_key").select("doc_key", "text", "windows"), "rest")
    texts = rest.withColumn("text", F.col("text").cast("binary"))
    equal = equal_passages(stored(texts.mapInArrow(_stretch_rows, WINDOWS), "stretches"))
    found = found.unionByName(equal).unionByName(compared(rest, alike(stored(texts.mapInArrow(_frame_rows, FRAMES), "frames"))))
    back = found.select(
        F.col("other_key").alias("doc_key"), F.col("other_start").alias("start"), "n_words", F.col("doc_key").alias("other_key"), F.col("start").alias("other_start"), "similarity"
    )
    partner = F.min(F.struct("other_key", "other_start", "similarity")).alias("with")
    places = found.unionByName(back).groupBy("doc_key", "start", "n_words").agg(partner)
    ids = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return places.select(
        ids("doc_key").alias("doc_id"), "start", "n_words", ids("with.other_key").alias("other_id"), "with.other_start", "with.similarity"
    )
