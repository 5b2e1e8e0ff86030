"""Packing tokenised documents into training sequences under several limits at once.

Each sequence has room for so many tokens, segments (pieces of documents) and
loss-bearing tokens. The next piece for an open sequence is the one whose needs
point most in the direction of the room that is left: the largest dot product of
the two vectors, each in shares of its limit. A gap that no whole document fits
is closed with a part of one, so only the segment and loss limits cause padding.

Every task packs the documents it reads, so nothing is shuffled. What is left at
the end of a task goes into sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

END_OF_DOCUMENT = 2
CACHED_PIECES = 1_200_000
POOL = 1024
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Piece:
    """`ids` of one document from `start` on; the first `prompt` ids of the document bear no loss."""

    doc_id: int | None
    start: int
    ids: memoryview
    doc_tokens: int
    prompt: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.prompt))

    def needs(self) -> tuple[int, int, int]:
        return self.length, 1, self.loss(self.length)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc_id, self.start, self.ids[: 4 * length], self.doc_tokens, self.prompt)
        return head, Piece(self.doc_id, self.start + length, self.ids[4 * length :], self.doc_tokens, self.prompt)


#: How the tokenizer splits a lower-cased text of Latin letters, digits and marks, and what such a text consists of.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ž]+|[0-9²³¹¼½¾]|[^\sa-zªµºß-öø-ž0-9²³¹¼½¾]+")
OTHER = re.compile(r"[^\t\n\r -;=-~¡-įı-ž‐-‧‰-⁞€]")


class PieceIds(dict):
    """Token ids by piece of text, as little-endian 32-bit integers.

    The tokenizer drops white space and never joins pieces, so a text's ids are those
    of its pieces in a row. Most pieces recur; each is encoded once. Texts with other
    characters, whose lower or composed form needs more rules, go to the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        as_bytes = piece if piece.isascii() else self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)[0][0]
        self[piece] = found = _binary([t.id for t in self.tokenizer.model.tokenize(as_bytes)])
        return found

    def encode(self, text: str) -> bytes:
        if OTHER.search(text):
            return _binary(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, PIECES.findall(text.lower())))


def _binary(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def piece_ids(path: str) -> PieceIds:
    """The ids that a Python worker has collected, kept for its later tasks."""
    return PieceIds(path)


def pack_pieces(pieces: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences as lists of pieces in order. Holds at most POOL pieces shorter than a sequence."""
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pool: list[Piece] = []
    for piece in pieces:
        while piece.length >= limits.tokens and piece.loss(limits.tokens) <= limits.loss_tokens:
            whole, piece = piece.cut(limits.tokens)
            yield [whole]
        if piece.length:
            pool.append(piece)
        if len(pool) >= POOL:
            yield from _fill(pool, room, POOL // 2)
    yield from _fill(pool, room, 0)


def _fill(pool: list[Piece], room: np.ndarray, keep: int) -> Iterator[list[Piece]]:
    """Fills sequences from the pool until at most `keep` pieces are left in it."""
    needs = np.array([p.needs() for p in pool], float).reshape(-1, 3) / room
    while len(pool) > keep:
        left, sequence = np.ones(3), []
        while pool and (left * room).round().min() >= 1:
            score = np.where((needs <= left + 1e-9).all(axis=1), needs @ left, -1.0)
            best = int(score.argmax())
            if score[best] < 0:
                best = int(needs[:, 0].argmax())
                piece, rest = pool[best].cut(_fitting(pool[best], (left * room).round()))
                pool[best], needs[best] = rest, np.array(rest.needs()) / room
            else:
                piece = pool[best]
                pool[best], needs[best] = pool[-1], needs[-1]
                pool.pop()
                needs = needs[:-1]
            sequence.append(piece)
            left = left - np.array(piece.needs()) / room
        if pool or sum(p.length for p in sequence) == room[0]:
            yield sequence
        else:
            yield from _powers_of_two(sequence)


def _fitting(piece: Piece, left: np.ndarray) -> int:
    """The longest head of a piece that fits; at least one id, since there is room for one of each kind."""
    unpaid = max(0, piece.prompt - piece.start)
    return int(min(left[0], piece.length, unpaid + left[2]))


def _powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    total = sum(p.length for p in sequence)
    rest = sequence[::-1]
    for size in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
        part = []
        while size:
            piece = rest.pop()
            if piece.length > size:
                piece, after = piece.cut(size)
                rest.append(after)
            size -= piece.length
            part.append(piece)
        yield part


def _packer(tokenizer: str, limits: Limits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder, end = piece_ids(tokenizer), END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            for doc_id, text, prompt in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                head = encoder.encode(prompt or "")
                ids = memoryview(head + encoder.encode(text or "") + end)
                yield Piece(doc_id, 0, ids, len(ids) // 4, len(head) // 4)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        for sequence in pack_pieces(pieces(batches), limits):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, p.length, p.doc_tokens, sequence_id, offset, bytes(p.ids)))
                offset += p.length
            sequence_id += 1
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return pack


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(), prompt: str | None = None
) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, and its ids as binary.

    `ids` are unsigned little-endian 32-bit integers. A document's ids are those of
    its text and one end mark. `prompt` names a column with text to put before each
    text, for instruction data: its ids bear no loss. `tokenizer` is a path that all
    executors can read, by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    NULL and empty texts are documents with the end mark alone. Rows are packed one
    by one, so repeated rows and NULL ids stay as they are; an empty table gives none.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    second = f"CAST(`{prompt}` AS STRING)" if prompt else "CAST(NULL AS STRING)"
    columns = docs.selectExpr("CAST(doc_id AS BIGINT)", "CAST(text AS STRING)", f"{second} AS prompt")
    return columns.mapInArrow(_packer(tokenizer, limits), SCHEMA)
