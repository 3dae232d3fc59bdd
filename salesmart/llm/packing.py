"""Packing tokenised documents into training sequences of a fixed length.

Each task packs its documents online in bounded space: it keeps a fixed number of open
windows and puts a document into the one it fills best. When none has room, the fullest
window is topped up with the document's beginning and closed. What is still open when a
task ends goes on to a few merging tasks, which close everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tokens import byte_bpe, split_words
from salesmart.sources.storage import new_job_dir

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 32
END_OF_DOCUMENT = 1
# The vocabulary's special token: its name inside a text stands for its id.
SPECIAL_NAME, SPECIAL_ID = "<|endoftext|>", 50256
# Pieces that one merging task takes in, each shorter than a sequence.
MERGED_PIECES = 8_000
# Distinct words whose ids a Python worker remembers; it then starts afresh.
REMEMBERED_WORDS = 600_000
_FLUSH_BYTES = 8 << 20
_ID = 4  # bytes

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
          "sequence_id long, offset long, open boolean")
_COLUMNS = [c.split()[0] for c in PIECES.split(", ")]


@dataclass
class Piece:
    """Consecutive ids of one document, as little-endian unsigned 32-bit numbers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * _ID
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
                Piece(self.doc_id, self.start + tokens, self.doc_tokens, self.ids[at:]))

    def __len__(self) -> int:
        return len(self.ids) // _ID


@dataclass
class Window:
    """A sequence being filled."""

    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece)


class Packer:
    """Packs pieces into windows of ``size`` tokens, at most ``slots`` of them open.
    ``add`` and ``close`` yield finished windows."""

    def __init__(self, size: int = SEQUENCE_TOKENS, slots: int = OPEN_WINDOWS):
        self.size, self.slots, self.open = size, slots, []

    def add(self, piece: Piece) -> Iterator[Window]:
        while len(piece) >= self.size:
            whole, piece = piece.cut(self.size)
            yield Window([whole], self.size)
        if not len(piece):
            return
        fitting = [w for w in self.open if w.used + len(piece) <= self.size]
        if fitting:
            best = max(fitting, key=lambda w: w.used)
            best.add(piece)
            if best.used == self.size:
                self.open.remove(best)
                yield best
            return
        if len(self.open) == self.slots:
            fullest = max(self.open, key=lambda w: w.used)
            head, piece = piece.cut(self.size - fullest.used)
            fullest.add(head)
            self.open.remove(fullest)
            yield fullest
        self.open.append(Window([piece], len(piece)))

    def close(self) -> Iterator[Window]:
        """Join what is open into full windows; the rest, shorter than one window, into
        windows whose lengths are powers of two, which need no padding."""
        pieces = [p for w in sorted(self.open, key=lambda w: -w.used) for p in w.pieces]
        left, self.open = sum(map(len, pieces)), []
        pieces.reverse()
        while left:
            length = self.size if left >= self.size else 1 << left.bit_length() - 1
            window = Window()
            while window.used < length:
                head, rest = pieces.pop().cut(length - window.used)
                window.add(head)
                if len(rest):
                    pieces.append(rest)
            left -= length
            yield window


class WordIds(dict):
    """The ids of words, each encoded when it is first looked up. Corpora repeat their
    words far more often than they bring new ones; when there are too many to remember, it
    starts afresh."""

    def __init__(self, ranks_path: str):
        self.encoding = byte_bpe(ranks_path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        parts = (b"".join(map(self.__getitem__, split_words(part))) for part in text.split(SPECIAL_NAME))
        return np.array([SPECIAL_ID], "<u4").tobytes().join(parts)


@cache
def word_ids(ranks_path: str) -> WordIds:
    """One for all tasks of a Python worker."""
    return WordIds(ranks_path)


def _rows(windows: Iterator[tuple[Window, bool]], stage: int) -> Iterator[pd.DataFrame]:
    """The pieces of the windows as rows, in frames of a few MB."""
    sequence = (stage << 60) + (TaskContext.get().partitionId() << 33)
    rows, held = [], 0
    for window, is_open in windows:
        offset = 0
        for piece in window.pieces:
            rows.append((piece.doc_id, piece.start, len(piece), piece.doc_tokens, piece.ids, sequence, offset, is_open))
            offset += len(piece)
            held += len(piece.ids)
        sequence += 1
        if held >= _FLUSH_BYTES:
            yield pd.DataFrame(rows, columns=_COLUMNS).astype({"doc_id": "Int64"})
            rows, held = [], 0
    yield pd.DataFrame(rows, columns=_COLUMNS).astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, ranks_path: str, size: int = SEQUENCE_TOKENS,
                   slots: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenise the ``text`` of ``docs``, end each document with an end mark, and pack all
    ids into sequences of ``size`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit numbers), and its
    place: ``sequence_id`` and ``offset``. Sequences are full but for a few at the end
    whose lengths are powers of two, so nothing is padded. A null or empty text is just
    its end mark; repeated rows and null ids are packed like any other; columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives no rows. The name of the special
    token inside a text becomes that token.

    The first pass is written to the shared job folder, so tokenising happens once and
    survives the loss of an executor.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, known = Packer(size, slots), word_ids(ranks_path)

        def windows():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = known.encode(text or "") + end
                    piece = Piece(None if pd.isna(doc_id) else int(doc_id), 0, len(ids) // _ID, ids)
                    yield from ((w, False) for w in packer.add(piece))
            yield from ((w, True) for w in packer.open)

        yield from _rows(windows(), 0)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(size, slots)

        def windows():
            for batch in batches:
                for row in batch.itertuples():
                    doc_id = None if pd.isna(row.doc_id) else int(row.doc_id)
                    for window in packer.add(Piece(doc_id, row.start, row.doc_tokens, row.ids)):
                        yield window, False
            yield from ((w, False) for w in packer.close())

        yield from _rows(windows(), 1)

    spark = docs.sparkSession
    folder = new_job_dir(spark, "packing")
    (docs.select("doc_id", "text").mapInPandas(pack, PIECES)
     .write.option("compression", "zstd").parquet(folder))
    packed = spark.read.schema(PIECES).parquet(folder)
    left = packed.where("open")
    tasks = -(-left.count() // MERGED_PIECES) or 1
    merged = left.repartition(tasks, F.xxhash64("doc_id", "start")).mapInPandas(merge, PIECES)
    return packed.where("not open").unionByName(merged).drop("open")
