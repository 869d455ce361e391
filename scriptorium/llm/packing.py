"""Packing token sequences of fixed length with bounded memory.

Each task keeps a few open windows. A document goes to the window with the
least room that still holds it. When none does, the fullest window is topped
up with the start of the document and leaves, so every window that leaves
during the pass is full. At its end a task joins what its open windows hold;
the one window per task that stays short is packed again with those of other
tasks, and the last one is divided at powers of two, lengths that need no
padding.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value per piece. A null text counts as empty and still has its end mark. Rows
that repeat an id are packed as documents of their own. Extra columns are
ignored; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scriptorium.llm.steps import saved

LENGTH = 2048
OPEN_WINDOWS = 16
END_ID = 1
WIDTH = 4
#: Words remembered with their ids in each Python process.
MAX_WORDS = 500_000
#: Pieces of short windows that one task packs again.
LEFTOVERS_PER_TASK = 200_000

PIECE = (
    "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_length long, open boolean"
)

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64()), ("open", pa.bool_()),
    ]
)


#: A word of small Latin letters, with any ASCII punctuation behind it.
_PLAIN = re.compile("([a-z\u00df-\u00f6\u00f8-\u00ff]+)([!-/:-@\\[-`{-~]*)")


def byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then 256 onwards."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _WordIds(dict):
    """Token ids by word. White space never joins two words into one token, so a word's ids hold in every text.

    Plain words go to the tokenizer's model directly, which spares them its
    normalisation; all others take the whole way.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = byte_characters()

    def _ids(self, word: str) -> list[int]:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        pieces = ("".join(map(self.characters.__getitem__, part.encode())) for part in plain.groups() if part)
        return [token.id for piece in pieces for token in self.model.tokenize(piece)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = found = b"".join(i.to_bytes(WIDTH, "little") for i in self._ids(word.decode()))
        return found

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole text. The tokenizer ignores case, but for the special tokens, which hold ``<|``."""
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


class _Windows:
    """Open windows of one task. Pieces are (doc_id, start, ids, doc_tokens)."""

    def __init__(self, first_id: int) -> None:
        self.next_id, self.open, self.out = first_id, [], []

    def emit(self, pieces: list[tuple], is_open: bool = False) -> None:
        offset, length = 0, sum(len(p[2]) for p in pieces) // WIDTH
        for doc_id, start, ids, total in pieces:
            self.out.append((doc_id, start, ids, total, self.next_id, offset, length, is_open))
            offset += len(ids) // WIDTH
        self.next_id += 1

    def add(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        at, end = 0, len(ids) // WIDTH

        def part(size: int) -> tuple:
            return doc_id, start + at, ids[at * WIDTH : (at + size) * WIDTH], total

        while end - at >= LENGTH:
            self.emit([part(LENGTH)])
            at += LENGTH
        while size := end - at:
            fitting = [w for w in self.open if w[0] >= size]
            if fitting:
                window = min(fitting, key=lambda w: w[0])
            elif len(self.open) < OPEN_WINDOWS:
                window = [LENGTH, []]
                self.open.append(window)
            else:
                window = min(self.open, key=lambda w: w[0])
            cut = min(window[0], size)
            window[0] -= cut
            window[1].append(part(cut))
            at += cut
            if not window[0]:
                self.emit(window[1])
                self.open.remove(window)

    def join_open(self) -> list[tuple]:
        """Fill windows from the open ones and return the pieces of the last, short one."""
        pieces, self.open = [p for w in self.open for p in w[1]], []
        window, room = [], LENGTH
        for doc_id, start, ids, total in pieces:
            while ids:
                part, ids = ids[: room * WIDTH], ids[room * WIDTH :]
                window.append((doc_id, start, part, total))
                start, room = start + len(part) // WIDTH, room - len(part) // WIDTH
                if not room:
                    self.emit(window)
                    window, room = [], LENGTH
        return window

    def divide(self, pieces: list[tuple]) -> None:
        """Emit ``pieces`` as sequences whose lengths are powers of two, the longest first."""
        left = sum(len(p[2]) for p in pieces) // WIDTH
        while left:
            room = size = 1 << (left.bit_length() - 1)
            window = []
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                part, rest = ids[: room * WIDTH], ids[room * WIDTH :]
                window.append((doc_id, start, part, total))
                room -= len(part) // WIDTH
                if rest:
                    pieces.insert(0, (doc_id, start + len(part) // WIDTH, rest, total))
            self.emit(window)
            left -= size

    def rows(self) -> pa.RecordBatch:
        columns = zip(*self.out) if self.out else [[] for _ in _SCHEMA]
        self.out = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _pack(items: Iterable[list[tuple]], final: bool) -> Iterator[pa.RecordBatch]:
    windows = _Windows((TaskContext.get().partitionId() + (final << 30)) << 32)
    for group in items:
        for item in group:
            windows.add(*item)
            if len(windows.out) >= 4096:
                yield windows.rows()
    rest = windows.join_open()
    if final:
        windows.divide(rest)
    elif rest:
        windows.emit(rest, is_open=True)
    yield windows.rows()


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all texts into sequences of at most 2048 tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file with a byte-level
    vocabulary that ignores case and splits at white space. Returns one row per piece: ``doc_id``, ``start``
    (tokens of the document before it), ``ids``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``sequence_length``.
    """
    end = END_ID.to_bytes(WIDTH, "little")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer)

        def tokenized(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = known.of_text(text.as_py()) + end
                yield doc_id, 0, ids, len(ids) // WIDTH

        return _pack(map(tokenized, batches), final=False)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "start", "ids", "doc_tokens")
        return _pack((zip(*(batch[n].to_pylist() for n in names)) for batch in batches), final=True)

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    packed = saved(texts.mapInArrow(first, PIECE), "packed")
    short = packed.where("open")
    tasks = short.count() // LEFTOVERS_PER_TASK + 1
    return packed.where("not open").unionByName(short.repartition(tasks).mapInArrow(again, PIECE)).drop("open")
