"""Alignment of two tokenizers over the same texts: which tokens of one stand for which of the other.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at
the same byte the text is cut into groups, and all tokens of a group are
linked with each other. The documents of a batch are merged in lockstep: one
NumPy vector holds a pointer pair per document, each step moves all of them,
and finished ones leave it.

A pair's count is the number of documents that link it. Pairs in very many
documents are few; tasks look their counts up in a table of bounded size. Only
the rare ones are joined.

A null or empty text has no tokens, nor has one that a tokenizer changes.
Very long texts are merged in stretches of whole words. Every row counts as a
document of its own, even if it repeats another; extra columns are ignored,
and an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.packing import byte_characters
from scriptorium.llm.steps import saved

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered with their ids in each Python process.
MAX_WORDS = 300_000
#: Words encoded as one text.
AT_A_TIME = 256
#: Words merged as one stretch, characters of text merged at once, and links of a group listed one by one.
STRETCH, AT_ONCE, SMALL_GROUP = 512, 1_000_000, 4096
#: Pairs whose counts every task may hold.
MAX_FREQUENT = 1 << 18

_WORDS = re.compile(" +[^ ]*")
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
)


class _Tokenizers:
    """Ids of both tokenizers by word. Neither joins what stands on both sides of a space, so a word's ids hold in every text."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        with open(byte_file, encoding="utf-8") as file:
            listed = json.load(file)
        special = {t["content"] for t in listed["added_tokens"]}
        byte = {c: b for b, c in byte_characters().items()}
        ranks = {bytes(byte[c] for c in t): i for t, i in listed["model"]["vocab"].items() if t not in special}
        self.by_bytes = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.by_pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        size = self.by_pieces.get_piece_size()
        self.pieces = [self._piece_bytes(self.by_pieces.id_to_piece(i)) for i in range(size)]
        self.lengths_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths_a[list(ranks.values())] = [len(t) for t in ranks]
        self.lengths_b = np.array([len(p) for p in self.pieces], np.int64)
        self.space = self.by_pieces.piece_to_id("▁")
        written = [f"{i}{end}" for n, ends in ((len(self.lengths_a), ",|"), (size, ",;")) for i in range(n) for end in ends]
        self.written, self.widths = np.array(written, "S8"), np.array([len(w) for w in written])
        self.a: dict[str, bytes] = {}
        self.b: dict[str, bytes] = {}
        self.changed: set[str] = set()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        as_byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(as_byte[1]) if as_byte else piece.replace("▁", " ").encode()

    def learn(self, words: set[str]) -> None:
        """Make sure that the ids of all ``words`` are known. A word stands for itself with one space before it."""
        if len(self.a) > MAX_WORDS:
            self.a, self.b, self.changed = {}, {}, set()
        new = list(words.difference(self.a))
        for start in range(0, len(new), AT_A_TIME):
            self._encode(new[start : start + AT_A_TIME])

    def _encode(self, words: list[str]) -> None:
        """Encode many words as one text and cut the ids where the words end, or each alone where that would change them."""
        text = " ".join(words)
        whole = f" {text}".encode()
        ids_b = self.by_pieces.encode(text, num_threads=1) or [self.space]
        alone = len(words) == 1
        if not alone and (not all(map(str.strip, words)) or b"".join(map(self.pieces.__getitem__, ids_b)) != whole):
            for word in words:
                self._encode([word])
            return
        if alone and b"".join(map(self.pieces.__getitem__, ids_b)) != whole:
            self.changed.add(words[0])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        for found, ids, lengths in ((self.a, self.by_bytes.encode_ordinary(f" {text}"), self.lengths_a), (self.b, ids_b, self.lengths_b)):
            ids = np.array(ids, "<u4")
            cuts = [len(ids)] if alone else (np.searchsorted(np.cumsum(lengths[ids]), ends, "right")).tolist()
            data = ids.tobytes()
            found.update(zip(words, [data[4 * i : 4 * k] for i, k in zip([0, *cuts], cuts)]))


@lru_cache(maxsize=2)
def _tokenizers(byte_file: str, piece_file: str) -> _Tokenizers:
    return _Tokenizers(byte_file, piece_file)


def _split(text: str) -> list[str]:
    """Words of a text, each without the one space before it; more spaces stay with the word behind them."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [w[1:] for w in _WORDS.findall(f" {text}")]
    return text.split(" ")


def merge(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last tokens of all groups, in order.

    ``ends_a`` and ``ends_b`` hold the end of every token in one row of bytes,
    ``first_a`` and ``first_b`` the first tokens of the stretches, which end
    together in both.
    """
    a, b, stop = first_a.copy(), first_b.copy(), np.append(first_a[1:], len(ends_a))
    cuts_a, cuts_b = [], []
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        cut = at_a == at_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a = a + (at_a <= at_b)
        b = b + (at_b <= at_a)
        open_ = a < stop
        if not open_.all():
            a, b, stop = a[open_], b[open_], stop[open_]
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _links(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, A id, B id, times) of all links; in large groups equal ids are counted first."""
    from_a, from_b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
    n_a, n_b = last_a - from_a + 1, last_b - from_b + 1
    small = np.flatnonzero(n_a * n_b <= SMALL_GROUP)
    each = (n_a * n_b)[small]
    group = np.repeat(small, each)
    k = np.arange(len(group)) - np.repeat(np.cumsum(each) - each, each)
    found = [(group, ids_a[from_a[group] + k // n_b[group]], ids_b[from_b[group] + k % n_b[group]], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(n_a * n_b > SMALL_GROUP):
        (own_a, times_a), (own_b, times_b) = (
            np.unique(ids[start : end + 1], return_counts=True)
            for ids, start, end in ((ids_a, from_a[g], last_a[g]), (ids_b, from_b[g], last_b[g]))
        )
        size = len(own_a) * len(own_b)
        found.append((np.full(size, g), np.repeat(own_a, len(own_b)), np.tile(own_b, len(own_a)), np.outer(times_a, times_b).ravel()))
    return tuple(map(np.concatenate, zip(*found)))


def _aligned(known: _Tokenizers, doc_ids: list, texts: list[str | None]) -> pa.RecordBatch:
    """The alignment of each text. Links are counted by pair, written as A id << 32 | B id."""
    split = [_split(t) if t else [] for t in texts]
    known.learn({w for words in split for w in words})
    if known.changed:
        split = [[] if not known.changed.isdisjoint(words) else words for words in split]
    parts = [(d, words[i : i + STRETCH]) for d, words in enumerate(split) for i in range(0, len(words), STRETCH)]
    n = len(texts)
    numbers = np.zeros((4, n), np.int64)
    digests, pairs, times, offsets = [""] * n, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
    if parts:
        bytes_a, bytes_b = ([b"".join(map(ids.__getitem__, words)) for _, words in parts] for ids in (known.a, known.b))
        ids_a, ids_b = (np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in (bytes_a, bytes_b))
        first_a, first_b = (np.append(0, np.cumsum([len(x) // 4 for x in part]))[:-1] for part in (bytes_a, bytes_b))
        last_a, last_b = merge(np.cumsum(known.lengths_a[ids_a]), np.cumsum(known.lengths_b[ids_b]), first_a, first_b)
        doc_of_part = np.array([d for d, _ in parts])
        doc_of_group = doc_of_part[np.searchsorted(first_a, last_a, "right") - 1]
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        for k, values in enumerate((size_a, size_b, np.ones_like(size_a), size_a * size_b)):
            np.add.at(numbers[k], doc_of_group, values)

        order = np.zeros(len(ids_a) + len(ids_b), np.int64)
        place_a = np.arange(len(ids_a)) + np.repeat(last_b - size_b + 1, size_a)
        place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)
        order[place_a], order[place_b] = ids_a * 2, (ids_b + len(known.lengths_a)) * 2
        order[place_a[last_a]] += 1
        order[place_b[last_b]] += 1
        ends = np.append(0, np.cumsum(known.widths[order]))[np.cumsum(numbers[0] + numbers[1])]
        written = known.written[order].view(np.uint8)
        written = written[written != 0].tobytes()
        for d, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
            if start < end:
                digests[d] = hashlib.sha256(written[start : end - 1]).hexdigest()

        group, a, b, weight = _links(ids_a, ids_b, last_a, last_b)
        doc, pair = doc_of_group[group], a << 32 | b
        rank = np.lexsort((pair, doc))
        doc, pair = doc[rank], pair[rank]
        new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])))
        pairs, times = pair[new], np.add.reduceat(weight[rank], new)
        offsets = np.append(0, np.cumsum(np.bincount(doc[new], minlength=n)))
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x)) for x in (pairs, times)]
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *map(pa.array, numbers), pa.array(digests), *lists], schema=_SCHEMA)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document: its tokens, groups and links, and the pairs linked in it with the times of each.

    ``byte_file`` is a ``tokenizers`` file with a byte-level vocabulary whose
    ids follow the order of its merges, ``piece_file`` a ``sentencepiece``
    model that starts a text with a space; the first one gets that space too.
    ``groups_sha256`` is a digest of the groups, written as ``a1,a2|b1;a3|b2``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(byte_file, piece_file)
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            start = size = 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size >= AT_ONCE or i + 1 == len(texts):
                    yield _aligned(known, ids[start : i + 1], texts[start : i + 1])
                    start, size = i + 1, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def _frequent(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The least count that at most ``MAX_FREQUENT`` pairs reach, and those pairs in order with their counts and ranks."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    least, total = 62, 0
    for power, size in sorted(map(tuple, sizes), reverse=True):
        total += size
        if total > MAX_FREQUENT:
            break
        least = power
    found = counts.where(F.col("n") >= F.lit(1 << least)).toPandas().sort_values("pair")
    return 1 << least, found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64), found["is_best"].to_numpy(bool)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, but with ``count_sum`` and ``n_best``.

    ``count_sum`` adds up, over a document's links, how many documents hold
    the same pair; ``n_best`` counts the links to the B id that is most common
    for their A id, ties included.
    """
    spark = aligned.sparkSession
    kept = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = kept.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = saved(counts, "pair-counts")
    a_id = F.shiftright("pair", 32)
    best = counts.groupBy(a_id.alias("a")).agg(F.max("n").alias("most"))
    counts = saved(counts.join(F.broadcast(best), a_id == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best")), "pair-ranks")
    least, *table = _frequent(counts)
    shared = spark.sparkContext.broadcast(table)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, is_best = shared.value
        for batch in batches:
            lists, times = batch["pairs"], batch["times"].flatten().to_numpy()
            own = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            hit = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row[hit], times[hit] * n[at[hit]])
            np.add.at(sums[1], row[hit], times[hit] * is_best[at[hit]])
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(row[~hit], minlength=len(batch)))), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~hit])) for x in (own, times)]
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), *rest], ["row", "count_sum", "n_best", "pairs", "times"])

    known = saved(
        kept.select("row", "pairs", "times").mapInArrow(resolve, "row long, count_sum long, n_best long, pairs array<long>, times array<long>"),
        "frequent-links",
    )
    rare = known.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    weighed = rare.join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair")).select(
        "row", (F.col("times") * F.col("n")).alias("count_sum"), (F.col("times") * F.col("is_best").cast("long")).alias("n_best")
    )
    sums = known.select("row", "count_sum", "n_best").union(weighed).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return kept.drop("pairs", "times").join(sums, "row").drop("row")
