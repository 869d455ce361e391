"""Removing passages that occur earlier in the corpus.

A passage is 20 consecutive words of one document. Every word that lies in a
passage which also starts earlier, in a document with a smaller id or further
up in the same one, is removed.

Hashing each of the 20-word windows of a corpus would shuffle many times its
size. Instead only eight-word anchors are hashed, at positions whose remainder
by 13 is 0, 1, 3 or 9. The differences of these four cover all remainders, so
two equal passages always have an anchor at the same place within both. Only
windows around anchors that occur twice are extended to 20 words and compared.
What repeats within a task is settled there, so a passage that a large part of
the corpus shares reaches the shuffle once per task.

A null text has no words. Rows with the same id are separate texts of equal
rank, and rows that repeat id and text get the same result. Extra columns are
ignored; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.steps import saved

PASSAGE = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = PASSAGE - PERIOD + 1
#: Bytes of text whose windows are held at once.
CHUNK = 4 << 20
#: Anchors only select what is compared, so 48 bits of their hash do.
ANCHOR_BITS = np.uint64((1 << 48) - 1)
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = held = 0
    for at, size in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        held += size
        if held >= CHUNK:
            yield batch.slice(start, at + 1 - start)
            start, held = at + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and for each word its text and its position there."""
    words = [text.split() for text in texts.to_pylist()]
    sizes = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter((h for w in words for h in map(xxhash.xxh64_intdigest, w)), np.uint64, sizes.sum())
    owner = np.repeat(np.arange(len(words)), sizes)
    return hashes, owner, np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _rolled(hashes: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * base + hashes[k : k + count]
    return total ^ (total >> np.uint64(29))


def _starts(owner: np.ndarray, size: int) -> np.ndarray:
    """Where runs of ``size`` words begin that stay within one text."""
    return np.flatnonzero(owner[: max(len(owner) - size + 1, 0)] == owner[size - 1 :])


def _later(keys: np.ndarray) -> np.ndarray:
    """Which keys have an equal one before them."""
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(order), bool)
    later[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return later


def _batch(schema: pa.Schema, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_ANCHORS = pa.schema([("anchor", pa.int64()), ("row_key", pa.int64()), ("at", pa.int32())])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors at cover positions.

    One that repeats within the chunk is known to: its position is written as
    ``-1 - at``, and all but the first get a random value in place of the hash.
    """
    for chunk in (c for batch in batches for c in _chunks(batch)):
        hashes, owner, position = _hashed(chunk["text"])
        at = _starts(owner, ANCHOR)
        at = at[np.isin(position[at] % PERIOD, COVER)]
        anchor, place = (_rolled(hashes, ANCHOR, _BASES[0])[at] & ANCHOR_BITS).view(np.int64), position[at]
        later = _later(anchor)
        place = np.where(np.isin(anchor, anchor[later]), -1 - place, place)
        yield _batch(_ANCHORS, np.where(later, anchor ^ (at + 1), anchor), chunk["row_key"].to_numpy()[owner[at]], place)


_WINDOWS = pa.schema(
    [("h1", pa.int64()), ("h2", pa.int32()), ("doc_id", pa.int64()), ("row_key", pa.int64()), ("at", pa.int32()), ("run", pa.int32())]
)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around repeated anchors.

    Those with an equal one earlier in the chunk are removed for certain and
    leave as runs (``run`` > 0) with a random hash; the others (``run`` = 0)
    are compared with the rest of the corpus.
    """
    for chunk in (c for batch in batches for c in _chunks(batch)):
        hashes, owner, position = _hashed(chunk["text"])
        first = np.searchsorted(owner, np.arange(chunk.num_rows))
        anchors = chunk["anchors"]
        marked = np.repeat(first, anchors.value_lengths().to_numpy()) + anchors.flatten().to_numpy()
        near = np.zeros(len(owner) + PERIOD, np.int32)
        np.add.at(near, np.maximum(marked - PERIOD + 1, 0), 1)
        np.add.at(near, marked + 1, -1)
        at = _starts(owner, PASSAGE)
        at = at[np.cumsum(near)[at] > 0]
        h1 = _rolled(hashes, PASSAGE, _BASES[0])[at].view(np.int64)
        h2 = (_rolled(hashes, PASSAGE, _BASES[1])[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        doc_id, row_key = chunk["doc_id"], chunk["row_key"].to_numpy()
        later = _ranked(h1, h2, doc_id.fill_null(-(1 << 63)).to_numpy()[owner[at]], position[at])
        rest, gone = at[~later], at[later]
        yield _batch(
            _WINDOWS, h1[~later], h2[~later], doc_id.take(pa.array(owner[rest])), row_key[owner[rest]], position[rest], np.zeros(len(rest))
        )
        breaks = np.flatnonzero(np.r_[True, (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0)]) if len(gone) else gone
        run = np.diff(np.r_[breaks, len(gone)])
        head = gone[breaks]
        yield _batch(
            _WINDOWS, hashes[head].view(np.int64) ^ head, np.zeros(len(head)), doc_id.take(pa.array(owner[head])), row_key[owner[head]], position[head], run
        )


def _ranked(h1: np.ndarray, h2: np.ndarray, doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which windows come after the first equal one by id and position."""
    order = np.lexsort((position, doc_id, h2, h1))
    a, b, d, p = h1[order], h2[order], doc_id[order], position[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    after = np.zeros(len(order), bool)
    after[order] = (d != d[lead]) | (p != p[lead])
    return after


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of removed windows."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    for chunk in (c for batch in batches for c in _chunks(batch)):
        counts, removed, kept = [], [], []
        for text, runs in zip(chunk["text"].to_pylist(), chunk["runs"]):
            words = text.split()
            if runs.is_valid and len(words) >= PASSAGE:
                gone = np.zeros(len(words) + 1, np.int32)
                packed = runs.values.to_numpy()
                starts, lengths = packed >> 32, np.minimum(packed & 0xFFFFFFFF, len(words))
                np.add.at(gone, starts, 1)
                np.add.at(gone, np.minimum(starts + np.maximum(lengths, 1) + PASSAGE - 1, len(words)), -1)
                stay = np.cumsum(gone)[:-1] == 0
                counts.append(len(words))
                words = [words[i] for i in np.flatnonzero(stay)]
            else:
                counts.append(len(words))
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield _batch(schema, chunk["doc_id"], counts, removed, kept)


def _later_copies(docs: DataFrame) -> DataFrame:
    """Keys of the rows whose whole text also belongs to a smaller id."""
    rows = docs.select(_key().alias("row_key"), "doc_id", F.xxhash64("text").alias("h"), F.length("text").alias("size"))
    first = rows.groupBy("h", "size").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return rows.join(first.where("first != last"), ["h", "size"]).where("doc_id > first").select("row_key").distinct()


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row; ``kept`` joins the remaining words by spaces.

    Later copies of a whole text lose all their passages without a comparison.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(_key().alias("row_key"), "doc_id", body.alias("text"))
    copies = saved(_later_copies(docs), "passages-copies")

    anchors = texts.select("row_key", "text").mapInArrow(_anchors, "anchor long, row_key long, at int")
    repeated = anchors.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("at < 0 or n > 1")
    place = F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at"))
    places = repeated.groupBy("row_key").agg(F.collect_set(place).alias("anchors")).join(copies, "row_key", "left_anti")

    windows = texts.join(places, "row_key").mapInArrow(
        _candidates, "h1 long, h2 int, doc_id long, row_key long, at int, run int"
    )
    order = Window.partitionBy("h1", "h2").orderBy(F.col("doc_id").asc_nulls_first(), "at")
    removed = windows.withColumn("rank", F.rank().over(order)).where("run > 0 or rank > 1")
    spans = removed.select("row_key", (F.col("at").cast("long") * (1 << 32) + F.col("run")).alias("span"))
    whole = copies.select("row_key", F.lit((1 << 32) - 1).alias("span"))
    runs = spans.union(whole).groupBy("row_key").agg(F.collect_set("span").alias("runs"))

    return texts.join(runs, "row_key", "left").select("doc_id", "text", "runs").mapInArrow(
        _keep, "doc_id long, n_words long, n_removed long, kept string"
    )
