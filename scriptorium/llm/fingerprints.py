"""Fingerprints of documents that stay close when a document changes little.

A text's terms are its pairs of neighbouring words, without regard to the case
of A to Z, the first word being paired with the start. A term that occurs more
often weighs more, by the length of its count in binary. Each term's hash votes
with that weight for or against each of 64 bits.

Similar fingerprints are found in permuted tables: cut into six blocks, two
fingerprints that differ in at most three bits agree in three blocks at least.
One table for each choice of three blocks holds these as its key, so a join on
the keys meets every such pair, and each pair is then counted bit by bit.

A null or empty text has no terms and the fingerprint zero. Texts of any
length are hashed whole. Rows that repeat an id or a text count as documents of
their own, extra columns are ignored, and an empty table gives an empty table.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, BLOCKS = 64, 6
#: Words whose hashes each Python process remembers, and terms that vote at once.
MAX_WORDS, CHUNK = 1_000_000, 1 << 15
#: Odd factors that spread the hash of a pair of words over all bits.
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_HASHES = _WordHashes()


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return 0
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    mixed = np.append(np.uint64(0), hashes[:-1]) * FIRST + hashes
    mixed = (mixed ^ mixed >> np.uint64(29)) * SECOND
    terms, counts = np.unique(mixed ^ mixed >> np.uint64(32), return_counts=True)
    weights = np.frexp(counts)[1].astype(np.float32)
    votes = np.zeros(BITS)
    for start in range(0, len(terms), CHUNK):
        bits = np.unpackbits(terms[start : start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += weights[start : start + CHUNK] @ bits.astype(np.float32)
    return int.from_bytes(np.packbits(votes * 2 > weights.sum(dtype=np.float64)).tobytes(), "big")


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text) for text in texts], np.uint64).view(np.int64))

    text = F.col(text) if isinstance(text, str) else text
    return compute(F.coalesce(text, F.lit("")).cast("binary"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are: 1 if equal, 0 for texts that share nothing.

    The share of bits that differ gives the angle between the texts' weighted
    terms; the likeness is its cosine, or 0 where that is below.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.greatest(F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(math.pi / BITS)), F.lit(0.0))


def _masks(radius: int) -> list[int]:
    """The bits of each choice of blocks that agree when at most ``radius`` bits differ, as signed longs."""
    edges = [BITS * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(blocks, BLOCKS - radius))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of ``fingerprint`` that differ in at most ``radius`` bits, up to five."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must be from 0 to {BLOCKS - 1}")
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    keys = [F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_masks(radius))]
    tables = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("at")).select("fingerprint", "at.table", "at.key")
    left, right = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return left.join(right, ["table", "key"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def count_near(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, n_near): how many rows of ``prints`` lie within ``radius`` bits of each value, its own rows included."""
    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    pairs = near_fingerprints(sizes, radius)
    both = pairs.union(pairs.select("b", "a"))
    others = both.join(sizes, F.col("b") == F.col("fingerprint")).select(F.col("a").alias("fingerprint"), "n")
    return sizes.union(others).groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
