"""Near-duplicate texts by SimHash, joined through a fuzzy hash of Golay codewords.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
three. Of four 16-bit blocks one must then be equal, and of the two 23-bit
segments in the other 48 bits one has at most one wrong bit. The equal block
with the codeword nearest to that segment is the key on one side of the join;
the other side looks up the block with each codeword near its own segment.
Candidates are verified bit by bit, so the join finds every link and no other.

Equal fingerprints are joined once, whatever their number of texts. The tables
of fingerprints grow with the texts, so their joins are sorted merges and none
is broadcast through the driver.

A null or empty text has the fingerprint zero and is linked like any other.
Rows that share a document id are separate texts of one node. Extra columns
are ignored and an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.components import connected_components
from scriptorium.llm.golay import BITS, nearby_codewords
from scriptorium.llm.steps import saved

SEED = 42
MAX_BITS = 3
#: Hashes counted at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text: a bit is set if it is in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint) of every row; the fingerprint is a signed long, the key a hash of id and text."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle) for text in texts], np.uint64).view(np.int64))

    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", row_key().alias("row_key"), compute(body).alias("fingerprint"))


def row_key() -> Column:
    """One number for the id and text of a row."""
    return F.xxhash64("doc_id", "text")


def _keys(prints: np.ndarray, nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each fingerprint and the positions that they belong to."""
    keys, rows = [], []
    bits = prints.view(np.uint64)
    for block in range(4):
        turned = bits if block == 0 else (bits >> np.uint64(16 * block)) | (bits << np.uint64(64 - 16 * block))
        equal, rest = (turned & np.uint64(0xFFFF)).astype(np.int64), (turned >> np.uint64(16)).astype(np.int64)
        for segment in range(2):
            near = nearby_codewords(rest >> (BITS * segment) & ((1 << BITS) - 1))
            near = near[:, :1] if nearest_only else near
            row, column = np.nonzero(near >= 0)
            keys.append(((equal[row] << 12 | near[row, column]) << 3) | (2 * block + segment))
            rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def near_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most three bits."""

    def side(nearest_only: bool) -> DataFrame:
        def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = batch["fingerprint"].to_numpy(np.int64)
                keys, rows = _keys(values, nearest_only)
                yield pd.DataFrame({"key": keys, "fingerprint": values[rows]})

        return prints.mapInPandas(expand, "key long, fingerprint long")

    index, query = side(True).withColumnRenamed("fingerprint", "a"), side(False).withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return index.join(query.hint("merge"), (index["key"] == query["key"]) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint, root, component_id) for every row of ``docs``.

    ``root`` marks the group; ``component_id`` is its smallest document id;
    null ids count only where a component has no other.
    """
    prints = saved(fingerprints(docs, shingle), "simhash-prints")
    first = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(near_pairs(first.select("fingerprint")), "simhash")
    linked = first.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(smallest.hint("merge"), "root").select("fingerprint", "root", "component_id")
    return prints.join(labels.hint("merge"), "fingerprint").select("doc_id", "row_key", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``.

    The row with the smallest id stays; among rows that share it, the one with
    the smallest key; of rows that repeat both, any one.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = near_duplicates(docs, shingle).groupBy("root").agg(F.min(rank).alias("best")).select(F.col("best.row_key").alias("__key"))
    distinct = docs.withColumn("__key", row_key()).dropDuplicates(["__key"])
    return distinct.join(kept.hint("merge"), "__key", "left_semi").select(*docs.columns)
