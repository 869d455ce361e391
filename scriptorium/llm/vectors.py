"""Near-duplicate embeddings: every pair with a cosine of at least 0.95.

Distinct vectors are packed into parts of a few thousand, and each part meets
itself and every later one. A part is stored once and read again for each
meeting, so storage grows with the number of vectors, though the comparisons
grow with its square. A task holds two parts at a time.

Unit vectors with that cosine lie within a squared distance of 0.1. They are
rotated at random, which spreads a distance evenly, so a quarter of the
coordinates rules out nearly all pairs that lie further apart. The others are
verified on the whole vector in double precision. Meetings return a link count
and one edge per vector, never the pairs.

A vector that is null, zero, or holds null, NaN or infinity has no links, and
vectors of different length don't link. Equal vectors are joined once. An
empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.components import connected_components
from scriptorium.llm.steps import saved

#: Vectors in a part, and rows of one part that are compared with the other at once.
PART, ROWS_AT_ONCE = 8192, 512
#: Above this share of candidates, whole vectors are compared at once and not pair by pair.
MANY = 0.005


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _directions(packed: bytes, kind: str, rows: int) -> np.ndarray:
    """The rotated vectors of length one behind the packed values of a part."""
    values = np.frombuffer(packed, kind).reshape(rows, -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return values @ _rotation(values.shape[1]).T


def _pack(batches: Iterator[pd.DataFrame], kind: str) -> Iterator[pd.DataFrame]:
    """One row for each part of the vectors that have a direction, all of one length."""
    for batch in batches:
        known = batch[batch["embedding"].notna()]
        for size, rows in known.groupby(known["embedding"].map(len)):
            for start in range(0, len(rows) if size else 0, PART):
                some = rows.iloc[start : start + PART]
                values = np.stack(some["embedding"].to_list()).astype(kind)
                good = np.isfinite(values).all(axis=1) & values.any(axis=1)
                if good.any():
                    columns = {c: [some[c][good].to_list()] for c in ("node", "first_id", "copies")}
                    yield pd.DataFrame({"size": size, **columns, "vectors": [values[good].tobytes()]})


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs between ``a`` and ``b`` that reach ``cosine``."""
    some = -(-a.shape[1] // 4)
    # The product of these rows is minus half the squared distance over the first coordinates.
    half_a, half_b = ((x[:, :some] ** 2).sum(axis=1, keepdims=True) / -2 for x in (a, b))
    left = np.hstack([a[:, :some], half_a, np.ones_like(half_a)]).astype(np.float32)
    right = np.hstack([b[:, :some], np.ones_like(half_b), half_b]).astype(np.float32).T
    whole_a, whole_b = a.astype(np.float32), b.astype(np.float32).T
    for start in range(0, len(a), ROWS_AT_ONCE):
        near = left[start : start + ROWS_AT_ONCE] @ right >= cosine - 1 - 1e-5
        if np.count_nonzero(near) > MANY * near.size:
            near = whole_a[start : start + ROWS_AT_ONCE] @ whole_b >= cosine - 1e-5
        found = np.flatnonzero(near)
        for at in range(0, len(found), 1 << 16):
            i, j = np.divmod(found[at : at + (1 << 16)], len(b))
            i += start
            good = np.einsum("ij,ij->i", a[i], b[j]) >= cosine - 1e-15
            yield i[good], j[good]


def _meet(batches: Iterator[pd.DataFrame], kind: str, cosine: float) -> Iterator[pd.DataFrame]:
    """(node, n_links, mate) from all pairs between two parts; ``mate`` connects what is linked."""
    last, a = None, None
    for batch in batches:
        for pair in batch.itertuples(index=False):
            if pair.size_a != pair.size_b:
                continue
            same = pair.part_a == pair.part_b
            if pair.part_a != last:
                last, a = pair.part_a, _directions(pair.vectors_a, kind, len(pair.node_a))
            b = a if same else _directions(pair.vectors_b, kind, len(pair.node_b))
            node, copies = (x if same else np.concatenate([x, y]) for x, y in ((pair.node_a, pair.node_b), (pair.copies_a, pair.copies_b)))
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            for i, j in _linked(a, b, cosine):
                i, j = (i[i < j], j[i < j]) if same else (i, j + len(a))
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                while True:
                    x, y = root[i], root[j]
                    apart = x != y
                    if not apart.any():
                        break
                    np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
                    while (root != root[root]).any():
                        root = root[root]
            found = links > 0
            yield pd.DataFrame({"node": node[found], "n_links": links[found], "mate": node[root[found]]})


def packed_parts(rows: DataFrame) -> tuple[DataFrame, str]:
    """The distinct vectors of ``rows`` in parts, each vector in one of them, and the type of their values."""
    kind = "<f4" if rows.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    vectors = rows.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    vectors = vectors.withColumn("node", F.xxhash64("embedding")).repartition(rows.count() // PART + 1)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"size int, node array<long>, first_id array<{id_type}>, copies array<long>, vectors binary"
    parts = vectors.mapInPandas(lambda batches: _pack(batches, kind), schema)
    return saved(parts.withColumn("part", F.monotonically_increasing_id()), "vector-parts"), kind


def links_between(parts: DataFrame, kind: str, cosine: float) -> DataFrame:
    """(node, n_links, mate) for each meeting of two parts in which a vector has links."""
    columns = ("part", "size", "node", "copies", "vectors")
    a, b = (parts.select(*[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "ab")
    pairs = a.join(b.hint("shuffle_replicate_nl"), F.col("part_a") <= F.col("part_b"))
    return pairs.mapInPandas(lambda batches: _meet(batches, kind, cosine), "node long, n_links long, mate long")


def near_duplicates(rows: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vec_id`` and ``embedding``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; ``kept`` marks the rows that have it.
    """
    parts, kind = packed_parts(rows)
    links = saved(links_between(parts, kind, cosine), "vector-links")
    groups = connected_components(links.select("node", "mate"), "vectors")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    vectors = parts.select(F.inline(F.arrays_zip("node", "first_id", "copies")))
    labelled = vectors.join(groups.hint("merge"), "node", "left").join(counts.hint("merge"), "node", "left")
    labelled = labelled.withColumn("root", F.coalesce("component", "node"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = labelled.join(smallest.hint("merge"), "root").select(
        "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    result = rows.select("vec_id", F.xxhash64("embedding").alias("node")).join(known.hint("merge"), "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
