"""Document fingerprints: how they follow the text, and the search for near ones against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scriptorium.llm import fingerprints


def test_votes_of_a_short_text():
    assert fingerprints.fingerprint(b"") == fingerprints.fingerprint(b" \n") == 0
    assert fingerprints.fingerprint(b"The  cat\nsat") == fingerprints.fingerprint(b"the cat sat") != fingerprints.fingerprint(b"cat the sat")


def test_likeness_falls_with_the_share_of_changed_words(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(9999)}" for _ in range(n)]
    rows = []
    for i in range(60):
        text = words(300)
        rows.append((i, " ".join(text), " ".join(text[:290] + words(10)), " ".join(text[:200] + words(100)), " ".join(words(300))))
    table = spark.createDataFrame([*rows, (60, None, "", "a", "a")], "id long, text string, few string, third string, all string")
    near = [F.round(fingerprints.likeness(fingerprints.fingerprint_of("text"), fingerprints.fingerprint_of(c)), 9).alias(c) for c in ("text", "few", "third", "all")]
    found = np.array([tuple(r) for r in table.orderBy("id").select(*near).collect()])
    assert (found[:, 0] == 1).all() and found[60, 1] == 1
    assert found[:60, 1].mean() > 0.9 and 0.55 < found[:60, 2].mean() < 0.75 and found[:60, 3].mean() < 0.2


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_every_near_fingerprint_is_found(spark, radius):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 60, dtype=np.int64)
    flips = [b ^ int(sum(1 << int(k) for k in rng.choice(63, n, replace=False))) for b in base for n in range(1, 8)]
    prints = [int(x) for x in [*base, *flips, 0, 0, 0, -1, -2]]
    rows = spark.createDataFrame([(p, "own") for p in [*prints, None]], "fingerprint long, n string")
    found = {r.fingerprint: r.n_near for r in fingerprints.count_near(rows, radius).collect()}
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert found.pop(None) == 1
    assert found == {p: sum(apart(p, q) <= radius for q in prints) for p in prints}


def test_bounds_and_empty_tables(spark):
    none = spark.createDataFrame([], "fingerprint long")
    assert fingerprints.count_near(none).count() == 0
    with pytest.raises(ValueError):
        fingerprints.near_fingerprints(none, 6)
