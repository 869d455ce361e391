"""Sheet jobs against their equivalent SQL, and the formatting rules on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scriptorium.functions.text import folder_to_shelfmark


def test_shelfmark_examples(spark):
    df = spark.createDataFrame([("arabic_nf_0008",), ("syriac_0012a",), ("greek_0000",), (" latin_007 ",)], "f string")
    got = [r[0] for r in df.select(folder_to_shelfmark(F.col("f"))).collect()]
    assert got == ["Arabic NF 8", "Syriac 12A", "Greek 0", "Latin 7"]


def test_language_rules(spark):
    df = spark.createDataFrame([("Greek / Arabic, Syriac",), ("('Latin',)",), (None,)], "l string")
    from scriptorium.functions.text import normalize_language_list

    got = [r[0] for r in df.select(normalize_language_list(F.col("l"))).collect()]
    assert got == ["Greek;Arabic;Syriac", "Latin", None]
