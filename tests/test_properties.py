"""Properties: results do not depend on partitioning, and the cell rules invert joining."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scriptorium.functions.lists import split_items, split_kept, split_nested
from scriptorium.plans import pages


# Made-up list items: printable text without the delimiters or edge whitespace.
ITEM = st.text(alphabet=st.characters(blacklist_characters=",|~#", blacklist_categories=("Cs", "Cc", "Zs", "Zl", "Zp")),
               min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(items=st.lists(ITEM, min_size=1, max_size=6))
def test_split_inverts_join(spark, items):
    df = spark.createDataFrame([(", ".join(items), "|~|".join("#".join([i, i]) for i in items))], "a string, b string")
    r = df.select(split_items("a").alias("x"), split_kept("a").alias("y"), split_nested("b").alias("z")).first()
    assert r.x == items and r.y == items
    assert r.z == [[i, i] for i in items]


def test_page_numbers_are_a_permutation(spark, odd_dir):
    rows = pages.number_pages(spark, odd_dir).collect()
    by_folder = {}
    for r in rows:
        by_folder.setdefault(r.folder, []).append(r.item_sequence)
    for seqs in by_folder.values():
        assert sorted(seqs) == list(range(1, len(seqs) + 1))


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-50, 50)), min_size=1, max_size=300,
                  unique=True),
    parts=st.integers(1, 9),
)
def test_numbering_equals_sorting(spark, rows, parts):
    from scriptorium.operators.assets import number_within_groups

    df = spark.createDataFrame(rows, "g string, k int").repartition(parts)
    got = {(r.g, r.k): r.n for r in number_within_groups(df, "g", [F.col("k")], "n").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g), start=1):
            want[(g, k)] = i
    assert got == want


SEGMENT = st.text(alphabet="ab._", min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(
    paths=st.lists(st.lists(SEGMENT, min_size=1, max_size=4).map(lambda s: "/" + "/".join(s)), min_size=1, max_size=25,
                   unique=True),
    names=st.lists(st.text(alphabet="ab._/", min_size=0, max_size=14), min_size=1, max_size=25, unique=True),
)
def test_smallest_containing_path_equals_brute_force(spark, paths, names):
    from scriptorium.plans.pages import smallest_containing_path

    p = spark.createDataFrame([(x,) for x in paths], "path string")
    w = spark.createDataFrame([(x,) for x in names], "wanted string")
    got = {(r.wanted, r.path) for r in smallest_containing_path(w, p).collect()}
    want = set()
    for n in names:
        hits = [x for x in paths if n in x]
        if hits:
            want.add((n, min(hits)))
    assert got == want


def _quoted_items(cell: str) -> list[str]:
    out = []
    for i, run in enumerate(cell.split('"')):
        if i % 2 == 1:
            out.append(run)
        else:
            out.extend(x.strip() for x in run.split(",") if x.strip())
    return out


def _folio(title: str) -> str:
    import re

    return re.sub(r"f\.( *)[^1-9]*?(?=[1-9])", r"f.\1", title)


def _shelfmark(folder: str) -> str:
    tokens = [t.lstrip("0") or ("0" if t else "") for t in folder.strip().split("_")]
    return " ".join([tokens[0][:1].upper() + tokens[0][1:].lower()] + [t.upper() for t in tokens[1:]])


@settings(max_examples=20, deadline=None)
@given(
    cells=st.lists(st.text(alphabet='ab ,"', max_size=12), min_size=1, max_size=10),
    titles=st.lists(st.text(alphabet="f. 0109rvx", max_size=12), min_size=1, max_size=10),
    folders=st.lists(st.text(alphabet="arbic_0019nf", min_size=1, max_size=12), min_size=1, max_size=10),
)
def test_text_rules_equal_their_statements(spark, cells, titles, folders):
    from scriptorium.functions.text import folder_to_shelfmark, strip_folio_zeros
    from scriptorium.plans.entries import quoted_items

    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(quoted_items("c")).collect()] == [_quoted_items(c) for c in cells]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(strip_folio_zeros(F.col("t"))).collect()] == [_folio(t) for t in titles]
    df = spark.createDataFrame([(f,) for f in folders], "f string")
    assert [r[0] for r in df.select(folder_to_shelfmark(F.col("f"))).collect()] == [_shelfmark(f) for f in folders]


@settings(max_examples=20, deadline=None)
@given(cells=st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\xa0　ab,|~#$", max_size=14)), min_size=1, max_size=12))
def test_name_and_column_forms_of_cell_rules_agree(spark, cells):
    from scriptorium.functions.lists import blank_to_null, raw_split, strip

    df = spark.createDataFrame([(c,) for c in cells], "c string")
    c = F.col("c")
    pairs = [
        (strip("c"), strip(c)),
        (blank_to_null("c"), blank_to_null(c)),
        (raw_split("c", "|~|"), raw_split(c, "|~|")),
        (split_items("c", ","), split_items(c, ",")),
        (split_items("c", "$"), split_items(c, "$")),
        (split_kept("c", "|~|"), split_kept(c, "|~|")),
        (split_nested("c", "|~|", "#"), split_nested(c, "|~|", "#")),
    ]
    rows = df.select(*[p for pair in pairs for p in pair]).collect()
    for r in rows:
        for i in range(0, len(pairs) * 2, 2):
            assert r[i] == r[i + 1]


def _prune(v):
    """The pruning rule in plain Python: no nulls, empty lists or empty objects; '' dropped from lists only."""
    if isinstance(v, dict):
        out = {k: _prune(x) for k, x in v.items()}
        out = {k: x for k, x in out.items() if x is not None}
        return out or None
    if isinstance(v, list):
        out = [_prune(x) for x in v]
        out = [x for x in out if x is not None and x != ""]
        return out or None
    return v


TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b c"]))
INNER = st.fixed_dictionaries({"x": TEXT, "y": st.one_of(st.none(), st.lists(TEXT, max_size=3))})
DOC = st.fixed_dictionaries({
    "a": TEXT,
    "b": st.one_of(st.none(), st.lists(TEXT, max_size=3)),
    "c": st.one_of(st.none(), st.lists(st.one_of(st.none(), INNER), max_size=3)),
    "d": st.one_of(st.none(), st.booleans()),
    "e": st.one_of(st.none(), st.fixed_dictionaries({"p": TEXT})),
})


@settings(max_examples=15, deadline=None)
@given(docs=st.lists(DOC, min_size=1, max_size=8))
def test_pruning_equals_its_rule(spark, docs):
    import json

    from scriptorium.operators.documents import pruned_json

    schema = ("v struct<a:string,b:array<string>,c:array<struct<x:string,y:array<string>>>,d:boolean,"
              "e:struct<p:string>>")
    df = spark.createDataFrame([(d,) for d in docs], schema)
    got = [json.loads(r[0]) if r[0] is not None else None for r in df.select(pruned_json(df, "v")).collect()]
    want = [_prune(d) for d in docs]
    assert [g or None for g in got] == want


@settings(max_examples=15, deadline=None)
@given(cases=st.lists(st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=6), min_size=1, max_size=8))
def test_slot_ordering_equals_sorting(spark, cases):
    from scriptorium.plans.references import sorted_slots

    df = spark.createDataFrame([(c,) for c in cases], "k array<int>")
    got = [[s.pos for s in r[0]] for r in df.select(sorted_slots(F.size("k"), F.col("k"), {})).collect()]
    want = [sorted(range(len(c)), key=lambda i, c=c: (c[i] is None, c[i] if c[i] is not None else 0, i)) for c in cases]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(st.tuples(st.lists(st.one_of(st.none(), st.text("ab", max_size=2)), max_size=4),
                            st.lists(st.one_of(st.none(), st.text("xy", max_size=2)), max_size=4)), min_size=1, max_size=8),
    keep_empty=st.booleans(),
    by_first=st.booleans(),
)
def test_explode_slots_equals_zipping(spark, rows, keep_empty, by_first):
    from scriptorium.operators.nesting import explode_slots

    data = [(str(i), a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "record_id string, a array<string>, b array<string>")
    count = F.size("a") if by_first else None
    got = sorted(
        tuple(r) for r in explode_slots(df, ["record_id"], {"a": F.col("a"), "b": F.col("b")}, count=count,
                                        keep_empty=keep_empty).collect()
    )
    want = []
    for rid, a, b in data:
        n = len(a) if by_first else max(len(a), len(b))
        for i in range(n):
            want.append((rid, i + 1, a[i] if i < len(a) else None, b[i] if i < len(b) else None))
        if n == 0 and keep_empty:
            want.append((rid, 0, None, None))
    assert got == sorted(want, key=lambda t: (t[0], t[1]))
