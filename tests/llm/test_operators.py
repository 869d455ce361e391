"""Each corpus operation against a plain version of its rule, over small rows made up here."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from scriptorium.llm import components, credentials, mixing, packing, passages, quality, rendering, simhash, urls, vectors, warc

DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["the", "of", "and", "sea", "ship", "é x", "wind", "Tree,", "x'y", "12", "\u001c"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(90))), f"s{i % 3}", "own") for i in range(80)]
    shared = " ".join(f"w{i}" for i in range(60))
    rows += [(80, f"a b {shared} c", "s0", None), (81, f"d\n{shared[30:]} e {shared}", "s1", None), (82, shared, None, None)]
    rows += [(83, shared, None, None), (83, shared, None, None), (84, None, "s0", None), (85, "", "s0", None), (None, "x y", "s1", None)]
    return spark.createDataFrame(rows, DOCS)


def test_quality_counts(docs):
    for row in quality.apply_rules(docs).collect():
        words = (row.text or "").encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.keep_good(docs).columns == docs.columns


def test_simhash_finds_every_close_pair(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150, dtype=np.int64)
    flips = [b ^ int(sum(1 << int(k) for k in rng.choice(63, n, replace=False))) for b in base for n in (1, 2, 3, 4)]
    prints = sorted({int(x) for x in [*base, *flips, 0, -1, -2]})
    found = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    wanted = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in found} == wanted


def test_one_row_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == simhash.near_duplicates(docs).select("root").distinct().count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_that_grow_with_the_texts_are_not_broadcast(spark, docs):
    assert "Broadcast" not in _plan(simhash.near_duplicates(docs))
    assert "Broadcast" not in _plan(simhash.drop_near_duplicates(docs))
    assert "Broadcast" not in _plan(components._hang(spark.createDataFrame([(1, 2), (2, 1)], "a long, b long"), larger_only=False))


def test_plan_of_a_mix_is_not_broadcast(docs):
    assert "SortMergeJoin" in _plan(mixing.repeat_documents(docs))


def test_passages_match_a_search_of_all_windows(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    seen, wanted = {}, {}
    for r in rows:
        words = (r.text or "").encode().split()
        for i in range(len(words) - 19):
            key = tuple(words[i : i + 20])
            seen[key] = min(seen.get(key, (r.doc_id, i)), (r.doc_id, i))
    for r in rows:
        words = (r.text or "").encode().split()
        gone = {i + k for i in range(len(words) - 19) if seen[tuple(words[i : i + 20])] < (r.doc_id, i) for k in range(20)}
        wanted[r.doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = passages.remove_repeated_passages(docs).where("doc_id is not null").collect()
    assert len(found) == len(rows)
    assert all((r.n_words, r.n_removed, r.kept) == wanted[r.doc_id] for r in found)


def test_packed_ids_are_the_tokenizers(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs.where("doc_id != 83"), path).collect()
    for r in docs.where("doc_id != 83").collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(p.ids for p in own) == ids.tobytes()
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + len(p.ids) // 4
    assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())


def test_secrets_are_confirmed_by_structure():
    # All credentials here are made up for the test.
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    fake = base64.urlsafe_b64encode(b'{"a":1, "b": 22222}').decode().rstrip("=")
    key = base64.b64encode(b"\x30\x2a\x02\x01\x00\x04\x20" + b"k" * 32 + b"\x05\x00\x05").decode()
    good = base64.b64encode(b"\x30\x27\x02\x01\x00\x04\x20" + b"k" * 32 + b"\x05\x00").decode()
    kinds = lambda text: [s[0] for s in credentials.find_spans(text)]
    assert kinds(f"x {header}.e30.abc y {fake}.e30.abc") == ["signed"]
    assert kinds(f"{key} and {good}") == ["key"]
    assert credentials.find_spans("Token = 'abcdef' AKIA" + "Z" * 16 + " " + "0f" * 12) == [
        ("assign", 0, 15), ("access", 17, 37), ("hex", 38, 62),
    ]
    assert kinds("password: abc") == []


def test_keys_inside_strings_are_found():
    # The key is made up for the test.
    body = base64.encodebytes(b"\x30\x81\x87\x02\x01\x00\x04\x81\x7f" + b"\xff" * 127 + b"\x05\x00").decode()
    pem = f"-----BEGIN PRIVATE KEY-----\n{body}-----END PRIVATE KEY-----"
    once = json.dumps(pem + "\n")
    for text in (pem, once, json.dumps(once), once.replace("\\n", "\\r\\n").replace("/", "\\/")):
        (span,) = [s for s in credentials.find_spans(text) if s[0] == "key"]
        assert text[span[1] :].startswith("-----BEGIN") and text[: span[2]].endswith("KEY-----")


def test_keys_and_tokens_in_other_wrappings():
    # All credentials here are made up for the test.
    encode = lambda data: base64.b64encode(data).decode()
    kinds = lambda text: [s[0] for s in credentials.find_spans(text)]
    body = encode(b"\x30\x27\x02\x01\x00\x04\x20" + b"k" * 32 + b"\x05\x00")
    pem = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n"
    assert kinds(pem) == kinds(f"data: {encode(pem.encode())}") == ["key"]
    header = base64.urlsafe_b64encode(b'{ \n"alg" : "HS256"}').decode().rstrip("=")
    spaced = base64.urlsafe_b64encode(b' {"alg": "HS256"}').decode().rstrip("=")
    assert kinds(f"x {header}.e30.abc {spaced}.e30.abc a.b.c {'x' * 30}.y.z") == ["signed", "signed"]
    assert kinds(f"jwt-{base64.urlsafe_b64encode(json.dumps({'alg': 'none'}).encode()).decode().rstrip('=')}.e30.abc") == ["signed"]
    field = lambda data: len(data).to_bytes(4, "big") + data
    key = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"s" * 136)
    assert kinds(f"x {encode(key)} y {encode(key[:-3])}") == ["key"]
    assert kinds(encode(b"openssh-key-v1\0 is the mark of a key file, not a key")) == []


def test_redaction_leaves_all_else(spark):
    # The key id is made up for the test.
    secret = "AKIA" + "Z" * 16
    docs = spark.createDataFrame([(1, f"é {secret}, {secret}."), (2, None), (3, "none")], "doc_id long, text string")
    assert [r.text for r in credentials.redact(docs).orderBy("doc_id").collect()] == ["é [redacted], [redacted].", None, "none"]


def test_quality_keeps_columns_with_the_names_of_its_counts(spark):
    text = "The ship went out to sea with the wind, and the crew sang of home until night came over them.\n" * 1
    rows = spark.createDataFrame([(1, text + "They had bread and water for the week, but not much more than that.", "mine", "own")], "doc_id long, text string, kept string, n_words string")
    kept = quality.keep_good(rows, rules=[])
    assert kept.columns == rows.columns and [tuple(r)[2:] for r in kept.collect()] == [("mine", "own")]


def test_packing_takes_time_in_proportion():
    windows = packing._Windows(0)
    start = time.process_time()
    windows.add(1, 0, bytes(4 * 10_000_000), 10_000_000)
    assert time.process_time() - start < 3
    assert sum(len(row[2]) for row in windows.out) + sum(len(p[2]) for w in windows.open for p in w[1]) == 4 * 10_000_000


def test_mix_reaches_targets(docs):
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in {r.source for r in mixed}:
        rows = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_mix_makes_up_for_large_documents(spark):
    rng = random.Random(2)
    rows = [(i, f"s{i % 6}", 10_000 if i < 6 else rng.randrange(80, 121)) for i in range(1206)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    chosen = mixing.choose_copies(sizes, targets.withColumn("target", F.col("source_size") * 0.5)).collect()
    assert len(chosen) == len(rows)
    for source in {r.source for r in chosen}:
        own = [r for r in chosen if r.source == source]
        assert abs(sum((r.copies + r.extra) * r.size for r in own) - own[0].target) <= 120


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 16))
    points = [(centres[i % 6] + 0.22 * rng.standard_normal(16)).tolist() for i in range(120)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, points[0]]
    rows = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vectors.near_duplicates(rows).collect()}
    x = np.array([*points, points[0]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in [*range(120), 123]] == links.tolist()
    assert [found[i].kept for i in (120, 121, 122)] == [True] * 3


def test_vectors_are_stored_once_and_meet_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 10)
    rows = spark.range(95).selectExpr("id AS vec_id", "array(cos(id), sin(id), 0.5D) AS embedding")
    parts, kind = vectors.packed_parts(rows)
    assert parts.count() >= 10
    assert sorted(r.first_id for r in parts.selectExpr("explode(first_id) AS first_id").collect()) == list(range(95))
    assert "Exchange" not in _plan(vectors.links_between(parts, kind, 0.95))


def test_archive_round_trip_ignores_records_inside_payloads(spark, tmp_path):
    # The second payload imitates a record to mislead the reader.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "é" * 700), (2, None, inner * 40), (3, "u\n", "é" * 700), (4, "u", None), (5, "u", "")]
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    records = warc.read_archive(spark, folder, stretch=500)
    written = "".join(r.value for r in spark.read.text(folder).collect())
    assert len(re.findall(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", written)) == len(pages)
    rows = {r.page_id: r for r in warc.page_digests(records).collect()}
    assert len(rows) == records.count() == 5
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    assert (rows[1].record_type, rows[1].refers_to, rows[3].record_type) == ("revisit", 3, "response")


def test_archive_with_very_long_urls(spark, tmp_path):
    pages = [(1, "u", "a"), (2, "data:," + "x" * 300_000, "b"), (3, "u", "c"), (4, "data:," + "y" * 70_000, "d"), (5, "u", "e")]
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    for stretch in (50_000, 1 << 20):
        rows = warc.read_archive(spark, folder, stretch=stretch).collect()
        assert sorted((r.target_uri, bytes(r.payload).decode()) for r in rows) == sorted((u, h) for _, u, h in pages)


def test_urls_by_rule_and_by_trust(spark):
    link = '<a href="http://bad.net/x">'
    pages = [(1, "http://A.example.net/en/1", ""), (2, "http://bad.net/", ""), (3, "http://farm.org/en?x", link), (4, None, None)]
    found = {r.page_id: r for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [(found[i].rule, found[i].verdict) for i in (1, 2, 3, 4)] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "block"), (None, "allow"),
    ]


def test_distrust_reaches_all_hosts_that_link_to_a_blocked_one(spark):
    bad, good = '<a href="http://bad.net/x">', "".join(f'<a href="http://h{i}.org/">' for i in range(9))
    pages = [(0, "http://bad.net/", ""), *((i, f"http://farm{i}.org/", bad) for i in range(1, 7)), (7, "http://guide.org/", bad + good)]
    found = {r.page_id: r.verdict for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**dict.fromkeys(range(7), "block"), 7: "allow"}


def test_trust_in_a_ring_of_hosts_settles(spark):
    # Made-up hosts in a ring, with a shortcut: the exact scores solve a linear system.
    share = np.roll(np.eye(5), 1, axis=1)
    share[0] = [0, 0.25, 0, 0.75, 0]
    links = [(f"h{i}", f"h{j}", int(4 * share[i, j])) for i, j in zip(*np.nonzero(share))]
    trust, distrust = np.array([1.0, 0, 0, 0, 0.5]), np.array([0, 0, 1.0, 0, 0])
    seeds = [(f"h{i}", float(trust[i]), float(distrust[i])) for i in range(5)]
    found = urls.spread(
        spark.createDataFrame(links, "source string, target string, n long"),
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
    ).orderBy("host").collect()
    for name, seed, passed in (("trust", trust, share.T), ("distrust", distrust, share)):
        exact = np.linalg.solve(np.eye(5) - urls.DAMPING * passed, seed)
        assert np.allclose([r[name] for r in found], exact, atol=0.01 * (trust + distrust).sum() / (1 - urls.DAMPING))


def test_rendering_keeps_layout():
    page = "<title>t</title><p>One<p>Two<ul><li>a<li>b</ul><table><tr><td>long<td>1<tr><td>x<td>2</table><b hidden>no</b>"
    assert rendering.visible_text(page) == "One\n\nTwo\n\n- a\n- b\n\nlong  1\nx     2"
    assert rendering.visible_text("") == "" and rendering.visible_text("a <b") == "a <b"


def test_rendering_ends_a_head_without_end_tag():
    assert rendering.visible_text("<head><title>T</title><h1>A</h1><p>text") == "A\n\ntext"
    assert rendering.visible_text("<html><head>\n<meta charset=utf-8><style>b{}</style>\nplain <b>text</b>") == "plain text"


def test_rendering_keeps_all_of_a_table():
    text = rendering.visible_text
    assert text("<table><tr><form><td>x</td></form><td>y</td> after</tr></table>") == "after\n\nx  y"
    assert text("<table><tbody><td>a<td>b<tr><td>c</table>") == "a  b\nc"
    assert text("<table><tr><td>a<table><tr><td>b</table>c<td>d</table>e") == "a\n\nb\n\nc\n\nd\n\ne"


def test_rendering_keeps_blocks_in_cells():
    page = "<div><table><tr><td><div><div>a</div>b</div><p>c</p><ul><li>d<li>e</ul></td><td>f</td></tr><tr><td>g<br>h<td>i</table></div>"
    assert rendering.visible_text(page) == "a\nb\n\nc\n\n- d\n- e\n\nf\n\ng h  i"


def test_rendering_shows_formulas_labels_and_choices():
    text = rendering.visible_text
    formula = "<mi>x</mi><mo>=</mo><mfrac><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow><msup><mi>b</mi><mn>2</mn></msup></mfrac>"
    assert text(f"<math><semantics><mrow>{formula}</mrow><annotation>tex</annotation></semantics></math>") == "x=(a+1)/(b^2)"
    assert text("<svg><title/><desc>no</desc><defs><text>no</text></defs><text>A</text><text>B</text></svg>") == "A B"
    options = "<option>one<option selected>two<option>three</select> end"
    assert text(f"pick <select>{options}") == "pick two end"
    assert text(f"pick <select multiple>{options}") == "pick one two three end"
    assert text("<mfrac>1 <mn>2</mn></mfrac> <select><option>a<input>b") == "1/2 a b"
    assert "deep" in text("<mfrac>" * 5000 + "deep")
    assert text("<select><option disabled>one<option>two<optgroup><option>three</select>") == "two"


def test_rendering_survives_deep_nesting():
    for start in ("<div>", "<ul><li>", "<table><tr><td>", "<b>"):
        text = rendering.visible_text(start * 5000 + "deep" + "</b></div></li></ul>" * 5000 + "end")
        assert "deep" in text and text.endswith("end")


def test_rendering_reads_quotes_only_as_values():
    text = rendering.visible_text
    assert text("<p class=it's>Hello</p> <p>I don't know</p>") == "Hello\n\nI don't know"
    assert text('<a href="x"">link</a> <b title=">">bold</b> <i title = \'<p>\'>it</i>') == "link bold it"
    assert text("a<!-->b<p>c") == "ab\n\nc" and text("a<!--->b<!-- <p> --!>c") == "abc"
    assert text("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"
    start = time.process_time()
    for tags in ('<a href="x>' * 8001, "<a href='x>" + '<b title="' * 8000, "<b " * 8000, "<b><table><td>" + "<i>" * 20000 + "</b>" * 20000):
        text(tags)
    assert time.process_time() - start < 4


def test_rendering_keeps_hidden_what_is_nested_deeply():
    for depth in (10, 255, 256, 257, 300, 3000):
        page = "<div>" * depth + "a<div hidden><p>no</p>no<b>no</b></div>b<p>c" + "</div>" * depth + "d"
        assert rendering.visible_text(page).split() == ["ab", "c", "d"]


def test_rendering_aligns_cells_that_span():
    text = rendering.visible_text
    assert text("<table><tr><th colspan=2>Name<th>Age<tr><td>Ann<td>Lee<td>7</table>") == "Name      Age\nAnn  Lee  7"
    assert text("<table><tr><td rowspan=2>x<td>one<td>1<tr><td>two<td>2<tr><td>y<td>three<td>3</table>") == "x  one    1\n   two    2\ny  three  3"
    assert text("<table><tr><td colspan=2>a very long heading<td>z<tr><td>a<td>b<td>c</table>") == "a very long heading  z\na  b                 c"
    assert text("<table><tr><td colspan=9999999999999>a<tr><td rowspan=0>b<td>c<tr><td>d</table>") == "a\nb  c\n   d"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (quality.apply_rules(none), simhash.near_duplicates(none), mixing.mix(none), passages.remove_repeated_passages(none)):
        assert result.count() == 0
