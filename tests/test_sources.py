"""Readers round-trip the tables written out as sheets, dumps and JSON files."""

from __future__ import annotations

import os
import struct

from pyspark.sql import functions as F

from scriptorium.sources import sheets as S
from tests.oracle import spark_rows


def _nulled(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])


def test_keyed_csv_round_trip(spark, data_dir, tmp_path):
    ms = spark.read.parquet(f"{data_dir}/ms_objs.parquet").drop("last_modified")
    out = str(tmp_path / "ms.csv")
    ms.write.options(header="true", quoteAll="true", escape='"', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").csv(out)
    back = S.scan_keyed_csv(spark, out, key="record_id")
    assert back.columns == ms.columns
    assert sorted(map(repr, spark_rows(back))) == sorted(map(repr, spark_rows(_nulled(ms))))


def test_csv_tree_binds_columns_by_name(spark, tmp_path):
    # Made-up sheets with the same columns in different orders, a nested folder and a hidden file.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "b").mkdir()
    (tmp_path / "a" / "one.csv").write_text('"Title","Source"\n"t1","s1"\n', encoding="utf-8")
    (tmp_path / "a" / "b" / "two.csv").write_text('"Source","Title","Extra"\n"s2","t2","e"\n', encoding="utf-8")
    (tmp_path / "a" / ".hidden.csv").write_text('"Title"\n"nope"\n', encoding="utf-8")
    got = {(r.Title, r.Source, r.Extra, os.path.basename(r.source_file)) for r in S.scan_csv_tree(spark, str(tmp_path)).collect()}
    assert got == {("t1", "s1", None, "one.csv"), ("t2", "s2", "e", "two.csv")}


def test_csv_tree_reads_many_headers_in_one_scan(spark, tmp_path):
    # Made-up sheets: each has a column of its own, and a name of a column with a line break in it.
    for i in range(300):
        (tmp_path / f"sheet {i}%+.csv").write_text(f'\ufeff"Title ","own {i}","two\nlines"\r\n"007","v{i}","a ""b"",\nc"\r\n', encoding="utf-8")
    sheets = S.scan_csv_tree(spark, str(tmp_path))
    assert sheets._jdf.queryExecution().optimizedPlan().toString().count("Relation [_c0") == 1
    rows = sheets.collect()
    assert len(rows) == 300 and {r.Title for r in rows} == {"007"} and {r["two\nlines"] for r in rows} == {'a "b",\nc'}
    for r in rows:
        i = os.path.basename(r.source_file).split("%")[0].removeprefix("sheet ")
        assert r[f"own {i}"] == f"v{i}" and r.source_columns == ["Title", f"own {i}", "two\nlines"]
        assert sum(r[f"own {j}"] is not None for j in range(300)) == 1


def test_csv_tree_with_odd_sheets(spark, tmp_path):
    # Made-up sheets: an empty file, a header alone, short and long lines, blank and repeated names, other case.
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "head.csv").write_text("title,more\n")
    (tmp_path / "odd.csv").write_text("Title,,Title\na\nb,c,d,e\n")
    (tmp_path / "case.csv").write_text("TITLE,source_file\nf,g\n")
    sheets = S.scan_csv_tree(spark, str(tmp_path))
    assert {c.lower() for c in sheets.columns} == {"title", "_c1", "title2", "more", "source_file", "source_columns"}
    assert sorted(sheets.select("title", "_c1", "title2", "more").collect(), key=lambda r: r[0]) == [
        ("a", None, None, None), ("b", "c", "d", None), ("f", None, None, None)
    ]
    (tmp_path / "none").mkdir()
    assert S.scan_csv_tree(spark, str(tmp_path / "none")).collect() == []


def test_record_dump_round_trip(spark, data_dir, tmp_path):
    bibs = spark.read.parquet(f"{data_dir}/bibs.parquet")
    out = str(tmp_path / "dump")
    bibs.select(F.col("record_id").alias("id"), F.struct(*[c for c in bibs.columns if c != "record_id"]).alias("fields")).write.json(out)
    fields = bibs.drop("record_id").schema
    back = S.scan_record_dump(spark, out, fields).withColumnRenamed("id", "record_id")
    assert sorted(map(repr, spark_rows(back))) == sorted(map(repr, spark_rows(bibs)))


def test_json_records_round_trip(spark, data_dir, tmp_path):
    records = spark.read.parquet(f"{data_dir}/portal_records.parquet").collect()
    for r in records:
        folder = tmp_path / r.record_kind
        folder.mkdir(exist_ok=True)
        (folder / r.file_name).write_text(r.body, encoding="utf-8")
    (tmp_path / "works" / "readme.txt").write_text("not a record", encoding="utf-8")
    got = {(r.file_name, r.record_kind, r.body) for r in S.scan_json_records(spark, str(tmp_path)).collect()}
    assert got == {(r.file_name, r.record_kind, r.body) for r in records}


def _bigtiff(description: bytes, xmp: bytes, order: str = "<") -> bytes:
    # A made-up minimal BigTIFF header with two tags stored out of line.
    mark = b"II" if order == "<" else b"MM"
    head = mark + struct.pack(order + "HHHQ", 43, 8, 0, 16)
    entries = [(270, 2, description), (700, 1, xmp)]
    data_at = 16 + 8 + 20 * len(entries) + 8
    ifd = struct.pack(order + "Q", len(entries))
    blobs = b""
    for tag, typ, blob in entries:
        ifd += struct.pack(order + "HHQQ", tag, typ, len(blob), data_at + len(blobs))
        blobs += blob
    return head + ifd + struct.pack(order + "Q", 0) + blobs


def test_bigtiff_headers_in_both_byte_orders():
    from scriptorium.sources.images import tiff_header_tags

    xmp = (b'<x:xmpmeta><rdf:RDF><rdf:Description><dc:title><rdf:Alt><rdf:li xml:lang="x-default">Codex 1 f. 2r'
           b"</rdf:li></rdf:Alt></dc:title><dc:source>Box &amp; 1</dc:source></rdf:Description></rdf:RDF></x:xmpmeta>")
    for order in "<>":
        blob = _bigtiff(b"A long description\x00", xmp, order)
        tags = tiff_header_tags(lambda off, n, b=blob: b[off:off + n])
        assert tags == {"title": "Codex 1 f. 2r", "source": "Box & 1", "description": "A long description"}


def test_a_store_is_listed_and_read_in_many_tasks(spark, tmp_path):
    from scriptorium.sources.images import list_store, read_tiff_tags

    for i in range(400):
        folder = tmp_path / f"book {i}% f#1?"
        folder.mkdir()
        (folder / "a.tif").write_bytes(b"no image")
    listing = list_store(spark, f"file://{tmp_path}")
    assert listing.select(F.input_file_name()).distinct().count() > 20
    assert listing.count() == 400
    tags = read_tiff_tags(listing)
    assert tags.select(F.spark_partition_id()).distinct().count() == 3
    assert tags.where("error like 'ValueError: not a TIFF file'").count() == 400


def test_large_stores_are_read_in_larger_tasks():
    from scriptorium.sources import images

    assert [images._tasks(n, 200) for n in (0, 400, 350_000, 20_000_000)] == [1, 3, 100, 4001]


def test_few_requests_read_a_header_and_long_tags_are_whole(tmp_path, monkeypatch):
    import pandas as pd
    from pyarrow import fs

    from scriptorium.sources import images

    reads = []

    class Counted:
        def __init__(self, file):
            self.file, self.seek = file, file.seek

        def __enter__(self):
            return self

        def __exit__(self, *error):
            self.file.close()

        def read(self, size):
            reads.append(size)
            return self.file.read(size)

    class Store:
        def open_input_file(self, path):
            return Counted(fs.LocalFileSystem().open_input_file(path))

    monkeypatch.setattr(images, "filesystem_of", lambda path: (Store(), path))
    for size, requests in ((100, 1), (10_000, 2)):
        path = tmp_path / f"{size}.tif"
        path.write_bytes(_bigtiff(b"d" * size + b"\x00", b"", "<"))
        reads.clear()
        [tags] = images._read_tags([pd.DataFrame({"path": [str(path)]})])
        assert (tags["description"][0], len(reads)) == ("d" * size, requests)
