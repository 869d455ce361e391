"""WARC archives: writing pages as records and reading archives in parallel.

Writing. Of pages with the same payload of at least 1000 bytes, the one with
the largest id is stored as a ``response``; the others become ``revisit``
records that refer to it. Spark's text writer makes the files, with the blank
lines that end a record as its line separator.

Reading. An archive has no index, and a payload may itself hold what looks
like a record. Each task searches a stretch of a file for places where a
record could start and follows their stated lengths to the first offset behind
the stretch. These jumps are chained from the start of the file by pointer
doubling; only stretches entered by that chain are read, from the offset where
it enters. Nothing that merely lies inside a payload is reached.

Null html is an empty payload. Rows that share the largest id of a group are
all stored as responses, and a page without an id neither refers nor is
referred to. An empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.steps import saved
from scriptorium.sources.images import arrow_uri

MAGIC = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
MIN_SHARED = 1000
#: Bytes of a file that one task searches, and that it holds at once.
STRETCH = 32 << 20
#: Bytes read for a header at first; a longer one is read on to its end.
HEADER = 1 << 16
PAGE_URN = "urn:page:"
_LENGTH = re.compile(rb"\r\n[ \t]*content-length[ \t]*:(.*?)(?=\r\n)", re.IGNORECASE | re.DOTALL)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a folder of WARC files."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    sized = pages.select(
        "page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size")
    ).where(F.col("page_id").isNotNull() & (F.col("size") >= MIN_SHARED))
    groups = sized.groupBy("digest").agg(F.max("page_id").alias("first"), F.min("page_id").alias("last")).where("first != last")
    repeats = saved(
        sized.join(groups, "digest").where("page_id != first").select("page_id", "digest", "first").distinct(), "warc-revisits"
    )
    page = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    joined = page.join(repeats, ["page_id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "")
    header = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{PAGE_URN}"), "first", F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    record = F.concat(F.concat_ws("\r\n", *header), F.lit("\r\n\r\n"), body)
    joined.select(record.alias("value")).write.option("lineSep", END.decode()).text(path)


def _header(data: bytes, at: int) -> tuple[dict[str, str], int] | None:
    """Fields of the record that starts at ``at`` and the offset of its content, or None if it isn't one."""
    if not data.startswith(MAGIC, at) or (stop := data.find(END, at)) < 0:
        return None
    lines = data[at + len(MAGIC) : stop].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return (fields, stop + len(END)) if fields.get("content-length", "").isdigit() else None


def _read_on(file: BinaryIO, data: bytes, at: int) -> bytes:
    """``data`` and what follows it in the file, until a header's end comes at or behind ``at``."""
    while data.find(END, at) < 0 and (more := file.read(max(HEADER, len(data)))):
        data += more
    return data


def _jumps(file: BinaryIO, start: int, end: int) -> list[tuple[int, int]]:
    """For each possible record in [start, end), the first offset at or behind ``end`` that its chain reaches."""
    file.seek(start)
    data = file.read(end - start + HEADER)
    found, at = [], data.find(MAGIC, 0, end - start + len(MAGIC) - 1)
    stop, length = -1, None
    while at >= 0:
        if stop < at:
            # Places before the same blank line share the length stated last.
            data = _read_on(file, data, at)
            if (stop := data.find(END, at)) < 0:
                break
            length = None
            for length in _LENGTH.finditer(data, at, stop + 2):
                pass
        if length and length.start() >= at and length[1].strip().isdigit():
            found.append((start + at, start + stop + len(END) + int(length[1]) + len(END)))
        at = data.find(MAGIC, at + 1, end - start + len(MAGIC) - 1)
    leaves: dict[int, int] = {}
    for offset, successor in reversed(found):
        if successor >= end:
            leaves[offset] = successor
        elif successor in leaves:
            leaves[offset] = leaves[successor]
    return list(leaves.items())


def _open(path: str) -> BinaryIO:
    system, name = fs.FileSystem.from_uri(arrow_uri(path))
    return system.open_input_file(name)


def _entries(jumps: DataFrame, files: DataFrame) -> DataFrame:
    """(path, at): the offsets at which the chain from the start of each file enters a stretch.

    Pointer doubling: after k steps every reached offset knows the place 2**k
    jumps ahead, so the number of steps is the logarithm of the stretches.
    """
    reached = saved(files.select("path", F.lit(0).cast("long").alias("at")), "warc-entries")
    step, known = 0, reached.count()
    while known:
        landed = reached.join(jumps, ["path", "at"]).select("path", F.col("to").alias("at"))
        reached = saved(reached.union(landed).distinct(), f"warc-entries{step}")
        before, known = known, reached.count()
        if known == before:
            break
        ahead = jumps.select("path", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = saved(jumps.join(ahead, ["path", "to"]).select("path", "at", F.col("beyond").alias("to")), f"warc-jumps{step}")
        step += 1
    return reached


def read_archive(spark: SparkSession, path: str, stretch: int = STRETCH) -> DataFrame:
    """All records of the WARC files in a folder.

    Returns ``path``, ``record_offset``, ``record_type``, ``record_id``,
    ``target_uri``, ``payload_digest``, ``refers_to`` and ``payload`` (binary).
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size")).where("size > 0")
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(stretch).cast("long")))
    stretches = saved(
        files.select("path", "size", begins.alias("begin")).withColumn("end", F.least(F.col("begin") + stretch, "size")), "warc-stretches"
    )
    tasks = max(stretches.count(), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    found = _jumps(file, row["begin"], row["end"])
                yield pa.RecordBatch.from_pydict(
                    {"path": [row["path"]] * len(found), "at": [a for a, _ in found], "to": [b for _, b in found]},
                    schema=pa.schema([("path", pa.string()), ("at", pa.int64()), ("to", pa.int64())]),
                )

    jumps = saved(stretches.repartition(tasks, "path", "begin").mapInArrow(search, "path string, at long, to long"), "warc-jumps")
    entries = _entries(jumps, stretches.select("path").distinct())
    begin = (F.floor(F.col("at") / stretch) * stretch).cast("long")
    entered = stretches.join(entries.withColumn("begin", begin), ["path", "begin"]).where("at < size")

    names = ("record_type", "record_id", "target_uri", "payload_digest", "refers_to")
    fields = ("warc-type", "warc-record-id", "warc-target-uri", "warc-payload-digest", "warc-refers-to")
    schema = pa.schema(
        [("path", pa.string()), ("record_offset", pa.int64()), *((n, pa.string()) for n in names), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    yield from _records(file, row)

    def _records(file: BinaryIO, row: dict) -> Iterator[pa.RecordBatch]:
        at, rows, held = row["at"], [], 0
        file.seek(at)
        data = file.read(row["end"] - at)
        base = at
        while at < row["end"]:
            head = _header(data, at - base)
            if head is None:
                file.seek(at)
                head, base = _header(data := _read_on(file, file.read(HEADER), 0), 0), at
            if head is None:
                raise ValueError(f"{row['path']} has no record at {at}")
            content, size = head[1], int(head[0]["content-length"])
            if content + size > len(data):
                file.seek(base + content)
                payload = file.read(size)
            else:
                payload = data[content : content + size]
            rows.append((row["path"], at, *(head[0].get(f) for f in fields), payload))
            held += size
            at = base + content + size + len(END)
            if held >= 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    kinds = "path string, record_offset long, " + ", ".join(f"{n} string" for n in names) + ", payload binary"
    return entered.select("path", "at", "end").repartition(tasks, "path", "at").mapInArrow(read, kinds)


def _page_of(urn: str) -> Column:
    return F.nullif(F.regexp_extract(F.coalesce(urn, F.lit("")), f"{PAGE_URN}(-?[0-9]+)", 1), F.lit("")).cast("long")


def page_digests(records: DataFrame) -> DataFrame:
    """Page id, payload length and digest, record type and reference of every record that stands for a page.

    Digests of stored payloads are computed from what was read. A revisit
    stores none and takes its length from the record that it refers to.
    """
    stored = F.col("record_type") == "response"
    rows = saved(
        records.select(
            _page_of("record_id").alias("page_id"),
            F.when(stored, F.octet_length("payload").cast("long")).alias("size"),
            F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
            "record_type",
            _page_of("refers_to").alias("refers_to"),
        ),
        "warc-pages",
    )
    originals = rows.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("size").alias("full_size")
    )
    return rows.join(originals.distinct(), ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("size", "full_size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
