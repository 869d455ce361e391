"""The image store as tables: a recursive file listing and the page tags of TIFF headers.

Listing: tasks list the folders of one level after the other with PyArrow's
filesystem layer, so a store with millions of files is listed in parallel.
Every file is listed, hidden ones and names starting with ``_`` included
(Spark's own file sources skip those).

Tags: each task opens its TIFF files and reads the first image directory, the
ImageDescription tag (270) and the XMP packet (tag 700), whose ``dc:title``
and ``dc:source`` carry the page title and the source shelfmark. They mostly
lie in the first few kilobytes, which one request fetches; of the pixel data,
no more than that is read. A file that cannot be read gives a row with an
``error`` instead of failing the job.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.session import new_output_dir

#: Folders that a task lists and files that it opens; waiting for the store takes most of that time.
FOLDERS_PER_TASK, FILES_PER_TASK = 8, 200
#: From this number of tasks on, each takes more, up to so many times as much, as starting a task takes time too.
MANY_TASKS, MORE_PER_TASK = 100, 25
#: Bytes at the start of a file that are fetched at once.
START_BYTES = 4096

LISTING_SCHEMA = "path string, folder string, file_name string, size_bytes bigint, modified_at timestamp"
TAGS_SCHEMA = "path string, title string, source string, description string, error string"

# TIFF tag numbers read from the header.
IMAGE_DESCRIPTION = 270
XMP_PACKET = 700


# Hadoop's names for stores, and the names PyArrow knows them by.
_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "file:///": "file:///", "file:/": "file:///"}


def arrow_uri(uri: str) -> str:
    """A Spark/Hadoop path as PyArrow's filesystem layer names it: that wants spaces and the like encoded."""
    for hadoop, arrow in _SCHEMES.items():
        if uri.startswith(hadoop):
            uri = arrow + uri[len(hadoop):]
            break
    scheme, mark, place = uri.partition("://")
    return scheme + mark + quote(place, safe="/:@") if mark else uri


def _tasks(items: int, per_task: int) -> int:
    """How many tasks share so many folders or files."""
    return min(items // per_task + 1, max(MANY_TASKS, items // (per_task * MORE_PER_TASK) + 1))


def filesystem_of(uri: str):
    """PyArrow's filesystem for a Spark/Hadoop path, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(uri))


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies directly in each folder, files and folders alike."""
    from pyarrow import fs

    columns = ["path", "folder", "file_name", "size_bytes", "modified_at", "is_folder"]
    for batch in batches:
        for root in batch["path"]:
            filesystem, base = filesystem_of(root)
            scheme = root[: len(root) - len(base)] if root.endswith(base) else ""
            found = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
            for start in range(0, len(found), 10_000):
                rows = []
                for info in found[start : start + 10_000]:
                    parent, _, name = info.path.rpartition("/")
                    is_folder = info.type == fs.FileType.Directory
                    rows.append((scheme + info.path, parent.rpartition("/")[2], name, info.size or 0, info.mtime, is_folder))
                yield pd.DataFrame(rows, columns=columns)


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: path, parent folder name, file name, size and modification time.

    The tree is listed level by level. Tasks list the folders of a level and
    write what they find to the shared work folder, from where the next level
    takes its folders, so no name passes through the driver.
    """
    folder = new_output_dir(spark, "listing")
    schema = f"{LISTING_SCHEMA}, is_folder boolean"
    below, level = spark.createDataFrame([(root.rstrip("/"),)], "path string"), 0
    while n := below.count():
        path = f"{folder}/level={level}"
        # A stated number of tasks is kept, though the rows are few and short.
        below.repartition(_tasks(n, FOLDERS_PER_TASK), "path").mapInPandas(_entries, schema).write.parquet(path)
        below, level = spark.read.schema(schema).parquet(path).where("is_folder").select("path"), level + 1
    return spark.read.schema(schema).parquet(f"{folder}/level=*").where("not is_folder").drop("is_folder")


def _xmp_value(xmp: str, name: str) -> str | None:
    """Text of ``dc:<name>`` in an XMP packet (the first ``rdf:li`` of a language alternative)."""
    m = re.search(rf"<dc:{name}\b[^>]*>(.*?)</dc:{name}>", xmp, re.S)
    if not m:
        return None
    body = m.group(1)
    li = re.search(r"<rdf:li\b[^>]*>(.*?)</rdf:li>", body, re.S)
    text = li.group(1) if li else body
    return (
        text.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"').replace("&apos;", "'").replace("&amp;", "&")
    )


def tiff_header_tags(read) -> dict:
    """Title, source and description from a TIFF header, using ``read(offset, size) -> bytes``.

    Classic TIFF (4-byte offsets) and BigTIFF (8-byte offsets) are read, in
    either byte order; only the first image directory is looked at.
    """
    head = read(0, 16)
    if head[:2] == b"II":
        order = "<"
    elif head[:2] == b"MM":
        order = ">"
    else:
        raise ValueError("not a TIFF file")
    version = struct.unpack(order + "H", head[2:4])[0]
    if version == 42:
        ifd = struct.unpack(order + "I", head[4:8])[0]
        count = struct.unpack(order + "H", read(ifd, 2))[0]
        size, layout, first = 12, "HHI4s", ifd + 2
    elif version == 43:
        ifd = struct.unpack(order + "Q", head[8:16])[0]
        count = struct.unpack(order + "Q", read(ifd, 8))[0]
        size, layout, first = 20, "HHQ8s", ifd + 8
    else:
        raise ValueError(f"unknown TIFF version {version}")
    entries = read(first, size * count)
    found = {}
    for k in range(count):
        tag, typ, n, value = struct.unpack(order + layout, entries[size * k: size * k + size])
        if tag not in (IMAGE_DESCRIPTION, XMP_PACKET):
            continue
        # ASCII (2) and BYTE/UNDEFINED (1, 7) values take one byte per item; short values sit inline.
        inline = len(value)
        if n <= inline:
            data = value[:n]
        else:
            offset = struct.unpack(order + ("I" if inline == 4 else "Q"), value)[0]
            data = read(offset, n)
        found[tag] = data
    description = found.get(IMAGE_DESCRIPTION, b"").split(b"\x00", 1)[0].decode("utf-8", "replace") or None
    xmp = found.get(XMP_PACKET, b"").decode("utf-8", "replace")
    return {"title": _xmp_value(xmp, "title"), "source": _xmp_value(xmp, "source"), "description": description}


def _read_tags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path in batch["path"]:
            try:
                filesystem, p = filesystem_of(path)
                with filesystem.open_input_file(p) as fh:
                    def read(offset: int, size: int, fh=fh, start=fh.read(START_BYTES)) -> bytes:
                        if offset + size <= len(start):
                            return start[offset : offset + size]
                        fh.seek(offset)
                        return fh.read(size)

                    tags = tiff_header_tags(read)
                out.append((path, tags["title"], tags["source"], tags["description"], None))
            except Exception as exc:
                out.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["path", "title", "source", "description", "error"])


def read_tiff_tags(files: DataFrame, path: str = "path") -> DataFrame:
    """Header tags of every file listed in ``files[path]``: ``(path, title, source, description, error)``.

    The files are counted first, so that each task gets a few hundred of them,
    or a few thousand in a large store, however short their rows are. Each
    file is opened once, for its header only.
    """
    paths = files.select(F.col(path).alias("path")).distinct()
    return paths.repartition(_tasks(paths.count(), FILES_PER_TASK), "path").mapInPandas(_read_tags, TAGS_SCHEMA)


def master_tiffs(listing: DataFrame) -> DataFrame:
    """Master TIFF images of a listing: under a ``Masters`` folder and named ``.tif``."""
    return listing.where(F.col("path").contains("/Masters/") & F.col("file_name").endswith(".tif"))
