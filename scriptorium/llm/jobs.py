"""Corpus jobs over whole tables, each a function of the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import alignment, credentials, mixing, packing, passages, quality, rendering, simhash, urls, vectors, warc
from scriptorium.session import new_output_dir
from scriptorium.sources.catalogue import read_table

#: Tokenizer files, in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.apply_rules(read_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "failed_rules")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = credentials.scan(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [_of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of the documents lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    length = (F.octet_length("ids") / packing.WIDTH).cast("long")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url, by rule or by the trust in its host."""
    return urls.judge(read_table(spark, data_dir, "pages"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list what they hold."""
    folder = new_output_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    return warc.page_digests(warc.read_archive(spark, folder))


def render_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return rendering.render(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses to passages that occur earlier, and a digest of what stays."""
    cleaned = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are in all."""
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = alignment.align(read_table(spark, data_dir, "documents"), byte_file, piece_file)
    return alignment.weigh_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
