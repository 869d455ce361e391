"""Secret scans that confirm what they report by its structure.

Three kinds of span follow fixed patterns: ``assign`` (a named password, token
or key with its value), ``access`` (access key ids) and ``hex`` (long hex
strings). Two more are reported only after decoding: ``signed`` for tokens
whose header is JSON that names an algorithm, and ``key`` for base64 or hex
text that decodes to a private key, recognised by lengths that nest exactly.

Spans count code points and exclude their end. A null or empty text has none.
Texts of any length are searched whole and repeated rows each. Other columns
pass through unchanged; ``spans`` replaces a column of that name. An empty
table gives an empty table.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "signed", "key")
SPAN = "array<struct<kind string, start int, end int>>"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Everything else that can be a secret lies in a run of these characters.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ANY_HEX = re.compile(r"(?:[0-9a-fA-F]{2}){24,}")
#: A token starts where its word does, or inside one where its header opens.
_SIGNED = tuple(
    re.compile(start + r"[A-Za-z0-9_-]{9,}+\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*") for start in ("(?<![A-Za-z0-9_-])", "eyJ")
)
#: Inside strings of JSON or source code, line ends and slashes stand behind backslashes.
_ARMOR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[nr/])+)-----END \1-----")
_BREAKS = re.compile(r"\\+[nr]|[\s\\]+")


def _decoded(text: str) -> bytes:
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None if their lengths don't."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def _is_openssh_key(data: bytes) -> bool:
    """Whether length-prefixed fields follow the mark: cipher, key derivation and its options, then the keys and the secret part."""
    at, fields = 15, []
    while at < len(data):
        if len(fields) == 3:
            fields.append(data[at : at + 4])
            at += 4
            continue
        size = int.from_bytes(data[at : at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return len(fields) >= 6 and len(fields) == 5 + int.from_bytes(fields[3], "big") and len(fields[-1]) >= 8


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: one sequence that starts with a version number and nests exactly.

    The armoured text of such a key counts too, as when it is encoded once more.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return _is_openssh_key(data)
    if data.startswith(b"-----BEGIN"):
        armor = _ARMOR.match(data.decode("latin-1"))
        return bool(armor) and is_private_key(_decoded(_BREAKS.sub("", armor[2])))
    outer = _items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _items(outer[0][1])
    return bool(inner) and len(inner) >= 3 and inner[0][0] == 2 and inner[0][1] in (b"\0", b"\1")


def is_signed_token(token: str) -> bool:
    """Whether the first part of ``token`` is a JSON header that names an algorithm."""
    try:
        header = json.loads(_decoded(token.split(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end), by start and then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    for run in _RUN.finditer(text):
        start, end = run.span()
        found += [("access", *m.span()) for m in _ACCESS.finditer(text, start, end)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text, start, end)]
        found += [("key", *m.span()) for m in _ANY_HEX.finditer(text, start, end) if is_private_key(bytes.fromhex(m[0]))]
        if end - start >= 40 and is_private_key(_decoded(run[0])):
            found.append(("key", start, end))
    if "." in text:
        found += [("signed", *m.span()) for pattern in _SIGNED for m in pattern.finditer(text) if is_signed_token(m[0])]
    if "-----BEGIN" in text:
        armored = [m.span() for m in _ARMOR.finditer(text) if is_private_key(_decoded(_BREAKS.sub("", m[2])))]
        found = [s for s in found if s[0] != "key" or not any(start <= s[1] and s[2] <= end for start, end in armored)]
        found += [("key", *span) for span in armored]
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, the secrets of every text."""

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in texts])

    return docs.withColumn("spans", spans(F.coalesce(F.col(text), F.lit(""))))


def redact(docs: DataFrame, text: str = "text", mark: str = "[redacted]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; null texts stay null."""

    def clean(body: str) -> str:
        parts, at = [], 0
        for _, start, end in find_spans(body):
            if start >= at:
                parts += [body[at:start], mark]
            at = max(at, end)
        return "".join([*parts, body[at:]])

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return docs.withColumn(text, cleaned(F.col(text)))
