"""The alignment of two tokenizers against a plain one that walks over the tokens of one text at a time."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from scriptorium.llm import alignment
from scriptorium.llm.packing import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

TEXTS = [
    None, "", " ", "   ", "a ", "  a  b   c ", "\n", "a\n b \nb\t c", "<|endoftext|> <s> </s> <unk><0x41>", "▁x", "x　y z",
    "日本語のテキスト です", "=" * 3000, "-" * 300 + "=" * 77, "\x00a", "ﬁ ½ é", "🙂🙂 👩‍👩‍👧", "\r\n\r\n x", "don't 'S we'll", "the cat sat", "the cat sat",
    " ".join(f"word{i}" for i in range(1500)),
]


@pytest.fixture(scope="module")
def plain():
    by_bytes, by_pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    by_bytes.encode_special_tokens = True
    byte = {c: b for b, c in byte_characters().items()}

    def piece(i: int) -> bytes:
        text = by_pieces.id_to_piece(i)
        return bytes.fromhex(text[3:5]) if by_pieces.is_byte(i) else text.replace("▁", " ").encode()

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        found = by_bytes.encode(f" {text}", add_special_tokens=False)
        ids, parts = [found.ids, by_pieces.encode(text)], []
        parts = [[bytes(byte[c] for c in t) for t in found.tokens], [piece(i) for i in ids[1]]]
        if any(b"".join(p) != f" {text}".encode() for p in parts):
            return []
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        cuts, start = sorted(set(ends[0]) & set(ends[1])), 0
        out = []
        for cut in cuts:
            out.append(tuple([i for i, end in zip(own, at) if start < end <= cut] for own, at in zip(ids, ends)))
            start = cut
        return out

    return groups


def test_alignment_matches_a_plain_walk(spark, plain):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(" \n\tab1.,'é日=", k=rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = {r.doc_id: r for r in alignment.weigh_links(alignment.align(docs, *FILES)).collect()}
    assert len(found) == len(texts)

    groups = [plain(t) for t in texts]
    links = [Counter((a, b) for own_a, own_b in g for a in own_a for b in own_b) for g in groups]
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    for i, (group, own) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in group)
        row = found[i]
        assert (row.n_a, row.n_b) == tuple(sum(len(g[k]) for g in group) for k in (0, 1))
        assert (row.n_groups, row.n_links) == (len(group), sum(own.values()))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if group else "")
        assert row.count_sum == sum(n * counts[pair] for pair, n in own.items())
        assert row.n_best == sum(n for pair, n in own.items() if counts[pair] == most[pair[0]])


def test_rare_links_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the cat {i} sat on x{i % 7}") for i in range(60)], "doc_id long, text string")
    rows = []
    for most in (1 << 18, 8, 0):
        monkeypatch.setattr(alignment, "MAX_FREQUENT", most)
        rows.append(sorted(map(tuple, alignment.weigh_links(alignment.align(docs, *FILES)).collect())))
    assert rows[0] == rows[1] == rows[2]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align(none, *FILES)).count() == 0
