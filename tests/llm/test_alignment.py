"""Token alignment against a plain walk over both tokenizers' byte offsets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rankloom.llm import alignment

SCHEMA = "doc_id long, text string, row string, same int, pair string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts():
    """Made-up texts: plain, foreign, very long, with token names inside, and ones that a piece model can't spell out."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghiéß", k=draw.randint(1, 8))) for _ in range(200)]
    return [None, "", " ", "\n\n", "one", "<|endoftext|> <s> </s> <0x41>", "한국어 漢字 \U0001f600", "a▁b", "\x00\x85",
            " " * 150_000 + "x", "it's  12,345 o'clock", *(" ".join(draw.choices(words, k=300)) for _ in range(8)), "one"]


def _bytes(files):
    """Functions from an id to its token's bytes, for both tokenizers."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    names = {chr(c): c for c in shown} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in shown)}
    piece = lambda i: (bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
    return a, b, lambda i: bytes(names[c] for c in a.id_to_token(i)), piece


def _expected(texts, files):
    a, b, a_bytes, b_bytes = _bytes(files)
    rows, counts = [], Counter()
    for i, text in enumerate(texts):
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = [b"".join(map(f, x)) for f, x in zip((a_bytes, b_bytes), ids, strict=True)]
        if not text or any(s != (" " + text).encode() for s in spelled):
            ids = ([], [])
        ends = []
        for f, side in zip((a_bytes, b_bytes), ids, strict=True):
            at = 0
            ends.append([at := at + len(f(t)) for t in side])
        both = sorted({*ends[0]} & {*ends[1]})
        groups, last = [], 0
        for end in both:
            groups.append([[t for t, e in zip(side, at, strict=True) if last < e <= end] for side, at in zip(ids, ends, strict=True)]
                          if len(text) < 10_000 else [[ids[0][ends[0].index(end)]], [ids[1][ends[1].index(end)]]])
            last = end
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        rows.append((i, len(ids[0]), len(ids[1]), groups, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for i, n_a, n_b, groups, links in rows:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (i, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 0.01], ids=["all shared", "rare joined"])
def test_alignment_matches_plain_offsets(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "r", 1, "p") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = sorted(map(tuple, alignment.agreement(alignment.align(docs, *files)).collect()))
    for found, want in zip(got, _expected(texts, files), strict=True):
        long = len(texts[want[0]] or "") > 10_000  # the plain walk doesn't write out groups of long texts
        assert found[:7 if long else 8] == want[:7 if long else 8]


def test_odd_rows_are_kept(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (3, "one"), (3, None)], "doc_id long, text string")
    got = alignment.agreement(alignment.align(docs, *files)).collect()
    assert sorted((r.id or 0, r.n_links) for r in got) == [(0, 2), (3, 0), (3, 1)]
    assert alignment.agreement(alignment.align(docs.limit(0), *files)).count() == 0
