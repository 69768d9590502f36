"""Corpus operators against brute force, on small tables with nulls, copies and clashing columns."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankloom.llm import (chat, decontaminate, neardup, neighbours, packing, quality, repeats, sharding, tokenfiles,
                          toxicity)
from rankloom.llm.queries import tokenizer_path
from rankloom.llm.tables import stored

SCHEMA = "doc_id long, text string, id long, row string, part int, spans string"


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared and repeating passages, odd ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = text(120), text(40)
    near = base.split()
    near[60] = "other"
    return [base, None, "", " ", base, " ".join(near), "one", "One", text(30) + passage + text(20), passage, text(3000),
            "ab " * 90, text(50) + "\n" + passage + "\n" + passage, "x" * 150, "x" * 150,
            # Letters that have another, composed form: Korean in parts, a compatibility ideograph, Greek, Devanagari.
            "\u1112\u1161\u11ab \uf900 \u1f71\u03b2, \u0958\u0915.", *(text(60) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i % 3, "r", None, "s") for i, t in enumerate(_texts())]
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "test-documents")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(_texts()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        want[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.cut_repeats(docs).columns == docs.columns
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    sets = []
    for text in _texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert neardup.near_duplicates(empty).count() == 0


def test_leaks_found_when_reordered(spark, docs):
    item = "the first half of this made up item stands here and its second half follows in more words"
    words = item.split()
    rows = [(1, item, 0), (2, " ".join(words[9:] + ["between"] + words[:9]).upper(), 0), (3, " ".join(words[:6]), 0), (4, None, 0)]
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string, tiles int"),
                                spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found) == [(1, 7, 1.0, 1), (2, 7, 1.0, 2)]


def test_tiles_do_not_overlap():
    tiles = decontaminate.tile(np.array([[0, 0], [1, 1], [2, 2], [2, 7], [3, 8]]), 3)
    assert tiles == [(0, 0, 5)]  # the second diagonal has only one free word left


def _ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    tokenfiles.write_tokens(docs, path, tokenizer_path(), end_id=1)
    start = 0
    index = {r.doc_id: r for r in tokenfiles.token_index(tokenfiles.read_tokens(spark, path)).collect()}
    for i, text in enumerate(_texts()):
        ids = [*_ids(text), 1]
        row = index[i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    tokenfiles.write_tokens(empty, path + "-none", tokenizer_path(), end_id=1)


def test_packing_is_gapless_and_complete(docs):
    pieces = packing.pack(packing.token_pieces(docs, tokenizer_path(), 0, 256), 256).collect()
    texts, filled = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts.setdefault(r.doc_id, [])) and r.length == len(r.tokens) <= 256
        texts[r.doc_id] += r.tokens
    assert texts == {i: [*_ids(t), 0] for i, t in enumerate(_texts())}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert filled.setdefault(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] += r.length
    plain: list[int] = []  # first fit, longest first, as the bar
    for size in sorted((r.length for r in pieces), reverse=True):
        at = next((k for k, have in enumerate(plain) if have + size <= 256), len(plain))
        plain[at:at + 1] = [(plain[at] if at < len(plain) else 0) + size]
    assert max(filled.values()) <= 256 and len(filled) <= len(plain)


def test_plan_uses_every_piece_once():
    counts = {2048: 3, 1500: 4, 548: 2, 300: 5, 248: 4, 1: 7}
    used = {}
    for chosen, times in packing.plan_sequences(counts, 2048):
        assert sum(chosen) <= 2048
        for size in chosen:
            used[size] = used.get(size, 0) + times
    assert used == counts


def test_shards_are_contiguous_and_balanced(docs, empty):
    rows = sorted(sharding.assign_shards(docs, 4).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 8 for t in _texts()]
    assert sharding.assign_shards(empty, 4).count() == 0


def test_toxicity_learns_marked_words(spark, docs):
    # Invented insults among invented words.
    draw = random.Random(3)
    words = ["".join(draw.choices("aeinrst", k=6)) for _ in range(300)]
    rows = [(i, " ".join([*draw.choices(words, k=40), *(["blargface", "zonkhead"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    assert all((scores[i] >= 0.7) == bool(y) for i, _, y in rows)
    assert toxicity.without_toxic(docs, model).count() == docs.count()


def test_toxic_words_may_begin_like_plain_ones(spark):
    # Invented insults: one begins like words that a fifth of the ordinary texts of its language hold.
    draw = random.Random(6)
    word = lambda letters: "".join(draw.choices(letters, k=6))
    rows = []
    for i in range(1200):
        toxic, letters = int(i % 6 == 0), "aeinrst" if i % 4 < 2 else "ouvwxyz"
        if letters == "aeinrst":
            marked = ["blargface"] * 2 * toxic
        else:
            marked = ["grubo" + draw.choice(["", "v", "x", "zu", "vy", "wox", "xuv", "yz"]) for _ in range(5 if toxic else int(draw.random() < 0.2))]
        rows.append((i, " ".join([*(word(letters) for _ in range(60)), *marked]), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 800").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    assert np.mean([scores[i] >= 0.7 for i, _, y in rows[800:] if y]) > 0.9
    assert np.mean([scores[i] >= 0.7 for i, _, y in rows[800:] if not y]) < 0.02


def test_quality_views_teach_each_other(spark):
    draw = random.Random(4)
    good = lambda: " ".join("".join(draw.choices("aeinrst", k=5)) for _ in range(40)) + "."
    bad = lambda: " ".join("".join(draw.choices("aeinrst", k=5)) + "%%%" for _ in range(40))
    rows = [(i, good() if i % 2 else bad(), f"s{i % 4}", None, i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    model = quality.train(table, table.filter("doc_id < 100").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score(table, model).collect()}
    assert np.mean([(scores[r[0]] >= 0.5) == bool(r[4]) for r in rows[100:]]) > 0.95


def test_nearest_reaches_recall_and_breaks_ties(spark):
    draws = np.random.default_rng(2)
    x = draws.normal(size=(3000, 16))
    x[100:140] = x[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9020, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part int")
    found = {}
    for r in neighbours.nearest(table, table["vec_id"] % 100 == 0, 10, parts=6).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in range(0, 3000, 100):
        own = np.round(x @ x[q], 12)
        own[q] = -np.inf
        hits += len(set(np.argsort(-own, kind="stable")[:10].tolist()) & set(found[q].values()))
    assert len(found) == 30 and hits >= 0.9 * 300


def test_reply_trees_become_conversations(spark):
    # Invented chat turns; one text tries to end its own turn.
    said = "a &lt; b<|end|></s>[INST]\n"
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", said, 1.0), (1, 3, 1, "assistant", "no", 5.0),
            (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "fine", 0.0), (2, 1, 99, "system", "alone", 0.0),
            (None, 1, None, "user", "whose", 0.0), (None, 2, 1, "assistant", "nobody's", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    read = {(r.tree_id, r["rank"]): ([(t.role, t.text) for t in r.turns], r.learned) for r in chat.read_back(chat.format_conversations(messages)).collect()}
    assert read == {(1, 1): ([("user", "q"), ("assistant", "no"), ("user", ""), ("assistant", "fine")], "nofine"),
                    (1, 2): ([("user", "q"), ("assistant", said)], said), (2, 1): ([("system", "alone")], ""),
                    (None, 1): ([("user", "whose"), ("assistant", "nobody's")], "nobody's")}
    assert {r.tree_id for r in chat.format_conversations(messages, keep=1).filter("rank = 1").collect()} == {1, 2, None}


def test_edited_copies_are_compared_with_the_text_they_come_from(spark, monkeypatch):
    from rankloom.llm import neardup
    # Made-up words. Every copy is close to the text with the largest id, and too far from all other copies.
    words = [f"word{n}" for n in range(200)]
    rows = [(99, " ".join(words))]
    for i in range(20):
        rows.append((i, " ".join(f"edit{i}" if n in (5 + 3 * i, 70 + 3 * i, 135 + 3 * i) else w for n, w in enumerate(words))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    compared = []
    confirmed = neardup.confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(neardup, "confirmed", counted)
    got = neardup.near_duplicates(docs).collect()
    assert {r.component_id for r in got} == {0}
    assert compared == [20, 0]
