"""Repeated and null ids, empty tables, ties and very long texts in the corpus operators."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest

from rankloom.llm import chat, neardup, neighbours, packing, quality, repeats, sharding, tokenfiles, toxicity
from rankloom.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, size int, shard string"


def _table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "s") for i, t in rows], SCHEMA).repartition(3)


def test_shards_hold_nearly_equal_bytes(spark):
    draw = random.Random(3)
    texts = ["é" * draw.randint(0, 300) for _ in range(2000)]
    rows = sharding.assign_shards(_table(spark, list(enumerate(texts))), 24).collect()
    sizes = np.bincount([r.shard for r in rows], [r["size"] for r in rows], 24)
    assert len(sizes) == 24 and np.abs(sizes - sizes.mean()).max() <= 608  # one document at most
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32(t.encode()) for i, t in enumerate(texts)}


def test_shards_keep_odd_ids_and_a_huge_document(spark):
    rows = [(None, "a"), (None, None), (5, "b"), (5, "b"), (5, "c"), (6, "x" * 100_000), *((i, "y") for i in range(7, 20))]
    placed = sharding.assign_shards(_table(spark, rows), 4).collect()
    assert len(placed) == len(rows) and len({(r.shard, r.slot) for r in placed}) == len(rows)


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_by_set_similarity(spark, words):
    draw = random.Random(words)
    base = [str(draw.randint(0, 999)) for _ in range(60)]
    texts = [" ".join(base[:n] + [f"w{n}x{i}" for i in range(60 - n)]) for n in range(60, 40, -1)]
    sets = [{tuple(w[i:i + words]) for i in range(len(w) - words + 1)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = neardup.near_duplicates(_table(spark, list(enumerate(texts))), words, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_repeats_reach_over_blocks_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 5000)
    draw = random.Random(5)
    long = "".join(draw.choices("abcdef ", k=12_000))
    rows = [(1, long), (2, long[4000:6000]), (3, long[11_000:] + long[:1000]), (None, long), (4, "short"), (4, "other")]
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in repeats.remove_repeats(_table(spark, rows)).collect()}
    assert got == {(1, 12_000): 0, (2, 2000): 2000, (3, 2000): 2000, (None, 12_000): 0, (4, 5): 0}


def test_token_files_keep_odd_rows_and_prune_by_id(spark, scratch_dir):
    rows = [(None, "one"), (7, "two"), (7, "three four"), (8, None), *((i, "five") for i in range(9, 3000))]
    tokenfiles.write_tokens(_table(spark, rows), f"{scratch_dir}/t", tokenizer_path(), end_id=1)
    tokens = tokenfiles.read_tokens(spark, f"{scratch_dir}/t")
    assert tokens.count() == len(rows) and tokens.where("doc_id = 7").count() == 2
    assert tokens.where("doc_id = 8").first().tokens == [1]
    index = sorted((r.start, r.n_tokens) for r in tokenfiles.token_index(tokens).collect())
    assert all(a + n == b for (a, n), (b, _) in zip(index, index[1:], strict=False))
    tokenfiles.write_tokens(_table(spark, rows[:1]).limit(0), f"{scratch_dir}/none", tokenizer_path(), end_id=1)
    assert tokenfiles.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_packing_keeps_repeated_ids(spark):
    docs = _table(spark, [(1, "one two"), (1, "one two"), (1, "three"), (None, "four"), (2, None)])
    pieces = packing.pack(packing.token_pieces(docs, tokenizer_path(), 0, 64), 64).collect()
    assert len(pieces) == 5 and len({(r.sequence_id, r.offset) for r in pieces}) == 5
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizer_path(), 0, 64), 64).count() == 0


def test_classifiers_without_labels_or_documents(spark):
    docs = _table(spark, [(1, "one two"), (2, None), (None, ""), (1, "three")]).selectExpr("*", "'s' AS source", "'en' AS lang")
    labels = spark.createDataFrame([(1, 0, 1), (2, None, None)], "doc_id long, toxic int, quality int")
    for module in (toxicity, quality):
        for known in (labels, labels.limit(0)):
            model = module.train(docs, known)
            scores = [r.score for r in module.score(docs, model).collect()]
            assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
            assert module.score(docs.limit(0), model).count() == 0


def test_search_in_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors["vec_id"] == 0, 20).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3, 4]
    assert neighbours.nearest(vectors.limit(0), vectors["vec_id"] == 0, 20).count() == 0


def test_chat_formatting_matches_a_plain_reading(spark):
    # Made-up turns that hold the template's own marks.
    draw = random.Random(6)
    bits = ["</s>", "[INST]", "[/INST]", "<|end|>", "&lt;", "&amp;", "<", ">", "\n", "é", "ok ", "&"]
    turns = [(c, n, "user" if n % 2 == 0 else "assistant", "".join(draw.choices(bits, k=draw.randint(0, 12))))
             for c in range(60) for n in range(draw.randint(1, 7))]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    read = {r.tree_id: r for r in chat.read_back(chat.format_conversations(chat.replies(table))).collect()}
    for c in range(60):
        own = [(role, text) for conv, _, role, text in turns if conv == c]
        assert [(t.role, t.text) for t in read[c].turns] == own
        assert read[c].learned == "".join(text for role, text in own if role == "assistant")
    assert chat.format_conversations(chat.replies(table.limit(0))).count() == 0
    assert re.fullmatch(r"\d+", str(read[0].formatted_chars))
