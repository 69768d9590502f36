"""Filters that take rows away: only the right ones go, whatever their ids; and greedy tiling against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rankloom.llm import decontaminate, neardup
from rankloom.llm.shingles import in_rows

SCHEMA = "doc_id long, text string, key string, hash int"


def _words(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))


def _rows(spark, rows):
    return spark.createDataFrame([(i, t, "k", n) for n, (i, t) in enumerate(rows)], SCHEMA).repartition(3)


def test_near_duplicates_go_by_id_and_text(spark):
    draw = random.Random(1)
    first, clean, other = _words(draw, 60), _words(draw, 60), _words(draw, 60)
    near = first.rsplit(" ", 1)[0] + " changed"
    rows = [(1, first), (2, near), (2, clean), (None, near), (None, other), (None, None), (3, ""), (4, first), (5, other), (1, first)]
    docs = _rows(spark, rows)
    kept = sorted(r.hash for r in neardup.drop_near_duplicates(docs).collect())
    # Of the repeated first row either may stay; a null id comes first, so its near copy stands for that group.
    texts = [rows[n] for n in kept]
    assert texts.count((2, clean)) == 1 and (None, None) in texts and (3, "") in texts
    assert sum(t in (first, near) for _, t in texts) == 1 and sum(t == other for _, t in texts) == 1
    assert len(kept) == 5 and neardup.drop_near_duplicates(docs).columns == docs.columns
    assert neardup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_leaks_go_by_their_own_text(spark):
    draw = random.Random(2)
    item, clean = _words(draw, 30), _words(draw, 50)
    docs = _rows(spark, [(1, f"{clean} {item}"), (1, clean), (None, item.upper()), (None, clean), (2, None), (3, "")])
    items = spark.createDataFrame([(1, item), (1, item), (None, None)], "item_id long, text string")
    assert sorted(r.hash for r in decontaminate.drop_leaks(docs, items).collect()) == [1, 3, 4, 5]
    assert decontaminate.drop_leaks(docs, items.limit(0)).count() == 6
    assert decontaminate.leaks(docs.limit(0), items).count() == 0 == decontaminate.leaks(docs, items.limit(0)).count()


def _greedy(a, b, least):
    """Longest common free stretch first, ties to the smaller places."""
    free_a, free_b, tiles = [True] * len(a), [True] * len(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((i, j, n))
        free_a[i:i + n] = free_b[j:j + n] = [False] * n


@pytest.mark.parametrize("seed", range(60))
def test_both_tilings_match_brute_force(seed):
    draw = np.random.default_rng(seed)
    a, b = (draw.integers(0, 2 + seed % 3, n).astype(np.uint64) for n in (30, 20))
    want = _greedy(a.tolist(), b.tolist(), 3)
    x, y = in_rows(a, 3), in_rows(b, 3)
    pairs = np.argwhere(x[:, None] == y[None, :])
    assert decontaminate.tile_repetitive(a, b, 3) == want
    assert (decontaminate.tile(pairs, 3) if len(pairs) else []) == want


def test_repetitive_texts_need_little_memory():
    import resource
    item = decontaminate.Benchmark([1], ["word " * 300], 5)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert list(item.matches("word " * 200_000, 0.5)) == [(1, 1.0, 1, 300)]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 200_000  # kilobytes
