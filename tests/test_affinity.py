"""Tag affinity against a plain sum over every member and posting."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rankloom.operators.affinity import tag_affinity
from rankloom.plans import loading
from rankloom.plans.inputs import Inputs
from tests.conftest import scale_dir


def _number(text):
    try:
        return int(text)
    except ValueError:
        return None


def _expected(inputs):
    targets = {r.user_id for r in inputs.targets.collect()}
    met = defaultdict(dict)
    for r in inputs.raw("tag_counts").collect():
        tag = _number(r.tag)
        if r.user_id in targets and tag is not None:
            met[r.user_id][tag] = max(met[r.user_id].get(tag, 0), r["count"])
    tags = {r.item_id: {int(t) for t in r.tags.replace("NULL", "0").split(",") if t}
            for r in inputs.raw("postings").where("active_during_test = '1'").collect()}
    for user, counts in met.items():
        sums = {i: sum(counts.get(t, 0) for t in own) for i, own in tags.items()}
        best = sorted((i for i in sums if sums[i] > 0), key=lambda i: (-sums[i], i))[:30]
        yield from ((user, i, rank, sums[i] / max(counts.values())) for rank, i in enumerate(best, 1))


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_any_split_into_common_and_rare_tags_is_exact(spark, share):
    tagged = [(i, t) for i in range(120) for t in range(9) if (i * (t + 3)) % 7 < 3 or t == 0]
    met = [(u, t, (u * t) % 5 + 1) for u in range(20) for t in range(9) if (u + t) % 3]
    own = defaultdict(set)
    for i, t in tagged:
        own[i].add(t)
    want = set()
    for u in range(20):
        counts = {t: n for v, t, n in met if v == u}
        sums = {i: sum(counts.get(t, 0) for t in tags) for i, tags in own.items()}
        want |= {(u, i, r, sums[i]) for r, i in enumerate(sorted((i for i in sums if sums[i]), key=lambda i: (-sums[i], i))[:5], 1)}
    got = tag_affinity(spark.createDataFrame(met, "user_id long, tag long, count long"),
                       spark.createDataFrame(tagged, "item_id long, tag long"), 5, share)
    assert {tuple(r) for r in got.collect()} == want


def test_tag_type_is_the_callers_choice(spark, monkeypatch):
    rows = [(1, "7", 2), (1, "07", 4), (1, " 7", 1), (1, "x", 8)]
    tables = {"tag_counts": spark.createDataFrame(rows, "user_id long, tag string, count long")}
    raw = Inputs.raw
    monkeypatch.setattr(Inputs, "raw", lambda self, name: tables.get(name) or raw(self, name))
    monkeypatch.setattr(Inputs, "targets", spark.createDataFrame([(1,)], "user_id long"))
    weights = lambda kind: {(r.tag, r.weight) for r in loading.user_tag_weights(spark, scale_dir("0.001"), kind).collect()}
    assert weights("bigint") == {(7, 1.0)}
    assert weights("string") == {("7", 0.25), ("07", 0.5), (" 7", 0.125), ("x", 1.0)}
