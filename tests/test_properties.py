"""Properties on random runs: fusers equal a plain-Python brute force whatever the partitioning."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankloom.operators import fusion
from rankloom.operators.metrics import per_user_metrics

RUNS = ["a", "b", "c"]

lists = st.lists(st.integers(min_value=1, max_value=12), min_size=0, max_size=14)
run_tables = st.dictionaries(
    st.tuples(st.sampled_from(RUNS), st.integers(min_value=1, max_value=6)), lists, min_size=1, max_size=12)


def frame(spark, table, parts):
    rows = []
    for (run, user), items in table.items():
        if not items:
            rows.append((run, user, None, None))
        rows.extend((run, user, item, rank) for rank, item in enumerate(items, start=1))
    rows.reverse()
    df = spark.createDataFrame(rows, "run string, user_id bigint, item_id bigint, rank int")
    return df.repartition(parts)


def firsts(table):
    out = {}
    for (run, user), items in table.items():
        for rank, item in enumerate(items, start=1):
            out.setdefault((run, user, item), rank)
    return out


def brute(table, term, combine, descending=True, k=30):
    scores = defaultdict(list)
    for (run, user, item), rank in firsts(table).items():
        scores[(user, item)].append(term(run, rank))
    per_user = defaultdict(list)
    for (user, item), terms in scores.items():
        per_user[user].append((combine(terms), item))
    out = {}
    for user, pairs in per_user.items():
        pairs.sort(key=lambda p: ((-p[0] if descending else p[0]), p[1]))
        out[user] = [(item, round(score, 6)) for score, item in pairs[:k]]
    return out


def collected(df):
    out = defaultdict(list)
    for r in df.orderBy("user_id", "rank").collect():
        out[r.user_id].append((r.item_id, round(r.score, 6)))
    return dict(out)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(table=run_tables, parts=st.integers(min_value=1, max_value=5))
def test_votes_and_linear_match_brute_force(spark, table, parts):
    df = frame(spark, table, parts)
    assert collected(fusion.fuse_votes(df, {r: 1 for r in RUNS})) == brute(table, lambda r, k: 1, sum)
    params = {"a": (2, 0.1), "b": (1, 0.25), "c": (3, -0.05)}
    want = brute(table, lambda r, k: params[r][0] - k * params[r][1], sum)
    assert collected(fusion.fuse_linear(df, params)) == want


@SETTINGS
@given(table=run_tables, parts=st.integers(min_value=1, max_value=5))
def test_rank_average_and_interleave_match_brute_force(spark, table, parts):
    df = frame(spark, table, parts)
    want = brute(table, lambda r, k: k, lambda ks: math.floor(sum(ks) / len(ks)), descending=False)
    assert collected(fusion.fuse_rank_average(df)) == want
    values = {"a": 30, "b": 31, "c": 29}
    want = brute(table, lambda r, k: values[r] - (k - 1), max)
    assert collected(fusion.fuse_interleave(df, values)) == want


@SETTINGS
@given(table=run_tables, truth=st.dictionaries(st.integers(1, 6), st.sets(st.integers(1, 12), min_size=1,
                                                                            max_size=8), min_size=1))
def test_metric_ratios_stay_in_unit_interval(spark, table, truth):
    df = frame(spark, table, 3)
    t = spark.createDataFrame([(u, i) for u, items in truth.items() for i in items], "user_id bigint, item_id bigint")
    pdf = per_user_metrics(df, t).toPandas()
    for c in ["p2", "p4", "p6", "p20", "recall", "ap2", "ap5", "ap10", "ap20", "ndcg"]:
        assert ((pdf[c] >= 0) & (pdf[c] <= 1 + 1e-9)).all(), c
    assert ((pdf["challenge"] >= 0) & (pdf["challenge"] <= 100 + 1e-9)).all()
    members = {(run, user) for (run, user) in table if user in truth}
    assert set(zip(pdf["run"], pdf["user_id"])) == members


def test_fused_lists_have_no_repeats(spark):
    table = {("a", 1): [3, 3, 4, 3], ("b", 1): [4, 4, 5]}
    df = frame(spark, table, 2)
    out = fusion.fuse_votes(df, {"a": 1, "b": 1}).where(F.col("user_id") == 1).toPandas()
    assert out["item_id"].is_unique and sorted(out["rank"]) == [1, 2, 3]
