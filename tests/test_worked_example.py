"""Small hand-built runs with values worked out from the definitions.

Runs A, B and C for members 1 to 5 (A has an empty list for member 3), and
truth 1: {10, 50, 99}, 2: {60}, 3: {10}, 4: {90}, 5: {10}.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rankloom.operators import fusion, merge
from rankloom.operators.metrics import per_user_metrics, summarize

LISTS = {
    "A": {1: [10, 20, 30, 40], 2: [50, 60], 3: []},
    "B": {1: [30, 10, 50], 2: [60], 4: [70, 80]},
    "C": {1: [50, 30, 20]},
}
TRUTH = {1: [10, 50, 99], 2: [60], 3: [10], 4: [90], 5: [10]}


@pytest.fixture(scope="module")
def runs(spark):
    rows = []
    for run, lists in LISTS.items():
        for user, items in lists.items():
            if not items:
                rows.append((run, user, None, None))
            for i, item in enumerate(items, start=1):
                rows.append((run, user, item, i))
    return spark.createDataFrame(rows, "run string, user_id bigint, item_id bigint, rank int")


@pytest.fixture(scope="module")
def truth(spark):
    rows = [(u, i) for u, items in TRUTH.items() for i in items]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint")


def user1(df):
    pdf = df.where(F.col("user_id") == 1).orderBy("rank").toPandas()
    return [(int(r.item_id), round(float(r.score), 6)) for r in pdf.itertuples()]


def test_linear_sum(runs):
    got = user1(fusion.fuse_linear(runs, {"A": (2, 0.1), "B": (2, 0.15)}))
    assert got == [(10, 3.6), (30, 3.55), (20, 1.8), (40, 1.6), (50, 1.55)]


def test_linear_max(runs):
    got = user1(fusion.fuse_linear_max(runs, {"A": (2, 0.1), "B": (2, 0.15)}))
    assert got == [(10, 1.9), (30, 1.85), (20, 1.8), (40, 1.6), (50, 1.55)]


def test_negative_decay_reverses(runs):
    got = user1(fusion.fuse_linear(runs, {"A": (2, -0.0001)}))
    assert got == [(40, 2.0004), (30, 2.0003), (20, 2.0002), (10, 2.0001)]


def test_exponential(runs):
    got = user1(fusion.fuse_exponential(runs, {"A": (2, 0.1)}))
    assert got == [(10, 2.0), (20, 1.866066), (30, 1.741101), (40, 1.624505)]


def test_evaluation_weighting(spark, runs):
    curve = spark.createDataFrame([(r, 1.0 / r) for r in range(1, 31)], "rank int, weight double")
    # N of run A is 6 entries.
    got = user1(fusion.fuse_evaluation(runs, {"A": 18}, curve))
    assert got == [(10, 3000.0), (20, 1500.0), (30, 1000.0)]
    kept = user1(fusion.fuse_evaluation(runs, {"A": 18}, curve, keep_last=True))
    assert kept[-1] == (40, 750.0)
    flat = user1(fusion.fuse_evaluation(runs, {"A": 18}, None, max_rank=None, keep_last=True))
    assert flat == [(10, 3000.0), (20, 3000.0), (30, 3000.0), (40, 3000.0)]


def test_votes(runs):
    assert user1(fusion.fuse_votes(runs, {"A": 1, "B": 1, "C": 1})) == [
        (30, 3), (10, 2), (20, 2), (50, 2), (40, 1)]
    assert user1(fusion.fuse_votes(runs, {"A": 4, "B": 1, "C": 1})) == [
        (30, 6), (10, 5), (20, 5), (40, 4), (50, 2)]
    assert user1(fusion.fuse_votes(runs, {"A": 3, "B": 2, "C": 1})) == [
        (30, 6), (10, 5), (20, 4), (40, 3), (50, 3)]


def test_rank_average(runs):
    assert user1(fusion.fuse_rank_average(runs)) == [(10, 1), (20, 2), (30, 2), (50, 2), (40, 4)]
    assert user1(fusion.fuse_rank_average(runs, floor=False)) == [
        (10, 1.5), (30, 2.0), (50, 2.0), (20, 2.5), (40, 4.0)]


def test_interleave(runs):
    assert user1(fusion.fuse_interleave(runs, {"A": 30, "B": 30, "C": 30})) == [
        (10, 30), (30, 30), (50, 30), (20, 29), (40, 27)]


def test_members_with_only_empty_lists_drop_out_of_fusion(runs):
    users = {r.user_id for r in fusion.fuse_votes(runs, {"A": 1}).select("user_id").distinct().collect()}
    assert users == {1, 2}


def one_run(runs, name):
    return runs.where(F.col("run") == name).select("user_id", "item_id", "rank")


def lists_of(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r.user_id, [])
        if r.item_id is not None:
            out[r.user_id].append(r.item_id)
    return out


def test_fill(runs):
    got = lists_of(merge.fill(one_run(runs, "B"), one_run(runs, "A")))
    assert got[1] == [30, 10, 50, 20, 40]
    assert got[3] == []  # empty in A, absent in B: one NULL row
    assert set(got) == {1, 2, 3, 4}


def test_splice(runs):
    got = lists_of(merge.splice(one_run(runs, "A"), one_run(runs, "B"), n=2, m=2))
    assert got[1] == [10, 20, 50]
    assert got[4] == [70, 80]  # missing primary counts as empty


def test_drop_seen(spark, runs):
    seen = spark.createDataFrame([(1, 20), (1, 40)], "user_id bigint, item_id bigint")
    got = lists_of(merge.drop_seen(one_run(runs, "A"), seen))
    assert got[1] == [10, 30]
    assert got[3] == []


def test_metrics_run_a(runs, truth):
    per_user = per_user_metrics(runs.where(F.col("run") == "A"), truth).toPandas().set_index("user_id")
    assert set(per_user.index) == {1, 2, 3}
    u1 = per_user.loc[1]
    assert u1.p2 == pytest.approx(0.5)
    assert u1.recall == pytest.approx(1 / 3)
    assert u1.ap2 == pytest.approx(0.5)
    assert u1.ap5 == pytest.approx(1 / 3)
    assert u1.dcg == pytest.approx(1 / math.log(2))
    assert u1.ndcg == pytest.approx(0.469279, abs=1e-6)
    assert u1.challenge == pytest.approx(43.833333, abs=1e-6)
    u2 = per_user.loc[2]
    assert u2.ndcg == pytest.approx(0.630930, abs=1e-6)
    assert u2.challenge == pytest.approx(57.166667, abs=1e-6)
    assert per_user.loc[3].challenge == 0


def test_summary_runs_a_and_b(spark, runs, truth):
    ab = runs.where(F.col("run").isin("A", "B"))
    s = summarize(per_user_metrics(ab, truth), ab.select("run").distinct()).toPandas().set_index("run")
    assert s.loc["A", "recall"] == pytest.approx(0.444444, abs=1e-6)
    assert s.loc["A", "map5"] == pytest.approx(0.277778, abs=1e-6)
    assert s.loc["A", "ndcg"] == pytest.approx(0.366736, abs=1e-6)
    assert s.loc["A", "competition_score"] == pytest.approx(101.0)
    assert s.loc["B", "recall"] == pytest.approx(0.555556, abs=1e-6)
    assert s.loc["B", "map2"] == pytest.approx(0.416667, abs=1e-6)
    assert s.loc["B", "map5"] == pytest.approx(0.462963, abs=1e-6)
    assert s.loc["B", "ndcg"] == pytest.approx(0.510240, abs=1e-6)
    assert s.loc["B", "competition_score"] == pytest.approx(114.833333, abs=1e-6)


def test_truth_against_itself_is_perfect(spark, truth):
    from pyspark.sql import Window
    ideal = truth.select(F.lit("t").alias("run"), "user_id", "item_id",
                         F.row_number().over(Window.partitionBy("user_id").orderBy("item_id")).alias("rank"))
    s = summarize(per_user_metrics(ideal, truth), ideal.select("run").distinct()).first()
    for c in ["recall", "user_success", "map2", "map5", "map10", "map20", "ndcg"]:
        assert s[c] == pytest.approx(1.0)
