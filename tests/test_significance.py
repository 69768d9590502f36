"""Paired comparison of runs against the same figures from plain Python."""

from __future__ import annotations

import math
import statistics

import pytest

from rankloom.operators.significance import paired_differences
from rankloom.plans import evaluation, stacks
from tests.conftest import scale_dir


def _compare(spark, rows, runs, members):
    return paired_differences(spark.createDataFrame(rows, "run string, user_id bigint, points double"),
                              spark.createDataFrame([(r,) for r in runs], "run string"),
                              spark.createDataFrame([(m,) for m in members], "user_id bigint")).collect()


def test_differences_equal_plain_statistics(spark):
    runs, members = ["b", "B", "ä", "none"], range(40)
    rows = [(r, m, float((m * (i + 2)) % 7 + 2 * i)) for i, r in enumerate(runs[:3]) for m in members if (m + i) % 5]
    points = {(r, m): p for r, m, p in rows}
    got = {(r.run_a, r.run_b): r for r in _compare(spark, rows, runs, members)}
    assert set(got) == {("B", "b"), ("B", "none"), ("B", "ä"), ("b", "none"), ("b", "ä"), ("none", "ä")}
    for (a, b), r in got.items():
        d = [points.get((a, m), 0) - points.get((b, m), 0) for m in members]
        half = 1.96 * statistics.stdev(d) / math.sqrt(len(d))
        mean = statistics.mean(d)
        assert (r.members, r.difference, r.low, r.high) == pytest.approx((40, mean, mean - half, mean + half), abs=1e-6)
        assert r.better == (a if mean > half else b if mean < -half else None)


@pytest.mark.parametrize("members, difference", [([], None), ([1], 3.0)])
def test_too_few_members_have_no_interval(spark, members, difference):
    (row,) = _compare(spark, [("a", 1, 5.0), ("b", 1, 2.0)], ["a", "b"], members)
    assert tuple(row) == ("a", "b", len(members), difference, None, None, None)


def test_a_single_run_has_no_pairs(spark):
    assert _compare(spark, [("a", 1, 5.0)], ["a"], [1]) == []


def test_differences_add_up_to_the_challenge_scores(spark):
    d = scale_dir("0.001")
    got = stacks.run_significance(spark, d).collect()
    totals = {r.run: r.competition_score for r in evaluation.challenge_score(spark, d).collect()}
    methods = {f"{r.method}_ensemble": r.competition_score for r in stacks.ensemble_results(spark, d).collect()}
    assert {r.run_a for r in got} | {r.run_b for r in got} >= set(totals) | set(methods)
    known = totals | methods
    for r in got:
        if r.run_a in known and r.run_b in known:
            assert r.difference * r.members == pytest.approx(known[r.run_a] - known[r.run_b], abs=1e-3)
