"""Choosing, learning and testing ensembles, against brute force on the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rankloom.operators.fusion import fuse_linear
from rankloom.operators.stacking import grid_search, list_score
from rankloom.plans import evaluation, selection, stacks
from rankloom.plans.inputs import Inputs
from rankloom.streaming import jobs
from tests.conftest import scale_dir


def test_greedy_choice_equals_trying_every_set(spark):
    d = scale_dir("0.001")
    inputs = Inputs(spark, d)
    runs, truth = inputs.learner_runs.persist(), inputs.truth.persist()
    left, chosen, best, want = sorted(r.run for r in runs.select("run").distinct().collect()), [], 0.0, []
    while left:
        score = {r: round(list_score(fuse_linear(runs, {x: (1, 0.0001) for x in [*chosen, r]}), truth).first()[0], 6) for r in left}
        run = max(left, key=score.get)
        if score[run] <= best:
            break
        best = score[run]
        chosen.append(run)
        left.remove(run)
        want.append((len(chosen), run, pytest.approx(best)))
    assert [tuple(r) for r in selection.greedy_run_selection(spark, d).orderBy("step").collect()] == want


def test_grouped_grid_search_gives_the_same_scores(spark, monkeypatch):
    from rankloom.operators import stacking
    inputs = Inputs(spark, scale_dir("0.001"))
    runs = inputs.learner_runs.where("run LIKE 'cb%'")
    configs = stacking.config_table(spark, ["cb_tfidf", "cb_concepts"], stacking.grid_configs(["cb_tfidf", "cb_concepts"])[:7])
    scores = lambda: {r.config_id: round(r.competition_score, 6) for r in grid_search(runs, inputs.truth, configs).collect()}
    whole = scores()
    monkeypatch.setattr(stacking, "MOST_TASKS", 3)
    assert scores() == whole


def test_a_run_left_out_takes_no_part_among_many(spark):
    from rankloom.operators.stacking import member_items, score_settings
    names = [f"r{n:02}" for n in range(65)]
    # Item 9 is the only hit. The last run puts it first; the one before lists others.
    entries = spark.createDataFrame([(names[64], 1, 9, 1), (names[63], 1, 5, 1), (names[63], 1, 6, 2)], "run string, user_id long, item_id long, rank int")
    truth = spark.createDataFrame([(1, 9)], "user_id long, item_id long")
    configs = spark.createDataFrame([("last", names[64], 0, 1), ("both", names[64], 0, 1), ("both", names[63], 10, 1), ("none", names[63], 10, 1)],
                                    "config_id string, run string, value long, decay long")
    got = {r.config_id: r.competition_score for r in score_settings(member_items(entries, truth, names), truth, configs, names).collect()}
    # First place earns 20 * (1/2 + 1/4 + 2) + 10 * (1/6 + 1/20); third place misses the 1/2.
    assert got == {"last": pytest.approx(57 + 1 / 6), "both": pytest.approx(47 + 1 / 6), "none": 0.0}


def test_configurations_are_scored_without_multiplying_rows(spark, capsys):
    from rankloom.operators.stacking import member_items, score_settings
    # Item 1 is always first. Item 7 leads by one unit or is behind by one, which doubles could not tell apart.
    names, rows = ["a", "b", "c"], [("a", 1, 9, 1), ("b", 1, 7, 1), ("c", 1, 1, 1)]
    entries = spark.createDataFrame(rows, "run string, user_id long, item_id long, rank int")
    truth = spark.createDataFrame([(1, 9)], "user_id long, item_id long")
    configs = spark.createDataFrame([(c, run, value, 0) for c, lead in ((1, 1), (2, -1))
                                     for run, value in (("a", 2 ** 60), ("b", 2 ** 60 + lead), ("c", 2 ** 61))],
                                    "config_id int, run string, value long, decay long")
    scores = score_settings(member_items(entries, truth, names), truth, configs, names)
    assert {r.config_id: r.competition_score for r in scores.collect()} == {1: pytest.approx(47 + 1 / 6), 2: pytest.approx(57 + 1 / 6)}
    scores.explain()
    assert "Generate" not in capsys.readouterr().out


def test_run_entries_are_dealt_once_for_scoring(spark, capsys):
    from rankloom.operators.stacking import member_items
    entries = spark.createDataFrame([("a", 1, 9, 4), ("a", 1, 9, 2), ("a", 1, None, None), ("b", 1, 7, 1), ("b", 2, 7, 1)],
                                    "run string, user_id long, item_id long, rank int")
    listed = member_items(entries, spark.createDataFrame([(1, 9), (2, 5)], "user_id long, item_id long"), ["a", "b"], 5)
    (row,) = listed.collect()
    assert row.user_id == 1 and {(i.item_id, i.r0, i.r1, i.hit) for i in row["items"]} == {(9, 2, None, True), (7, None, 1, False)}
    listed.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert "hashpartitioning(user_id" in plan and not [line for line in plan.splitlines() if "hashpartitioning" in line and "item_id" in line]


def _backtest(events):
    """Week by week, from scratch each time."""
    week = lambda ts: tuple(datetime.datetime.fromtimestamp(ts, datetime.UTC).isocalendar()[:2])
    rows = [(u, i, week(ts)) for u, i, ts in events]
    for now in sorted({w for *_, w in rows})[1:]:
        before, truth = defaultdict(Counter), defaultdict(set)
        for u, i, w in rows:
            if w < now:
                before[u][i] += 1
            elif w == now:
                truth[u].add(i)
        recall, success, ndcg, points = [], [], [], []
        for u in truth:
            if u not in before:
                continue
            top = [i for i, _ in sorted(before[u].items(), key=lambda x: (-x[1], x[0]))[:30]]
            hits = [r for r, i in enumerate(top, 1) if i in truth[u]]
            h = lambda k: sum(r <= k for r in hits)
            n = min(30, len(truth[u]))
            recall.append(len(hits) / n)
            success.append(float(bool(hits)))
            ndcg.append(sum(1 / math.log(r + 1) for r in hits) / sum(1 / math.log(r + 1) for r in range(1, n + 1)))
            points.append(20 * (h(2) / 2 + h(4) / 4 + success[-1] + recall[-1]) + 10 * (h(6) / 6 + h(20) / 20))
        mean = lambda x: pytest.approx(sum(x) / len(x)) if x else None
        yield (*now, len(recall), len(truth) - len(recall), mean(recall), mean(success), mean(ndcg), pytest.approx(sum(points)))


def test_backtest_equals_week_by_week_counts(spark):
    d = scale_dir("0.001")
    rows = Inputs(spark, d).interactions.where("interaction_type <= 3").select("user_id", "item_id", "ts").collect()
    assert [tuple(r) for r in selection.rolling_backtest(spark, d).orderBy("iso_year", "iso_week").collect()] == list(_backtest(rows))


def test_overlap_matrix_agrees_with_pairwise_comparison(spark):
    d = scale_dir("0.001")
    found = {(r.run_a, r.run_b): r for r in evaluation.run_overlap_matrix(spark, d).collect()}
    lists = defaultdict(dict)
    for r in Inputs(spark, d).learner_runs.collect():
        lists[r.run].setdefault(r.user_id, []).extend([r.item_id] if r.item_id is not None else [])
    assert set(found) == {(a, b) for a in lists for b in lists if a != b}
    for (a, b), row in found.items():
        members = lists[a].keys() & lists[b].keys()
        entries = sum(len(lists[a][u]) for u in members)
        overlap = sum(i in lists[b][u] for u in members for i in lists[a][u])
        assert tuple(row)[2:5] == (len(members), entries, overlap)
        assert row.share == (pytest.approx(overlap / entries) if entries else None)


def test_final_submission_covers_every_target(spark):
    d = scale_dir("0.01")
    inputs = Inputs(spark, d)
    rows = stacks.final_submission(spark, d).persist()
    active = inputs.active.count()
    sizes = rows.groupBy("user_id").agg(F.count_distinct("item_id").alias("items"), F.max("rank").alias("last"), F.count("*").alias("rows"))
    assert sizes.count() == inputs.targets.count()
    assert sizes.where(f"items != {min(30, active)} OR last != items OR rows != items").isEmpty()
    assert rows.join(inputs.active, "item_id", "left_anti").isEmpty()
    back = rows.where("source = 'ensemble'").groupBy("user_id").agg(F.max("rank").alias("end"))
    assert rows.where("source = 'popular'").join(back, "user_id").where("rank <= end").isEmpty()


def _ledger(df):
    return sorted((r.name or "", *(None if v is None else round(v, 9) for v in r[1:])) for r in df.collect())


def test_streamed_ledger_equals_one_evaluation(spark, scratch_dir):
    d = scale_dir("0.001")
    want = _ledger(evaluation.evaluate_runs_leaderboard(spark, d))
    assert _ledger(jobs.incremental_leaderboard(spark, d)) == want
    # The same lists in many files, so that runs are spread over batches; stopped, gone back one batch, and resumed.
    split = f"{scratch_dir}/data"
    for name in ("holdout", "postings", "results_ledger"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{split}/{name}.parquet")
    spark.read.parquet(f"{d}/submissions.parquet").repartition(5).write.parquet(f"{split}/submissions.parquet")
    state = f"{scratch_dir}/state"
    assert _ledger(jobs.incremental_leaderboard(spark, split, state, files_per_batch=2)) == want
    last = max(int(n) for n in os.listdir(f"{state}/checkpoint/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{state}/checkpoint/commits/{name}")  # as if the job had died before it could note the last batch
    assert _ledger(jobs.incremental_leaderboard(spark, split, state, files_per_batch=2)) == want
