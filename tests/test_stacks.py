"""Stacks and tuning checked against plain single-configuration fusions (brute force)."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from rankloom.operators.fusion import fuse_linear
from rankloom.operators.stacking import grid_configs, list_score
from rankloom.plans import stacks
from rankloom.plans.inputs import COLLABORATIVE_RUNS, Inputs
from tests.conftest import scale_dir


def test_grid_configs_enumerate_subsets_in_order():
    configs = grid_configs(["a", "b"], values=(0, 1), decays=(0.1, 0.2))
    pool = [(0.0, 0.1), (0.0, 0.2), (1.0, 0.1), (1.0, 0.2)]
    want = [[pool[i], pool[j]] for i, j in itertools.combinations(range(4), 2)]
    assert [list(zip(v, d)) for _, v, d in configs] == want
    assert [c for c, _, _ in configs] == list(range(1, 7))
    assert len(grid_configs(COLLABORATIVE_RUNS)) == 84


@pytest.fixture(scope="module")
def grid(spark):
    return stacks.grid_search_layer(spark, scale_dir("0.01")).toPandas().set_index("config_id")


@pytest.mark.parametrize("config_id", [1, 17, 42, 84])
def test_grid_score_equals_single_fusion(spark, grid, config_id):
    inputs = Inputs(spark, scale_dir("0.01"))
    row = grid.loc[config_id]
    params = {r: (v, d) for r, v, d in zip(COLLABORATIVE_RUNS, row.value_list, row.decay_list)}
    runs = inputs.learner_runs.where(F.col("run").isin(COLLABORATIVE_RUNS))
    brute = list_score(fuse_linear(runs, params), inputs.truth).first()[0]
    assert row.competition_score == pytest.approx(brute, abs=1e-6)


def test_grid_positions(grid):
    ordered = grid.assign(r=grid.competition_score.round(6)).sort_values(["r", "config_id"],
                                                                       ascending=[False, True])
    assert list(ordered.position) == list(range(1, len(grid) + 1))


def test_select_best_is_consistent(spark, grid):
    d = scale_dir("0.01")
    best = stacks.select_best_ensemble(spark, d).toPandas()
    assert best["variant"].nunique() == 1
    variant = best["variant"].iloc[0]
    if variant == "linear":
        assert best["config_id"].iloc[0] == grid[grid.position == 1].index[0]
    else:
        assert best["config_id"].isna().all()


def test_a_winning_evaluation_fusion_is_computed_once(spark, capsys):
    # One run lists the only hit first, so no configuration can beat the other fusion.
    runs = spark.createDataFrame([("a", 1, 9, 1), ("a", 1, 5, 2)], "run string, user_id long, item_id long, rank int")
    truth = spark.createDataFrame([(1, 9)], "user_id long, item_id long")
    variant, _, lists = stacks._best_of_layer(spark, runs, truth, ["a"], {"a": 1.0}, (1,), (0.001,))
    assert variant == "evaluation" and [r.item_id for r in lists.orderBy("rank").collect()] == [5, 9]
    lists.explain()
    assert "Window" not in capsys.readouterr().out


def test_layered_linear_is_fusion_of_layer_outputs(spark):
    """Layer 3 equals a plain linear fusion of the history runs and layer 2's order."""
    inputs = Inputs(spark, scale_dir("0.01"))
    layers = stacks.linear_stack(inputs)
    from rankloom.operators.stacking import as_run
    top = inputs.ten_runs().where(F.col("run").isin("hist_interactions", "hist_impressions")).unionByName(
        as_run(layers["layer_2"], "layer_2"))
    again = fuse_linear(top, stacks.LINEAR_LAYERS["layer_3"]).toPandas().sort_values(["user_id", "rank"])
    got = layers["layer_3"].toPandas().sort_values(["user_id", "rank"])
    assert got[["user_id", "item_id", "rank"]].reset_index(drop=True).equals(
        again[["user_id", "item_id", "rank"]].reset_index(drop=True))


def test_tuned_stack_lists_are_well_formed(spark):
    d = scale_dir("0.001")
    pdf = stacks.tuned_stack_ensemble(spark, d).toPandas()
    assert list(pdf.columns) == ["user_id", "item_id", "rank", "score"]
    for _, g in pdf.groupby("user_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert g["item_id"].is_unique and len(g) <= 30
