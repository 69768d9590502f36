"""The layered stack: collaborative and content layers, their fusion, history on top.

Layer 1.1 fuses the six collaborative runs, layer 1.2 the two content runs,
layer 2 the outputs of 1.1 and 1.2, and layer 3 the two history runs with
the output of layer 2.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators import fusion
from rankloom.operators.fusion import fuse_evaluation, fuse_linear
from rankloom.operators.metrics import per_user_metrics, summarize
from rankloom.operators.significance import paired_differences
from rankloom.operators.stacking import (as_run, config_table, grid_configs, grid_search, list_score,
                                         rank_configurations, union_runs)
from rankloom.operators.topk import top_k
from rankloom.plans.ensembles import EVALUATION_SCORES, FLAT_LINEAR_PARAMS
from rankloom.plans.inputs import COLLABORATIVE_RUNS, CONTENT_RUNS, HISTORY_RUNS, TEN_RUNS, Inputs
from rankloom.session import job_folder, materialize
from rankloom.sources.runs import RUN_COLUMNS, first_occurrences, write_submissions, written_run

# (value, decay) of every input, per layer of the linear stack.
LINEAR_LAYERS = {
    "layer_1.1": {r: (1, 0.0001) for r in COLLABORATIVE_RUNS},
    "layer_1.2": {"cb_tfidf": (1, 0.0001), "cb_concepts": (1, 0.00025)},
    "layer_2": {"layer_1.1": (1, 0.0001), "layer_1.2": (1, 0.00015)},
    "layer_3": {"hist_interactions": (2, 0.0001), "hist_impressions": (2, -0.0001), "layer_2": (1, 0.0001)},
}

# Leaderboard score (in thousands) of every input, per layer of the
# evaluation-weighted stack.
EVALUATION_LAYERS = {
    "layer_1.1": dict(zip(COLLABORATIVE_RUNS, [18.9, 22.4, 33.2, 31, 22, 20])),
    "layer_1.2": {"cb_tfidf": 45, "cb_concepts": 37},
    "layer_2": {"layer_1.1": 34.6, "layer_1.2": 46.7},
    "layer_3": {"hist_interactions": 82, "hist_impressions": 116, "layer_2": 52},
}


def linear_stack(inputs: Inputs, layers: Mapping[str, Mapping[str, tuple[float, float]]] = LINEAR_LAYERS,
                 keep: bool = False, runs: DataFrame | None = None) -> dict[str, DataFrame]:
    """All four layer outputs of the linear stack, ``user_id, item_id, rank, score`` each.

    ``runs`` are the ten runs to stack, if not those of ``inputs`` as they are.

    With ``keep`` the input runs and every layer are materialised in the
    shared checkpoint folder as they are built, for callers that read each
    layer several times (each lower layer feeds the next one and a report).
    """
    hold = materialize if keep else (lambda df: df)
    runs = hold(inputs.ten_runs() if runs is None else runs)
    l11 = hold(fuse_linear(runs.where(F.col("run").isin(list(layers["layer_1.1"]))), layers["layer_1.1"]))
    l12 = hold(fuse_linear(runs.where(F.col("run").isin(list(layers["layer_1.2"]))), layers["layer_1.2"]))
    l2 = hold(fuse_linear(union_runs([as_run(l11, "layer_1.1"), as_run(l12, "layer_1.2")]), layers["layer_2"]))
    top_inputs = [runs.where(F.col("run") == r) for r in layers["layer_3"] if r != "layer_2"]
    l3 = hold(fuse_linear(union_runs(top_inputs + [as_run(l2, "layer_2")]), layers["layer_3"]))
    return {"layer_1.1": l11, "layer_1.2": l12, "layer_2": l2, "layer_3": l3, "runs": runs}


def _write_layers(layers: Mapping[str, DataFrame], out_dir: str) -> None:
    for name, df in layers.items():
        if name.startswith("layer_"):
            write_submissions(df.withColumn("run", F.lit(name)), out_dir)


def layered_linear_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three-layer linear stack; writes every layer and returns layer 3 with its sums as score."""
    layers = linear_stack(Inputs(spark, data_dir), keep=True)
    _write_layers(layers, out_dir or job_folder(spark, "linear_stack"))
    return layers["layer_3"]


def final_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 30) -> DataFrame:
    """Thirty active postings for every target member: the linear stack's list, filled up with popular postings.

    Learner lists lose repeated and inactive postings before they are stacked.
    ``source`` tells where an entry is from. A member's own list can hide at
    most ``k`` popular postings, so the ``2 * k`` most popular ones, a bounded
    list, fill every gap. The result is also written as one submission file.
    """
    inputs = Inputs(spark, data_dir)
    listed = first_occurrences(inputs.learner_runs).join(inputs.active, "item_id", "left_semi")
    learners = top_k(listed, ["run", "user_id"], None, [F.col("rank")], "place").select(
        "run", "user_id", "item_id", F.col("place").alias("rank"))
    stacked = linear_stack(inputs, keep=True, runs=learners.unionByName(inputs.history.select(*RUN_COLUMNS)))["layer_3"]
    counts = inputs.positive.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    popular = [r.item_id for r in inputs.active.join(counts, "item_id", "left").orderBy(
        F.coalesce("n", F.lit(0)).desc(), "item_id").limit(2 * k).select("item_id").collect()]
    own = stacked.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("own"))
    everyone = F.array(*map(F.lit, popular)).cast("array<bigint>")
    own_items = F.coalesce(F.transform("own", lambda e: e["item_id"]), F.array().cast("array<bigint>"))
    lists = inputs.targets.join(own, "user_id", "left").select("user_id", own_items.alias("own"))
    both = F.slice(F.concat("own", F.array_except(everyone, "own")), 1, k)
    result = lists.select("user_id", F.size("own").alias("n_own"), F.posexplode(both).alias("place", "item_id")).select(
        "user_id", "item_id", (F.col("place") + 1).cast("int").alias("rank"),
        F.when(F.col("place") < F.col("n_own"), "ensemble").otherwise("popular").alias("source"))
    return written_run(result, out_dir, "final")


def evaluation_stack(inputs: Inputs, lin: Mapping[str, DataFrame], keep_last: bool = False
                     ) -> dict[str, DataFrame]:
    """The four layers weighted by leaderboard score, run size and the rank curve.

    ``lin`` is the linear stack (see :func:`linear_stack`): layers 2 and 3
    read its outputs, as the linear stack produces them.
    """
    curve = inputs.raw("rank_curve")
    runs = lin.get("runs") if "runs" in lin else inputs.ten_runs()
    ev = EVALUATION_LAYERS

    def fuse(parts: DataFrame, scores):
        return fuse_evaluation(parts, scores, curve, keep_last=keep_last)

    return {
        "layer_1.1": fuse(runs.where(F.col("run").isin(list(ev["layer_1.1"]))), ev["layer_1.1"]),
        "layer_1.2": fuse(runs.where(F.col("run").isin(list(ev["layer_1.2"]))), ev["layer_1.2"]),
        "layer_2": fuse(union_runs([as_run(lin["layer_1.1"], "layer_1.1"),
                                    as_run(lin["layer_1.2"], "layer_1.2")]), ev["layer_2"]),
        "layer_3": fuse(union_runs([runs.where(F.col("run").isin("hist_interactions", "hist_impressions")),
                                    as_run(lin["layer_2"], "layer_2")]), ev["layer_3"]),
    }


def layered_evaluation_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                keep_last: bool = False) -> DataFrame:
    """The stack with every input weighted by leaderboard score, run size and the rank curve.

    Layers 2 and 3 read the linear outputs of the layers below, as the
    linear stack produces them.
    """
    inputs = Inputs(spark, data_dir)
    layers = evaluation_stack(inputs, linear_stack(inputs, keep=True), keep_last)
    layers = {name: materialize(df) for name, df in layers.items()}
    _write_layers(layers, out_dir or job_folder(spark, "evaluation_stack"))
    return layers["layer_3"]


def layer_metrics(spark: SparkSession, data_dir: str, cutoff: int = 30) -> DataFrame:
    """Quality of every input run and every linear layer output, one row per stage."""
    return stage_metrics(Inputs(spark, data_dir), cutoff)


def stage_metrics(inputs: Inputs, cutoff: int = 30, out_dir: str | None = None) -> DataFrame:
    """:func:`layer_metrics` of any tables; with ``out_dir`` every layer is written there as a submission file."""
    stack = linear_stack(inputs, keep=True)
    layers = {k: v for k, v in stack.items() if k.startswith("layer_")}
    if out_dir:
        _write_layers(layers, out_dir)
    runs = stack["runs"].withColumnRenamed("run", "stage")
    stages = union_runs([runs] + [as_run(df, name).withColumnRenamed("run", "stage")
                                  for name, df in layers.items()])
    per_user = per_user_metrics(stages, inputs.truth, ["stage"], cutoff)
    names = [(s,) for s in TEN_RUNS + list(layers)]
    all_stages = inputs.spark.createDataFrame(names, "stage string")
    s = summarize(per_user, all_stages, ["stage"])
    return s.select("stage", "users", "recall", "ndcg", "competition_score")


# ------------------------------------------------------------------ tuning

def _grid(spark: SparkSession, runs: DataFrame, truth: DataFrame, names: Sequence[str],
          values: Sequence[float], decays: Sequence[float]) -> tuple[DataFrame, list]:
    configs = grid_configs(names, values, decays)
    scores = grid_search(runs.where(F.col("run").isin(list(names))), truth, config_table(spark, names, configs))
    ranked = rank_configurations(scores)
    table = spark.createDataFrame([(c, v, d) for c, v, d in configs],
                                  "config_id int, value_list array<double>, decay_list array<double>")
    return table.join(ranked, "config_id").select("config_id", "value_list", "decay_list",
                                                   "competition_score", "position"), configs


def grid_search_layer(spark: SparkSession, data_dir: str, runs: Sequence[str] = tuple(COLLABORATIVE_RUNS),
                      values: Sequence[float] = (0, 1, 2),
                      decays: Sequence[float] = (0.001, 0.0015, 0.002)) -> DataFrame:
    """Every assignment of (value, decay) pairs to a layer's runs, ranked by challenge score."""
    inputs = Inputs(spark, data_dir)
    table, _ = _grid(spark, inputs.learner_runs, inputs.truth, list(runs), values, decays)
    return table


def _best_of_layer(spark: SparkSession, runs: DataFrame, truth: DataFrame, names: Sequence[str],
                   eval_scores: Mapping[str, float], values: Sequence[float],
                   decays: Sequence[float]) -> tuple[str, int | None, DataFrame]:
    """Linear winner of the grid if it strictly beats the evaluation-weighted fusion."""
    layer_runs = runs.where(F.col("run").isin(list(names)))
    table, _ = _grid(spark, layer_runs, truth, names, values, decays)
    # One row: the position-1 configuration of a table with one row per configuration.
    best = table.where(F.col("position") == 1).first()
    # Scored below, and returned if it wins.
    evaluation = materialize(fuse_evaluation(layer_runs, eval_scores, None, max_rank=None, keep_last=True))
    # The grid already scored the winning configuration's lists.
    lin_score = round(best.competition_score, 6)
    ev_score = round(list_score(evaluation, truth).first()[0], 6)
    if lin_score > ev_score:
        params = {r: (v, d) for r, v, d in zip(names, best.value_list, best.decay_list)}
        return "linear", best.config_id, fuse_linear(layer_runs, params)
    return "evaluation", None, evaluation


def select_best_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer 1.1's best linear configuration if it strictly beats the evaluation-weighted fusion."""
    inputs = Inputs(spark, data_dir)
    # The layer's runs and the truth feed the search and both candidates: compute them once.
    layer_runs = materialize(inputs.learner_runs.where(F.col("run").isin(COLLABORATIVE_RUNS)))
    truth = materialize(inputs.truth)
    variant, config_id, lists = _best_of_layer(
        spark, layer_runs, truth, COLLABORATIVE_RUNS, EVALUATION_LAYERS["layer_1.1"],
        (0, 1, 2), (0.001, 0.0015, 0.002))
    # The winner is kept in the shared checkpoint folder for the next layer to read.
    return materialize(lists.select(F.lit(variant).alias("variant"),
                                    F.lit(config_id).cast("int").alias("config_id"),
                                    "user_id", "item_id", "rank"))


def tuned_stack_ensemble(spark: SparkSession, data_dir: str, baseline: str = "pop_baseline",
                         out_dir: str | None = None) -> DataFrame:
    """Grid-tune every layer, feed each winner to the next layer, add a baseline run on top.

    Each winning layer is checkpointed to the shared checkpoint folder so the
    next layer's search does not recompute the layers below. The baseline's
    weight in the evaluation-weighted variant is its own challenge score in
    thousands.
    """
    inputs = Inputs(spark, data_dir)
    # Every layer's search reads these; compute them once instead of once per job.
    truth = materialize(inputs.truth)
    runs = materialize(inputs.ten_runs().unionByName(inputs.run(baseline)))
    decays = (0.001, 0.0015, 0.002)
    plan = [
        ("layer_1.1", COLLABORATIVE_RUNS, (0, 1, 2)),
        ("layer_1.2", CONTENT_RUNS, (0, 1)),
        ("layer_2", ["layer_1.1", "layer_1.2"], (0, 1)),
        ("layer_3", ["hist_interactions", "hist_impressions", "layer_2", baseline], (0, 1, 2)),
    ]
    baseline_score = list_score(runs.where(F.col("run") == baseline).select("user_id", "item_id", "rank"),
                                truth).first()[0]
    scores = {**EVALUATION_LAYERS["layer_1.1"], **EVALUATION_LAYERS["layer_1.2"],
              **EVALUATION_LAYERS["layer_2"], **EVALUATION_LAYERS["layer_3"],
              baseline: baseline_score / 1000.0}
    result = None
    for name, members, values in plan:
        _, _, winner = _best_of_layer(spark, runs, truth, members, {m: scores[m] for m in members},
                                      values, decays)
        winner = materialize(winner)
        if out_dir:
            write_submissions(winner.withColumn("run", F.lit(name)), out_dir)
        runs = runs.unionByName(as_run(winner, name))
        result = winner
    return result


def every_ensemble(inputs: Inputs) -> dict[str, DataFrame]:
    """The lists of every ensemble method over the ten runs, ``user_id, item_id, rank`` and more each."""
    lin = linear_stack(inputs, keep=True)
    runs = lin["runs"]
    return {
        "voting": fusion.fuse_votes(runs, {r: 1 for r in TEN_RUNS}),
        "weighted_voting": fusion.fuse_votes(runs, {r: (4 if r in HISTORY_RUNS else 1) for r in TEN_RUNS}),
        "rank_average": fusion.fuse_rank_average(runs),
        "interleave": fusion.fuse_interleave(runs, {r: 30 for r in TEN_RUNS}),
        "flat_linear": fusion.fuse_linear(runs, FLAT_LINEAR_PARAMS),
        "flat_evaluation": fusion.fuse_evaluation(runs, EVALUATION_SCORES, inputs.raw("rank_curve")),
        "layered_linear": lin["layer_3"],
        "layered_evaluation": evaluation_stack(inputs, lin)["layer_3"],
    }


def ensemble_results(spark: SparkSession, data_dir: str, cutoff: int = 30) -> DataFrame:
    """Every ensemble method scored against the held-out truth, one row per method.

    Methods: plain and weighted voting, rank averaging, interleaving, the
    single-layer linear and evaluation-weighted fusions, and layer 3 of the
    linear and evaluation-weighted stacks. All fused lists are stacked under a
    ``method`` key and scored in one plan with one join to the truth, so the
    table compares methods on exactly the same members and truth.
    """
    inputs = Inputs(spark, data_dir)
    methods = every_ensemble(inputs)
    # The metrics read the lists twice.
    lists = materialize(union_runs([df.select(F.lit(name).alias("method"), "user_id", "item_id", "rank")
                                    for name, df in methods.items()]))
    per_user = per_user_metrics(lists, inputs.truth, ["method"], cutoff)
    names = spark.createDataFrame([(m,) for m in methods], "method string")
    s = summarize(per_user, names, ["method"])
    return s.select("method", "users", "recall", "ndcg", "competition_score")


def run_significance(spark: SparkSession, data_dir: str, cutoff: int = 30) -> DataFrame:
    """For every pair of submitted runs, history runs and ensembles: is one better, or may it be chance?

    Compares the challenge points that both give each member with truth; see
    :func:`rankloom.operators.significance.paired_differences`.
    """
    inputs = Inputs(spark, data_dir)
    lists = union_runs([inputs.learner_runs.select(*RUN_COLUMNS), inputs.history.select(*RUN_COLUMNS)]
                       + [as_run(df, f"{name}_ensemble") for name, df in every_ensemble(inputs).items()])
    lists, truth = materialize(lists), materialize(inputs.truth)
    points = per_user_metrics(lists, truth, ["run"], cutoff).select("run", "user_id", F.col("challenge").alias("points"))
    return paired_differences(points, lists.select("run").distinct(), truth.select("user_id").distinct())
