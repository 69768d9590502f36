"""Rank-based scorers: turn a ranked list into per-entry scores.

All scorers take the long form ``run, user_id, item_id, rank`` and add a
``term`` column, an exact fixed-point LONG or a decimal (see
:mod:`rankloom.functions.exact`), that fusers sum. Per-run parameters are
given as dictionaries keyed by run and become a CASE expression, so no join
is needed and the whole step stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.exact import decimal_from_double, fixed_from_double, fixed_lit


def _by_run(params: Mapping[str, Column]) -> Column:
    """CASE on ``run`` over per-run column expressions (NULL for other runs)."""
    expr = None
    for run, value in params.items():
        expr = F.when(F.col("run") == run, value) if expr is None else expr.when(F.col("run") == run, value)
    return expr if expr is not None else F.lit(None)


def score_linear(runs: DataFrame, params: Mapping[str, tuple[float, float]]) -> DataFrame:
    """``value - rank * decay`` per entry; rank 1 is already decayed, nothing is clamped.

    A negative decay reverses a list. Runs missing from ``params`` are dropped.
    """
    value = _by_run({r: fixed_lit(p[0]) for r, p in params.items()})
    decay = _by_run({r: fixed_lit(p[1]) for r, p in params.items()})
    term = value - F.col("rank").cast("long") * decay
    return runs.where(F.col("run").isin(list(params))).withColumn("term", term)


def score_constant(runs: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """The same value for every entry of a run (a vote of that weight)."""
    term = _by_run({r: fixed_lit(w) for r, w in weights.items()})
    return runs.where(F.col("run").isin(list(weights))).withColumn("term", term)


def score_exponential(runs: DataFrame, params: Mapping[str, tuple[float, float]]) -> DataFrame:
    """``value ** (1 - decay * (rank - 1))``: rank 1 scores ``value``.

    A value of 1 scores 1 everywhere and a value below 1 rises with rank.
    The power is computed in double precision and then rounded to fixed
    point so that equal terms sum to equal totals.
    """
    v = _by_run({r: F.lit(float(p[0])) for r, p in params.items()})
    d = _by_run({r: F.lit(float(p[1])) for r, p in params.items()})
    term = fixed_from_double(F.pow(v, F.lit(1.0) - d * (F.col("rank") - 1).cast("double")))
    return runs.where(F.col("run").isin(list(params))).withColumn("term", term)


def run_sizes(runs: DataFrame) -> DataFrame:
    """Total entries (non-empty rows, repeats counted) of each run: ``run, entries``."""
    return runs.where(F.col("item_id").isNotNull()).groupBy("run").agg(
        F.count(F.lit(1)).alias("entries"))


def score_by_evaluation(runs: DataFrame, scores: Mapping[str, float], curve: DataFrame | None,
                        max_rank: int | None = 30, keep_last: bool = False,
                        sizes: DataFrame | None = None) -> DataFrame:
    """``s * 1000 / N * w(rank)`` per entry, where ``s`` is the run's leaderboard score.

    ``N`` is the run's total entries before any cut and ``w`` the rank-curve
    weight (``curve=None`` means weight 1 at every rank). Only ranks up to
    ``max_rank`` count (``None``: every rank), and unless ``keep_last`` the
    last such entry of every list is dropped. Repeated items count at their
    first occurrence. ``sizes`` (``run, entries``) gives ``N`` where ``runs``
    holds only some members of a run.

    Otherwise ``N`` comes from an aggregate with one row per run and the curve is cut to
    ranks ``1..max_rank`` with one row per rank, so both joined tables have a
    proven size bound and are broadcast.
    """
    runs = runs.where(F.col("run").isin(list(scores)))
    sizes = F.broadcast(run_sizes(runs) if sizes is None else sizes)
    entries = runs.where(F.col("item_id").isNotNull())
    if max_rank is not None:
        entries = entries.where(F.col("rank") <= max_rank)
    if not keep_last:
        last = F.max("rank").over(Window.partitionBy("run", "user_id"))
        entries = entries.withColumn("_last", last).where(F.col("rank") < F.col("_last")).drop("_last")
    first = entries.groupBy("run", "user_id", "item_id").agg(F.min("rank").alias("rank"))
    s = _by_run({r: F.lit(float(v)) for r, v in scores.items()})
    base = s * F.lit(1000.0) / F.col("entries").cast("double")
    scored = first.join(sizes, "run")
    if curve is not None:
        if max_rank is None:
            raise ValueError("a rank curve needs a max_rank to bound its size")
        weights = (curve.where((F.col("rank") >= 1) & (F.col("rank") <= max_rank))
                   .groupBy("rank").agg(F.max("weight").alias("weight")))
        scored = scored.join(F.broadcast(weights), "rank")
        term = base * F.col("weight")
    else:
        term = base
    return scored.withColumn("term", decimal_from_double(term)).select("run", "user_id", "item_id", "rank",
                                                                        "term")
