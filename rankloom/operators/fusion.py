"""Rank fusion: combine several runs into one ranked list per member.

Every fuser groups entries by ``(user_id, item_id)``, reduces them to one
score and keeps each member's best ``k`` (ties by ascending item id). Inputs
are first hash-partitioned by ``user_id`` once; the first-occurrence step,
the fusion aggregate and the top-k window all reuse that partitioning, so a
fusion costs one shuffle of the run entries. Work per member is bounded by
the number of runs times the list length, so no member can grow a hot
partition beyond that.

All fusers return ``user_id, item_id, rank, score``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rankloom.functions.exact import UNIT, fixed_lit, to_double
from rankloom.operators.scoring import (score_by_evaluation, score_constant, score_exponential,
                                        score_linear)
from rankloom.operators.topk import top_k, top_k_by_score
from rankloom.sources.runs import first_occurrences

FUSED_COLUMNS = ["user_id", "item_id", "rank", "score"]
#: Given scores from this size on don't fit the decimals that make sums exact.
LARGEST_EXACT = 1e15
#: Most run entries that a task fuses, on average.
MOST_ENTRIES = 500_000


def colocate(runs: DataFrame, partitions: int | None = None, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Hash-partition run entries by member, or other rows by ``keys``, so every later step stays local.

    Without ``partitions`` the entries are counted, so ``runs`` should be a
    stored table. Up to :data:`MOST_ENTRIES` adaptive execution may merge small
    partitions. Larger runs are dealt into as many parts as keep a part below
    that, since merged parts grow with the runs, and with them what a task
    holds. A caller that multiplies rows after this step (a parameter grid)
    passes a count of its own.
    """
    if partitions is None and (entries := runs.count()) > MOST_ENTRIES:
        partitions = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-entries // MOST_ENTRIES))
    return runs.repartition(partitions, *keys) if partitions else runs.repartition(*keys)


def fuse_terms(scored: DataFrame, how: str = "sum", k: int | None = 30) -> DataFrame:
    """Reduce the ``term`` column per ``(user_id, item_id)`` and keep the best ``k``.

    ``how`` is ``sum`` or ``max`` of the terms. LONG terms are in fixed-point
    units, all others are plain scores. Scores are ranked as they are and only
    then turned into doubles.
    """
    agg = {"sum": F.sum("term"), "max": F.max("term")}[how]
    fused = scored.groupBy("user_id", "item_id").agg(agg.alias("score"))
    in_units = isinstance(scored.schema["term"].dataType, LongType)
    score = to_double(F.col("score")) if in_units else F.col("score").cast("double")
    return top_k_by_score(fused, k).select("user_id", "item_id", "rank", score.alias("score"))


def fuse_linear(runs: DataFrame, params: Mapping[str, tuple[float, float]], k: int | None = 30) -> DataFrame:
    """Linear rank decay ``value - rank * decay`` per run, summed exactly."""
    first = first_occurrences(colocate(runs))
    return fuse_terms(score_linear(first, params), "sum", k)


def fuse_linear_max(runs: DataFrame, params: Mapping[str, tuple[float, float]], k: int | None = 30) -> DataFrame:
    """Linear rank decay, keeping each item's highest term instead of the sum."""
    first = first_occurrences(colocate(runs))
    return fuse_terms(score_linear(first, params), "max", k)


def fuse_exponential(runs: DataFrame, params: Mapping[str, tuple[float, float]], k: int | None = 30) -> DataFrame:
    """Exponential rank decay ``value ** (1 - decay * (rank - 1))`` summed over runs."""
    first = first_occurrences(colocate(runs))
    return fuse_terms(score_exponential(first, params), "sum", k)


def fuse_votes(runs: DataFrame, weights: Mapping[str, float], k: int | None = 30) -> DataFrame:
    """Each run listing an item adds its weight; rank is ignored (plain voting: weight 1)."""
    first = first_occurrences(colocate(runs))
    return fuse_terms(score_constant(first, weights), "sum", k)


def fuse_evaluation(runs: DataFrame, scores: Mapping[str, float], curve: DataFrame | None,
                    k: int | None = 30, max_rank: int | None = 30, keep_last: bool = False) -> DataFrame:
    """Entries weighted by their run's leaderboard score, size and the rank curve, summed."""
    scored = score_by_evaluation(colocate(runs), scores, curve, max_rank=max_rank, keep_last=keep_last)
    return fuse_terms(scored, "sum", k)


def fuse_rank_average(runs: DataFrame, k: int | None = 30, floor: bool = True) -> DataFrame:
    """Mean rank over the runs that list an item, lowest first; floored unless ``floor=False``."""
    first = first_occurrences(colocate(runs))
    agg = first.groupBy("user_id", "item_id").agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n"))
    mean: Column = (F.floor(F.col("s") / F.col("n")) if floor else F.col("s") / F.col("n"))
    ranked = top_k_by_score(agg.withColumn("score", mean.cast("double")), k, ascending=True)
    return ranked.select(*FUSED_COLUMNS)


def fuse_interleave(runs: DataFrame, values: Mapping[str, float], k: int | None = 30) -> DataFrame:
    """Round robin: an item is worth ``value - (rank - 1)`` in a run; keep its best worth.

    Equal values interleave the runs; a larger value gives its run a head start.
    """
    first = first_occurrences(colocate(runs)).where(F.col("run").isin(list(values)))
    value = None
    for run, v in values.items():
        lit = fixed_lit(v)
        value = F.when(F.col("run") == run, lit) if value is None else value.when(F.col("run") == run, lit)
    worth = value - (F.col("rank").cast("long") - 1) * F.lit(UNIT)
    return fuse_terms(first.withColumn("term", worth), "max", k)


def fuse_scores(scored: DataFrame, weights: Mapping[str, float] | None, how: str = "sum",
                k: int | None = 30) -> DataFrame:
    """Fuse runs that carry their own scores: ``run, user_id, item_id, position, score``.

    Only an item's first occurrence in a list counts. ``how='sum'`` sums
    ``weight * score`` (weights are not normalised); ``how='max'`` keeps the
    highest given score and ignores weights. Sums are exact, unless one of
    their terms reaches :data:`LARGEST_EXACT`; such sums are plain doubles.
    """
    entries = colocate(scored).where(F.col("item_id").isNotNull())
    first = (entries.groupBy("run", "user_id", "item_id")
             .agg(F.min_by("score", "position").alias("score")))
    if how == "max":
        term = F.col("score")
    else:
        w = None
        for run, v in (weights or {}).items():
            lit = F.lit(float(v))
            w = F.when(F.col("run") == run, lit) if w is None else w.when(F.col("run") == run, lit)
        first = first.where(F.col("run").isin(list(weights or {})))
        return _fuse_given(first.withColumn("term", w * F.col("score")), k)
    return fuse_terms(first.withColumn("term", term), how, k)


def _fuse_given(scored: DataFrame, k: int | None) -> DataFrame:
    """Best ``k`` by the sum of double terms of any size, summed as decimals where these hold them."""
    exact = F.when(F.abs("term") < LARGEST_EXACT, F.col("term")).cast("decimal(33,18)")
    sums = scored.groupBy("user_id", "item_id").agg(
        F.sum("term").alias("plain"), F.sum(exact).alias("exact"), F.count(exact).alias("fit"), F.count("term").alias("terms"))
    exact = F.when(F.col("fit") == F.col("terms"), F.col("exact"))
    sums = sums.select("user_id", "item_id", exact.alias("exact"), F.coalesce(exact.cast("double"), "plain").alias("score"))
    return top_k(sums, ["user_id"], k, [F.col("score").desc(), F.col("exact").desc(), F.col("item_id")]).select(*FUSED_COLUMNS)
