"""Repeatable stratified sampling of members and postings.

A draw is :func:`rankloom.functions.hashing.unit_hash` of a seed and an id,
so the same seed and id are kept or dropped on any cluster and any
partitioning. Different sampling steps use different seeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.hashing import unit_hash


def stratified_draw(members: DataFrame, seed: int, cold_fraction: float, warm_fraction: float) -> DataFrame:
    """Keep ``user_id`` rows with a ``cold`` flag when the draw is below their stratum's fraction."""
    h = unit_hash(seed, F.col("user_id"))
    limit = F.when(F.col("cold"), F.lit(cold_fraction)).otherwise(F.lit(warm_fraction))
    return members.where(h < limit)


def capped_draw(members: DataFrame, seed: int, fraction: float, cap: int | None) -> DataFrame:
    """Keep members whose draw is below ``fraction``, then only the ``cap`` smallest draws.

    The cap is the sampling rule itself: a global top-``cap`` by (draw, id),
    which Spark plans as a bounded per-partition top-k merged in one task,
    so at most ``cap`` rows per partition move.
    """
    h = unit_hash(seed, F.col("user_id"))
    kept = members.withColumn("_h", h).where(F.col("_h") < fraction)
    if cap is not None:
        kept = kept.orderBy("_h", "user_id").limit(cap)
    return kept.drop("_h")
