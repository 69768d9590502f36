"""Whole-list merges: fill, splice and seen-item filtering.

Unlike score fusion, these keep members whose lists end up empty: such a
member gets one row with NULL ``item_id`` and ``rank``. Inputs are the long
form ``user_id, item_id, rank`` of one run each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.topk import keep_members, top_k


def _first(run: DataFrame) -> DataFrame:
    return (run.where(F.col("item_id").isNotNull())
            .groupBy("user_id", "item_id").agg(F.min("rank").alias("rank")))


def _members(*runs: DataFrame) -> DataFrame:
    out = runs[0].select("user_id")
    for r in runs[1:]:
        out = out.unionByName(r.select("user_id"))
    return out.where(F.col("user_id").isNotNull()).distinct()


def _prioritised(parts: list[DataFrame], k: int | None) -> DataFrame:
    """Union of ``user_id, item_id, rank`` parts, ordered by part then rank, renumbered."""
    tagged = None
    for prio, part in enumerate(parts):
        p = part.select("user_id", "item_id", F.lit(prio).alias("prio"), F.col("rank").alias("src_rank"))
        tagged = p if tagged is None else tagged.unionByName(p)
    best = tagged.groupBy("user_id", "item_id").agg(F.min(F.struct("prio", "src_rank")).alias("key"))
    ranked = top_k(best, ["user_id"], k, [F.col("key.prio"), F.col("key.src_rank"), F.col("item_id")])
    return ranked.select("user_id", "item_id", "rank")


def fill(primary: DataFrame, secondary: DataFrame, k: int = 30) -> DataFrame:
    """The primary list, then secondary items not already in it, first occurrences, cut to ``k``."""
    merged = _prioritised([_first(primary), _first(secondary)], k)
    return keep_members(merged, _members(primary, secondary)).select("user_id", "item_id", "rank")


def splice(primary: DataFrame, secondary: DataFrame, n: int = 20, m: int = 10) -> DataFrame:
    """The first ``n`` primary entries, then the first ``m`` secondary items absent from the whole primary list.

    Repeats are skipped on both sides; a missing side counts as an empty list.
    """
    head = _first(primary.where(F.col("rank") <= n))
    whole = primary.where(F.col("item_id").isNotNull()).select("user_id", "item_id")
    fresh = _first(secondary).join(whole, ["user_id", "item_id"], "left_anti")
    tail = top_k(fresh, ["user_id"], m, [F.col("rank"), F.col("item_id")], rank_col="pos").select(
        "user_id", "item_id", F.col("pos").alias("rank"))
    merged = _prioritised([head, tail], None)
    return keep_members(merged, _members(primary, secondary)).select("user_id", "item_id", "rank")


def drop_seen(run: DataFrame, seen: DataFrame | list[DataFrame], head: int = 50) -> DataFrame:
    """Remove seen items from the first ``head`` entries, keep order and repeats, renumber from 1.

    ``seen`` is one or more ``user_id, item_id`` tables (repeats allowed). Each
    is first cut to the run's own (member, item) pairs with a semi join, whose
    small side the planner can broadcast, so the full event history is never
    shuffled just to drop a few entries per member.
    """
    entries = run.where(F.col("item_id").isNotNull() & (F.col("rank") <= head))
    pairs = entries.select("user_id", "item_id").distinct()
    sources = seen if isinstance(seen, list) else [seen]
    hit = None
    for src in sources:
        part = src.select("user_id", "item_id").join(pairs, ["user_id", "item_id"], "left_semi")
        hit = part if hit is None else hit.unionByName(part)
    kept = entries.join(hit, ["user_id", "item_id"], "left_anti")
    renumbered = top_k(kept.withColumnRenamed("rank", "src_rank"), ["user_id"], None,
                       [F.col("src_rank")]).select("user_id", "item_id", "rank")
    return keep_members(renumbered, _members(run)).select("user_id", "item_id", "rank")
