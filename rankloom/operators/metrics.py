"""Ranking metrics per member and per run.

Definitions, for one member with ``n`` relevant items and ``h(k)`` = hits at
ranks up to ``k`` (an item hits only at its first occurrence in the list):

* ``p_k = h(k) / k`` even for shorter lists;
* ``recall = h(cutoff) / min(cutoff, n)``, ``success = 1 if h(cutoff) > 0``;
* ``ap_k = sum over hit ranks r <= k of h(r) / r``, divided by ``min(k, n)``;
* ``dcg = sum over hit ranks r <= cutoff of 1 / ln(r + 1)`` (natural log),
  ``ndcg = dcg / ideal dcg of min(cutoff, n) leading hits``;
* ``challenge = 20 * (p2 + p4 + success + recall) + 10 * (p6 + p20)``.

Only members that have truth are scored; members with empty lists score 0.
The list identity is given by ``keys`` (``run``, ``stage``, ``config_id``...),
so many lists are evaluated in one plan with a single join to the truth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRECISION_AT = (2, 4, 6, 20)
AP_AT = (2, 5, 10, 20)
METRIC_COLUMNS = ["p2", "p4", "p6", "p20", "recall", "success", "ap2", "ap5", "ap10", "ap20", "dcg",
                  "ndcg", "challenge"]


def truth_sizes(truth: DataFrame) -> DataFrame:
    """``user_id, n``: number of distinct relevant items per member (members with truth only)."""
    return truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def first_hits(ranked: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ranks at which a list hits: ``<keys>, user_id, rank`` for first occurrences in truth."""
    # Few entries hit, so only those are grouped.
    hits = ranked.join(truth, ["user_id", "item_id"], "left_semi")
    return hits.groupBy(*keys, "user_id", "item_id").agg(F.min("rank").alias("rank")).select(*keys, "user_id", "rank")


def _ideal_dcg(n: Column, cutoff: int) -> Column:
    top = F.least(n, F.lit(cutoff))
    return F.aggregate(F.sequence(F.lit(1), top), F.lit(0.0),
                       lambda acc, r: acc + F.lit(1.0) / F.log(r.cast("double") + 1.0))


def _hit_stats(hits: DataFrame, keys: Sequence[str], cutoff: int) -> list[Column]:
    """Aggregates over hit rows carrying ``rank`` and ``cum`` (hits up to and including that rank)."""
    r = F.col("rank")
    aggs = [F.count_if(r <= k).alias(f"h{k}") for k in sorted(set(PRECISION_AT) | {cutoff})]
    aggs += [F.sum(F.when(r <= k, F.col("cum") / r.cast("double")).otherwise(0.0)).alias(f"aps{k}")
             for k in AP_AT]
    aggs.append(F.sum(F.when(r <= cutoff, F.lit(1.0) / F.log(r.cast("double") + 1.0))
                      .otherwise(0.0)).alias("dcg"))
    return aggs


def challenge_points(p2, p4, p6, p20, success, recall):
    """The challenge's points, of columns or of arrays."""
    return 20.0 * (p2 + p4 + success + recall) + 10.0 * (p6 + p20)


def _finish(stats: DataFrame, keys: Sequence[str], cutoff: int) -> DataFrame:
    """Metric columns from per-member hit counts, AP sums, DCG and truth size ``n``."""
    n = F.col("n").cast("double")
    hk = {k: F.col(f"h{k}").cast("double") for k in sorted(set(PRECISION_AT) | {cutoff})}
    cols = {f"p{k}": hk[k] / F.lit(float(k)) for k in PRECISION_AT}
    cols["recall"] = hk[cutoff] / F.least(n, F.lit(float(cutoff)))
    cols["success"] = (F.col(f"h{cutoff}") > 0).cast("int")
    for k in AP_AT:
        cols[f"ap{k}"] = F.col(f"aps{k}") / F.least(n, F.lit(float(k)))
    cols["dcg"] = F.col("dcg")
    cols["ndcg"] = F.col("dcg") / _ideal_dcg(F.col("n"), cutoff)
    out = stats.select(*keys, "user_id", *[v.alias(k) for k, v in cols.items()])
    return out.withColumn("challenge", challenge_points(
        *map(F.col, ["p2", "p4", "p6", "p20"]), F.col("success").cast("double"), F.col("recall")))


def metrics_from_hits(members: DataFrame, hits: DataFrame, sizes: DataFrame, keys: Sequence[str],
                      cutoff: int = 30) -> DataFrame:
    """Per-member metrics from list members, hit ranks and truth sizes.

    ``members``: ``<keys>, user_id`` (every member of every list, empty lists
    included); ``hits``: ``<keys>, user_id, rank`` of first-occurrence hits;
    ``sizes``: ``user_id, n``. Hit rows are few (at most the truth size per
    member), so the running hit count is a small per-list window.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "user_id").orderBy("rank")
    h = hits.withColumn("cum", F.row_number().over(w).cast("double"))
    stats = h.groupBy(*keys, "user_id").agg(*_hit_stats(h, keys, cutoff))
    counted = [c for c in stats.columns if c not in keys and c != "user_id"]
    scored = (members.join(sizes, "user_id").join(stats, [*keys, "user_id"], "left")
              .fillna(0, subset=counted))
    return _finish(scored, keys, cutoff)


def per_user_metrics(ranked: DataFrame, truth: DataFrame, keys: Sequence[str] = ("run",),
                     cutoff: int = 30) -> DataFrame:
    """Metrics of every member with truth in every list of ``ranked``.

    ``ranked`` is the long form ``<keys>, user_id, item_id, rank``; a member
    with an empty list has one row with NULL item and rank and scores 0.
    """
    keys = list(keys)
    members = ranked.select(*keys, "user_id").distinct()
    hits = first_hits(ranked, truth, keys)
    return metrics_from_hits(members, hits, truth_sizes(truth), keys, cutoff)


def summarize(per_user: DataFrame, lists: DataFrame, keys: Sequence[str] = ("run",)) -> DataFrame:
    """Means over members with truth and the challenge total, one row per list.

    ``lists`` names every list (``<keys>``) so lists where no member has truth
    still appear, with NULL means and a total of 0.
    """
    keys = list(keys)
    agg = per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("recall").alias("recall"),
        F.avg(F.col("success").cast("double")).alias("user_success"),
        F.avg("ap2").alias("map2"), F.avg("ap5").alias("map5"),
        F.avg("ap10").alias("map10"), F.avg("ap20").alias("map20"),
        F.avg("ndcg").alias("ndcg"),
        F.sum("challenge").alias("competition_score"))
    return (lists.join(agg, keys, "left")
            .withColumn("users", F.coalesce(F.col("users"), F.lit(0)).cast("bigint"))
            .withColumn("competition_score",
                        F.coalesce(F.col("competition_score"), F.lit(0.0)).cast("double")))
