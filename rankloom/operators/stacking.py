"""Layered ensembles and the search over per-run (value, decay) settings.

Between layers only each member's top list and its order pass upward; the
fused scores are dropped, so a stack is not one big sum.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rankloom.functions.exact import fixed
from rankloom.operators.fusion import colocate
from rankloom.operators.metrics import challenge_points, per_user_metrics, truth_sizes


#: Most tasks of one grid search.
MOST_TASKS = 20_000


def as_run(fused: DataFrame, name: str) -> DataFrame:
    """A fused list as one input run of the next layer: order kept, score dropped."""
    return fused.select(F.lit(name).alias("run"), "user_id", "item_id", F.col("rank").cast("int"))


def union_runs(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_configs(runs: Sequence[str], values: Sequence[float] = (0, 1, 2),
                 decays: Sequence[float] = (0.001, 0.0015, 0.002)) -> list[tuple[int, list[float], list[float]]]:
    """Every ``len(runs)``-subset of the (value, decay) pool in lexicographic order.

    The pool numbers pairs with value as the outer and decay as the inner
    loop; the ``j``-th pair of a subset goes to the ``j``-th run. Returns
    ``(config_id, values, decays)`` with ids from 1.
    """
    pool = [(v, d) for v in values for d in decays]
    out = []
    for cid, combo in enumerate(itertools.combinations(range(len(pool)), len(runs)), start=1):
        out.append((cid, [float(pool[i][0]) for i in combo], [float(pool[i][1]) for i in combo]))
    return out


def config_table(spark: SparkSession, runs: Sequence[str],
                 configs: Sequence[tuple[int, list[float], list[float]]]) -> DataFrame:
    """``config_id, run, value, decay`` with one row per configuration and run."""
    rows = [(cid, run, fixed(v), fixed(d)) for cid, vals, decs in configs for run, v, d in zip(runs, vals, decs)]
    return spark.createDataFrame(rows, "config_id int, run string, value long, decay long")


def grid_search(runs: DataFrame, truth: DataFrame, configs: DataFrame, k: int = 30,
                cutoff: int = 30, partitions: int | None = None, rows_per_task: int = 4_000_000) -> DataFrame:
    """Challenge score of the linear fusion under every configuration, in one plan.

    Every member's entries are gathered into one row, see :func:`member_items`,
    and :func:`score_settings` ranks only the hits. The rows are dealt by
    member into ``partitions`` parts. By default the count is sized from the
    data: entries times configurations divided by ``rows_per_task``, and never
    fewer than the session's shuffle partitions. Where that takes more than
    :data:`MOST_TASKS`, the configurations are searched in groups, one after
    the other.

    Returns ``config_id, competition_score``.
    """
    spark = runs.sparkSession
    n_configs = 1
    if partitions is None:
        # Two scalars: the configuration count and the layer's entry count
        # (raw entries, an upper bound that needs no shuffle).
        n_configs = configs.select("config_id").distinct().count()
        n_entries = runs.where(F.col("item_id").isNotNull()).count()
        base = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(base, -(-n_entries * n_configs // rows_per_task))
    groups = min(-(-partitions // MOST_TASKS), n_configs) if partitions > MOST_TASKS else 1
    if groups > 1:
        return union_runs([grid_search(runs, truth, configs.where(F.pmod("config_id", F.lit(groups)) == g), k, cutoff,
                                       MOST_TASKS) for g in range(groups)])
    names = sorted(r.run for r in configs.select("run").distinct().collect())
    return score_settings(member_items(runs, truth, names, partitions), truth, configs, names, k, cutoff)


def member_items(runs: DataFrame, truth: DataFrame, names: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``user_id, items``: what the runs ``names`` list for each member, with ``hit`` and the rank in every run.

    Ranks, those of first occurrences, are ``r0``, ``r1``... in the order of ``names``, NULL where a run doesn't list the
    item. Members whom no run hits are left out; they score 0 in every fusion of the runs. Entries are dealt by member
    once, and meet each member's truth as one row.
    """
    relevant = truth.groupBy("user_id").agg(F.collect_set("item_id").alias("relevant"))
    entries = colocate(runs.where(F.col("run").isin(list(names)) & F.col("item_id").isNotNull()), partitions)
    ranks = [F.min(F.when(F.col("run") == name, F.col("rank").cast("long"))).alias(f"r{n}") for n, name in enumerate(names)]
    entry = F.struct("item_id", *[f"r{n}" for n in range(len(names))])
    listed = entries.groupBy("user_id", "item_id").agg(*ranks).groupBy("user_id").agg(F.collect_list(entry).alias("items"))
    marked = F.transform("items", lambda i: i.withField("hit", F.array_contains("relevant", i["item_id"])))
    return listed.join(relevant, "user_id").select("user_id", marked.alias("items")).where(F.exists("items", lambda i: i["hit"]))


def score_settings(listed: DataFrame, truth: DataFrame, configs: DataFrame, names: Sequence[str], k: int = 30,
                   cutoff: int = 30) -> DataFrame:
    """``config_id, competition_score`` of the linear fusion of :func:`member_items` under every configuration.

    A run that a configuration leaves out takes no part in it.
    """
    return score_members(listed.join(truth_sizes(truth), "user_id"), configs, names, k, cutoff)


def score_members(listed: DataFrame, configs: DataFrame, names: Sequence[str], k: int = 30, cutoff: int = 30) -> DataFrame:
    """:func:`score_settings` of members that carry the size ``n`` of their truth.

    Only hits earn points, and a hit's rank is the number of the member's
    items that do at least as well. So no list is sorted, no row is multiplied,
    and a task returns one sum per configuration and batch of members. The
    configurations, a parameter table, are read by the driver.
    """
    spark = listed.sparkSession
    rows = configs.collect()
    ids = sorted({r["config_id"] for r in rows})
    used, value, decay = (np.zeros((len(names), len(ids)), np.int64) for _ in range(3))
    for r in rows:
        at = names.index(r["run"]), ids.index(r["config_id"])
        used[at], value[at], decay[at] = 1, r["value"], r["decay"]

    def earned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch["items"], batch["n"].to_numpy(), used, value, decay, k, cutoff)
            yield pa.RecordBatch.from_pydict({"setting": np.arange(len(ids), dtype=np.int32), "points": points})

    totals = (listed.select("items", "n").mapInArrow(earned, "setting int, points double")
              .groupBy("setting").agg(F.sum("points").alias("competition_score")))
    numbered = spark.createDataFrame(list(enumerate(ids)), StructType([
        StructField("setting", IntegerType()), configs.schema["config_id"]]))
    return numbered.join(totals, "setting", "left").select(
        "config_id", F.coalesce("competition_score", F.lit(0.0)).alias("competition_score"))


def _points(items: pa.ListArray, sizes: np.ndarray, used: np.ndarray, value: np.ndarray, decay: np.ndarray, k: int,
            cutoff: int) -> np.ndarray:
    """Challenge points of all members under every configuration, a column of ``used``, ``value`` and ``decay``."""
    entries, ends = items.flatten(), np.cumsum(items.value_lengths().to_numpy())
    item, hit = entries.field("item_id").to_numpy(), entries.field("hit").to_numpy(zero_copy_only=False)
    ranks = np.stack([entries.field(f"r{n}").fill_null(0).to_numpy() for n in range(len(used))], axis=1)
    # Products of doubles are much faster, and exact as long as no score needs more than 53 bits.
    largest = np.abs(value).sum(0).max() + int(ranks.max(initial=0)) * int(np.abs(decay).sum(0).max())
    kind = np.float64 if largest < 2 ** 53 else np.int64
    terms, used = np.concatenate([value, -decay]).astype(kind), used.astype(np.float64)
    total = np.zeros(used.shape[1])
    for start, end, size in zip(np.concatenate([[0], ends[:-1]]), ends, sizes):
        rank, ids = ranks[start:end], item[start:end]
        lists = rank > 0
        score = np.concatenate([lists, rank], axis=1).astype(kind) @ terms
        takes_part = lists.astype(np.float64) @ used > 0
        places = []
        for own in np.flatnonzero(hit[start:end]):
            # Of equal scores the smaller id comes first. An item does as well as itself, so the best one has rank 1.
            ahead = takes_part & (score >= score[own] + (ids > ids[own])[:, None])
            place = np.count_nonzero(ahead, axis=0)
            places.append(np.where(takes_part[own] & (place <= k), place, np.iinfo(np.int64).max))
        hits = {at: np.count_nonzero(np.stack(places) <= at, axis=0) for at in (2, 4, 6, 20, cutoff)}
        total += challenge_points(hits[2] / 2, hits[4] / 4, hits[6] / 6, hits[20] / 20, hits[cutoff] > 0,
                                  hits[cutoff] / min(size, cutoff))
    return total


def rank_configurations(scores: DataFrame) -> DataFrame:
    """Position 1 is the highest score after rounding to 6 places; ties go to the lower id.

    The input has one row per configuration, so the unpartitioned window
    only orders that small table.
    """
    w = Window.orderBy(F.round("competition_score", 6).desc(), F.col("config_id"))
    return scores.withColumn("position", F.row_number().over(w).cast("int"))


def list_score(fused: DataFrame, truth: DataFrame, cutoff: int = 30) -> DataFrame:
    """Challenge total of one fused list (members are those with at least one entry)."""
    keyed = fused.select(F.lit(1).alias("list"), "user_id", "item_id", "rank")
    per_user = per_user_metrics(keyed, truth, ["list"], cutoff)
    return per_user.agg(F.coalesce(F.sum("challenge"), F.lit(0.0)).alias("competition_score"))
