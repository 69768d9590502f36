"""Frequency recommendations from a member's own history.

An event is a ``user_id, item_id`` pair (an interaction or one item shown in
an impression list). Each member's most frequent items, repeats counted, form
a ranked run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.topk import top_k_by_score

HISTORY_INTERACTIONS = "hist_interactions"
HISTORY_IMPRESSIONS = "hist_impressions"


def eligible(events: DataFrame, targets: DataFrame, active: DataFrame) -> DataFrame:
    """Events of target members on active postings; repeats stay.

    Both filters are semi joins: the planner broadcasts a side only when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    return (events.join(targets, "user_id", "left_semi")
            .join(active, "item_id", "left_semi"))


def frequency_run(events: DataFrame, k: int = 30, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Each key's ``k`` most frequent items: ``<keys>, item_id, score, rank``.

    Counting is a partial-then-final aggregate, so a member with a huge number
    of repeated events costs one row per map partition in the shuffle.
    """
    counts = (events.groupBy(*keys, "item_id").agg(F.count(F.lit(1)).cast("double").alias("score")))
    return top_k_by_score(counts, k, keys=keys)


def history_runs(interaction_events: DataFrame, impression_events: DataFrame,
                 targets: DataFrame, active: DataFrame, k: int = 30) -> DataFrame:
    """Both history runs in one plan: ``run, user_id, item_id, rank, score``."""
    events = (interaction_events.select(F.lit(HISTORY_INTERACTIONS).alias("run"), "user_id", "item_id")
              .unionByName(impression_events.select(F.lit(HISTORY_IMPRESSIONS).alias("run"),
                                                    "user_id", "item_id")))
    ranked = frequency_run(eligible(events, targets, active), k, keys=("run", "user_id"))
    return ranked.select("run", "user_id", "item_id", "rank", "score")
