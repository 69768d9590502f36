"""Held-out relevant postings (the ground truth of the evaluation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.tokens import nonempty_tokens


def _one_list_per_member(holdout: DataFrame) -> DataFrame:
    return (holdout.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("items").alias("items")))


def holdout_pairs(holdout: DataFrame) -> DataFrame:
    """Distinct ``user_id, item_id`` over every holdout row, no posting filter."""
    tokens = F.explode(nonempty_tokens(F.col("items")))
    return (holdout.where(F.col("user_id").isNotNull())
            .select("user_id", tokens.alias("t"))
            .select("user_id", F.col("t").try_cast("bigint").alias("item_id"))
            .where(F.col("item_id").isNotNull()).distinct())


def _holdout_tokens(holdout: DataFrame) -> DataFrame:
    return (_one_list_per_member(holdout)
            .select("user_id", F.posexplode_outer(nonempty_tokens(F.col("items"))).alias("pos", "t"))
            .select("user_id", "pos", F.col("t").try_cast("bigint").alias("item_id")))


def clean_truth_lists(holdout: DataFrame, active: DataFrame) -> DataFrame:
    """Held-out lists with inactive or unknown postings removed.

    Output ``user_id, items, before, after, removed``: one row per member, the
    byte-wise first text when a member has several rows. ``items`` keeps the
    original order and repeats; emptied members stay with an empty list.
    """
    tokens = _holdout_tokens(holdout)
    flagged = tokens.join(active.select("item_id", F.lit(True).alias("active")), "item_id", "left")
    kept = F.when(F.col("active") & F.col("pos").isNotNull(), F.struct("pos", "item_id"))
    agg = flagged.groupBy("user_id").agg(
        F.count("pos").cast("int").alias("before"),
        F.sort_array(F.collect_list(kept)).alias("kept"))
    items = F.transform("kept", lambda e: e["item_id"])
    return agg.select("user_id", items.alias("items"), "before",
                      F.size(items).cast("int").alias("after"),
                      (F.col("before") - F.size(items)).cast("int").alias("removed"))


def clean_truth_pairs(holdout: DataFrame, active: DataFrame) -> DataFrame:
    """Distinct ``user_id, item_id`` of the cleaned lists: what 'clean truth' means in metrics."""
    tokens = _holdout_tokens(holdout).where(F.col("item_id").isNotNull())
    return tokens.join(active, "item_id", "left_semi").select("user_id", "item_id").distinct()
