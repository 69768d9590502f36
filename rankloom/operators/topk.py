"""Top-k per group and renumbering of ranked lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], k: int | None, order: Sequence[Column],
          rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. inside each key group by ``order`` and keep the first ``k``.

    ``order`` must make the ranking total (for example score, then item id) so
    results never depend on shuffle order. A ``row_number() <= k`` filter lets
    Catalyst insert a partial group limit before the shuffle, so at most ``k``
    rows per group and map partition cross the network however hot the key is.
    ``k=None`` keeps every row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def top_k_by_score(df: DataFrame, k: int | None = 30, keys: Sequence[str] = ("user_id",),
                   ascending: bool = False) -> DataFrame:
    """Best ``k`` items per key by ``score`` (descending unless ``ascending``), ties by item id."""
    score = F.col("score").asc() if ascending else F.col("score").desc()
    return top_k(df, list(keys), k, [score, F.col("item_id").asc()])


def keep_members(result: DataFrame, members: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Left join from ``members`` so members with no rows keep one row of NULLs."""
    return members.join(result, list(keys), "left")
