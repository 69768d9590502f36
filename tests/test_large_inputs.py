"""Results that must not change with the size of the data or of its numbers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rankloom.operators.fusion import fuse_scores, fuse_terms
from rankloom.operators.scoring import score_by_evaluation
from rankloom.sources.runs import read_submissions


def test_evaluation_weights_keep_their_order_in_huge_runs(spark):
    runs = spark.range(1, 31).select(F.lit("a").alias("run"), F.lit(1).cast("long").alias("user_id"),
                                     (F.lit(100) - F.col("id")).alias("item_id"), F.col("id").cast("int").alias("rank"))
    curve = spark.range(1, 31).select(F.col("id").cast("int").alias("rank"), (1 / (F.col("id") + 1)).alias("weight"))
    sizes = spark.createDataFrame([("a", 10 ** 13)], "run string, entries long")
    scored = score_by_evaluation(runs, {"a": 18.9}, curve, keep_last=True, sizes=sizes)
    got = [r.item_id for r in fuse_terms(scored).orderBy("rank").collect()]
    assert got == list(range(99, 69, -1))


def test_given_scores_of_any_size_are_kept(spark):
    scored = spark.createDataFrame([("a", 1, 7, 1, 2e-12), ("a", 1, 8, 2, 3e-12), ("a", 1, 9, 3, 4e25)],
                                   "run string, user_id long, item_id long, position int, score double")
    best = fuse_scores(scored, None, "max").orderBy("rank").collect()
    assert [(r.item_id, r.score) for r in best] == [(9, 4e25), (8, 3e-12), (7, 2e-12)]


def test_very_large_given_scores_are_summed(spark):
    from rankloom.operators.fusion import fuse_scores
    rows = [("a", 1, 5, 1, 1e30), ("b", 1, 5, 1, 1.0), ("a", 1, 6, 2, 0.1), ("b", 1, 6, 2, 0.2), ("a", 1, 4, 3, 0.3), ("a", 1, 7, 4, -1e200)]
    scored = spark.createDataFrame(rows, "run string, user_id long, item_id long, position int, score double")
    got = fuse_scores(scored, {"a": 1.0, "b": 1.0}).orderBy("rank").collect()
    assert [r.item_id for r in got] == [5, 4, 6, 7] and got[0].score == 1e30
