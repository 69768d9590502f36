"""Is one run really better than another, judged member by member?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two-sided 95 % point of the normal distribution.
Z95 = 1.96


def paired_differences(points: DataFrame, runs: DataFrame, members: DataFrame, z: float = Z95) -> DataFrame:
    """Mean difference in points of every pair of runs, with its confidence interval.

    ``points`` is ``run, user_id, points``, at most one row each; a member of
    ``members`` without a row in a run has 0 points there. ``runs`` names the
    runs. ``better`` is the run that the interval favours, null if it holds 0.
    With fewer than two members there is no interval, with none no difference.

    Each member's points are gathered into one row, whose pairs of runs are
    summed up before the shuffle, so that carries one row per pair and
    partition. The names, a handful, are read by the driver.
    """
    names = sorted((r["run"] for r in runs.distinct().collect()), key=lambda name: name.encode())
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    every = points.sparkSession.createDataFrame(pairs, "run_a string, run_b string")
    if not pairs:
        per_pair = every.select("*", F.lit(0.0).alias("difference"), F.lit(0.0).alias("spread"), F.lit(0).alias("members"))
    else:
        by_run = points.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("run", "points"))).alias("by_run"))
        pair_list = F.array(*[F.struct(F.lit(a).alias("run_a"), F.lit(b).alias("run_b")) for a, b in pairs])

        def of(run: str):
            return F.coalesce(F.element_at("by_run", F.col(run)), F.lit(0.0))

        per_pair = (members.join(by_run, "user_id", "left").select("by_run", F.inline(pair_list))
                    .select("run_a", "run_b", (of("run_a") - of("run_b")).alias("d")).groupBy("run_a", "run_b")
                    .agg(F.avg("d").alias("difference"), F.stddev_samp("d").alias("spread"), F.count("*").alias("members")))
    half = F.lit(z) * F.col("spread") / F.sqrt("members")
    low, high = F.round(F.col("difference") - half, 6), F.round(F.col("difference") + half, 6)
    return (every.join(per_pair, ["run_a", "run_b"], "left")
            .select("run_a", "run_b", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                    F.round("difference", 6).alias("difference"), low.alias("low"), high.alias("high"))
            .withColumn("better", F.when(F.col("low") > 0, F.col("run_a")).when(F.col("high") < 0, F.col("run_b"))))
