"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reachable) for every id in the links ``a, b``.

    Each step gives a document the smallest component among its neighbours and
    then that component's own component, so chains halve from step to step.
    Both sides are joins and partial aggregates; no step gathers a component.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a IS NOT NULL AND b IS NOT NULL"), "links")
    now = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
                 .select(F.col("a").alias("id"), "component", F.lit(True).alias("moved")), "components")
    while not now.filter("moved").isEmpty():
        known = now.select("id", F.col("component").alias("old"))
        near = both.join(known.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("old").alias("near"))
        joined = known.join(near, "id").select("id", "old", F.least("old", "near").alias("via"))
        beyond = known.select(F.col("id").alias("via"), F.col("old").alias("further"))
        now = stored(joined.join(beyond, "via").select(
            "id", F.least("via", "further").alias("component"),
            (F.least("via", "further") < F.col("old")).alias("moved")), "components")
    return now.select("id", "component")
