"""Helpers shared by the corpus operators: stored intermediate tables and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.session import job_folder


def stored(df: DataFrame, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor costs them nothing and
    values that depend on how rows were dealt (partition numbers) stay fixed.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    df.write.format(fmt).options(**options).save(folder)
    return spark.read.format(fmt).schema(df.schema).load(folder)


def in_order(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` range-partitioned and sorted by ``keys``, with ``row`` numbering rows in that order.

    ``row`` has gaps: its upper bits are the partition, its lower 33 bits the place there.
    """
    return (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("row", F.monotonically_increasing_id()))


def running_totals(rows: DataFrame, **totals: str) -> DataFrame:
    """Add, per ``name=value`` pair, the sum of column ``value`` over all earlier rows.

    ``rows`` is a stored table with the ``row`` column of :func:`in_order`.
    Each partition's total is summed first; those few totals (one row per
    partition) give every partition its start, and a window inside the
    partition does the rest, so no task sees more than one partition.
    """
    rows = rows.withColumn("part", F.shiftright("row", 33))
    sums = rows.groupBy("part").agg(*[F.sum(v).alias(f"sum_{n}") for n, v in totals.items()])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", *[F.coalesce(F.sum(f"sum_{n}").over(before), F.lit(0)).alias(f"start_{n}")
                                   for n in totals])
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    out = rows.join(F.broadcast(starts), "part")
    for n, v in totals.items():
        out = out.withColumn(n, F.col(f"start_{n}") + F.coalesce(F.sum(v).over(inside), F.lit(0)))
    return out.drop("part", *[f"start_{n}" for n in totals])
