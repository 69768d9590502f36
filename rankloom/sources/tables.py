"""Raw tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.session import data_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))


def target_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of the members who must receive recommendations."""
    return read_table(spark, data_dir, "target_members").select("user_id").where(
        F.col("user_id").isNotNull()).distinct()


def active_posting_ids(postings_raw: DataFrame) -> DataFrame:
    """Ids of postings whose ``active_during_test`` text is exactly ``'1'``."""
    return (postings_raw.where(F.col("active_during_test") == "1")
            .select("item_id").where(F.col("item_id").isNotNull()).distinct())


def quarantine_frame(df: DataFrame, table: str, key_cols: list[str], reason: str,
                     raw_cols: list[str]) -> DataFrame:
    """Uniform shape for rejected rows: table, key text, reason and the raw row as JSON."""
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    return df.select(F.lit(table).alias("table"), key.alias("key"), F.col(reason).alias("reason"),
                     F.to_json(F.struct(*[F.col(c) for c in raw_cols])).alias("raw"))
