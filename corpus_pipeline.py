"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and gets what the one before it
kept. All but the last return the columns of ``documents``. ``run`` writes each
stage's result and reads it back for the next, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.llm import decontaminate, neardup, packing, repeats, toxicity
from rankloom.llm.queries import tokenizer_path
from rankloom.llm.tables import stored
from rankloom.session import data_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model fitted on the labelled ones doesn't call toxic."""
    model = toxicity.train(docs, spark.read.parquet(data_path(data_dir, "labels")))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group whose 5-word shingles are 80 % alike."""
    return neardup.drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier."""
    return repeats.cut_repeats(docs, 100)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(data_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a sequence of 2048."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(), end_id=0, length=2048), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(data_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
