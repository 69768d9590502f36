"""The corpus operators applied to the whole tables of one data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document
(or piece, or match). Where an operator's real output is text or files, the
row holds sizes and checksums of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm import (alignment, decontaminate, neardup, neighbours, packing, personal, quality, repeats,
                          sharding, tokenfiles, toxicity)
from rankloom.session import data_path, job_folder

#: The tokenizer file, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files, read them back and say where each document lies."""
    path = job_folder(spark, "token-files")
    tokenfiles.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=1)
    return tokenfiles.token_index(tokenfiles.read_tokens(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into sequences of 2048."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_path(), end_id=0, length=2048,
                                  with_tokens=False)
    return packing.pack(pieces, 2048)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 contiguous shards of nearly equal bytes."""
    return (sharding.assign_shards(_table(spark, data_dir, "documents"), 24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


#: From this score on a document counts as toxic.
TOXIC_FROM = 0.7


def _held_out(id_col: str = "doc_id"):
    """A third of the documents, whose labels no model sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; labels of the held-out third are not learned from."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").filter(~_held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of 4-word shingles are at least 80 % alike."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all passages of 100 bytes or more that occur earlier in the documents."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold benchmark items, whole or in reordered parts."""
    return decontaminate.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents; labels of the held-out third are not learned from."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels").filter(~_held_out()))
    return quality.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer in all documents and tell how typical the links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.agreement(found).withColumnRenamed("id", "doc_id")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in all documents."""
    found = personal.personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, personal.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written("fixed"), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("fixed", "added"))).alias("spans"), F.size("added").cast("long").alias("n_added"))
