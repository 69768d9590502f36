"""Contiguous shards of nearly equal size, cut from global prefix sums of text bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import in_order, running_totals, stored

#: Bytes counted per document besides its text (a record header in a shard file).
RECORD_BYTES = 8


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` contiguous ranges of ids with nearly equal bytes.

    Returns the id, ``size`` (UTF-8 bytes plus :data:`RECORD_BYTES`),
    ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0).

    Only ids, sizes and checksums are sorted, never texts. Partition totals
    give each document its global byte offset; a document belongs to the shard
    in whose range its middle byte falls, so a boundary is off its target by
    at most half a document. A document larger than a shard's share gets a
    shard of its own and leaves its neighbours short or empty.

    A null text counts as empty. Rows without an id come first; repeated ids
    are separate documents, ordered by size and checksum. An empty table gives
    an empty result. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"),
                       (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    rows = stored(in_order(rows, "id", "size", "text_crc32"), "shard-sizes").withColumn("one", F.lit(1).cast("long"))
    placed = running_totals(rows, offset="size", place="one")
    total = rows.agg(F.sum("size").alias("total"))
    middle = F.col("offset") + F.col("size") / 2
    placed = placed.crossJoin(F.broadcast(total)).withColumn(
        "shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("place") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder ``shard=N`` per shard, rows in slot order.

    Each shard is split over several tasks by slot, so no task holds a whole shard.
    """
    clear = docs.drop("shard", "slot")
    rows = clear.join(placed.select(id_col, "shard", "slot"), id_col)
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
