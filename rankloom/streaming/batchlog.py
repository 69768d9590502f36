"""Exactly-once micro-batch outputs.

Each micro-batch writes its rows to ``<root>/batch_id=<n>`` with overwrite.
If a batch fails after writing and is replayed after a restart, the stream
checkpoint hands it the same input and the same id, so the replay replaces
its own earlier output: nothing is lost or counted twice. Readers see the
log as one table with a ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sum as _sum
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from rankloom.operators.fusion import colocate
from rankloom.session import data_path


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """All batches so far, with ``batch_id``; an empty table before the first batch."""
        full = StructType(list(self.schema.fields) + [StructField("batch_id", LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)

    def finished(self, batch_id: int) -> bool:
        """Whether the batch was written to its end."""
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch_id={batch_id}/_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


class CompactedLog:
    """A batch log of additive deltas that is periodically folded into one summed table.

    ``keys`` identify a row and ``value`` is summed. Every ``every`` batches
    the sum of the previous compaction and the batches after it is written to
    ``<root>/compacted/upto=<batch_id>``; readers combine the latest finished
    compaction with the batches after it, so the work per read stays bounded
    by one compaction plus at most ``every`` deltas. A compaction is keyed by
    its batch id and written with overwrite, and it starts from an earlier one
    only, so a batch replayed after a crash rewrites it in full.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str], value: str,
                 every: int = 20):
        self.spark = spark
        self.keys, self.value, self.every = keys, value, every
        self.deltas = BatchLog(spark, f"{root}/deltas", schema)
        self.compacted = BatchLog(spark, f"{root}/compacted", schema)

    def _latest_compaction(self, upto: int | None) -> int | None:
        rows = self.compacted.read().select("batch_id").distinct().collect()
        found = sorted((r.batch_id for r in rows if upto is None or r.batch_id <= upto), reverse=True)
        return next((b for b in found if self.compacted.finished(b)), None)

    def read(self, upto: int | None = None) -> DataFrame:
        """Summed rows over every batch up to ``upto`` (all batches when None)."""
        return self._summed(upto, self._latest_compaction(upto))

    def _summed(self, upto: int | None, base: int | None) -> DataFrame:
        deltas = self.deltas.read()
        if base is not None:
            deltas = deltas.where(deltas.batch_id > base)
        if upto is not None:
            deltas = deltas.where(deltas.batch_id <= upto)
        parts = deltas.select(*self.schema_names())
        if base is not None:
            snap = self.compacted.read()
            parts = snap.where(snap.batch_id == base).select(*self.schema_names()).unionByName(parts)
        # Dealt into parts that don't grow with the log.
        return colocate(parts, keys=self.keys).groupBy(*self.keys).agg(_sum(self.value).alias(self.value))

    def schema_names(self) -> list[str]:
        return self.deltas.schema.fieldNames()

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.deltas.write(df, batch_id)
        if self.every and batch_id > 0 and batch_id % self.every == 0:
            self.compacted.write(self._summed(batch_id, self._latest_compaction(batch_id - 1)), batch_id)


def table_stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a stream of its files, in file order.

    A table stored as a folder of Parquet files streams that folder; a table
    stored as one file streams its folder filtered to that file name.
    """
    path = data_path(data_dir, table)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``; running again with the same folder
    resumes after the last committed batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A handler reads its micro-batch several times (quarantine, deltas,
        # touched members); keep it for the duration of the call.
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
