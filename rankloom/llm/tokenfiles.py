"""Token ids as ORC files in document order, readable stripe by stripe."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import in_order, running_totals, stored
from rankloom.llm.tokens import encoder

#: ORC packs each stripe's integers by run-length encoding. The row index and the Bloom filter on
#: document ids let a reader skip the stripes and row groups that cannot hold a document.
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.create.index": "true",
               "orc.stripe.size": str(32 << 20), "orc.compress": "LZ4"}


def _with_end(ids: np.ndarray, cuts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` behind each text, and the new cuts."""
    return np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write ``row, doc_id, tokens`` in ascending id order as ORC.

    Every document's ids end with ``end_id``. ``row`` rises from file to file
    and within each. A null or empty text has ``end_id`` alone; documents
    without an id come first; repeated ids are written each, ordered by a hash
    of the text, since range partitioning samples its keys to the driver.
    An empty table gives files without rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            done = 0
            for ids, cuts in words.encode(batch.column("text")):
                ids, cuts = _with_end(ids, cuts, end_id)
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))
                part = batch.slice(done, len(lists))
                done += len(lists)
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), lists],
                                                 ["row", "doc_id", "tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = in_order(texts.withColumn("hash", F.xxhash64("text")), "doc_id", "hash").drop("hash")
    kind = docs.schema[id_col].dataType.simpleString()
    (rows.mapInArrow(encode, f"row long, doc_id {kind}, tokens array<int>")
     .write.format("orc").options(**ORC_OPTIONS).save(path))


def read_tokens(spark, path: str) -> DataFrame:
    """The written documents: ``row, doc_id, tokens``. Filters on ``doc_id`` prune stripes."""
    return spark.read.orc(path)


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each document's ids lie in the whole stream, with a checksum of them.

    Columns: ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (unsigned, over little-endian 32-bit ids).
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, cuts = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(cuts), pa.int64()),
                 pa.array(sums, pa.int64())], ["row", "doc_id", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    sums = stored(tokens.select("row", "doc_id", "tokens").mapInArrow(
        check, f"row long, doc_id {kind}, n_tokens long, ids_crc32 long"), "token-index")
    return running_totals(sums, start="n_tokens").select("doc_id", "start", "n_tokens", "ids_crc32")
