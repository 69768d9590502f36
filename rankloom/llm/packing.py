"""Packing documents into fixed-length training sequences with few gaps."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.tables import stored
from rankloom.llm.tokens import encoder


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, with_tokens: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut what is longer than ``length``.

    Returns ``doc_id, piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length``, ``ids_crc32`` (unsigned, over little-endian 32-bit
    ids) and, unless only places are wanted, the ``tokens``. Null and empty texts give one piece holding
    ``end_id``; documents with a repeated or null id are pieces of their own.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            done = 0
            for ids, cuts in words.encode(batch.column("text")):
                ids, cuts = np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))
                pieces = -(-np.diff(cuts) // length)
                doc = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                offsets = np.append(cuts[doc] + start, cuts[-1])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                owners = batch.column("doc_id").take(pa.array(done + doc))
                done += len(pieces)
                raw = ids.astype("<u4")
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                columns = [owners, pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns[:len(names)], names)

    types = {"doc_id": docs.schema[id_col].dataType.simpleString(), "piece": "int", "start": "long",
             "length": "long", "ids_crc32": "long"} | ({"tokens": "array<int>"} if with_tokens else {})
    names = list(types)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, ", ".join(f"{k} {v}" for k, v in types.items()))


def _exact_filling(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first; None if there are none.

    ``left[n]`` is how many pieces of length n are available.
    """
    if left[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        """Lengths a >= b with a + b == total and a <= most."""
        low, high = (total + 1) // 2, min(most, total - 1)
        if low > high:
            return None
        a = np.arange(high, low - 1, -1)
        fits = (left[a] > 0) & (left[total - a] > 0) & ((2 * a != total) | (left[a] > 1))
        at = int(fits.argmax())
        return (int(a[at]), total - int(a[at])) if fits[at] else None

    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(left[:gap - 1])[::-1].tolist():
        if 3 * first < gap:
            break
        left[first] -= 1
        found = pair(gap - first, first)
        left[first] += 1
        if found:
            return first, *found
    return None


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths that share a sequence, with how many sequences each gets.

    ``counts`` has the number of pieces of each length, so the plan's work and
    size depend on ``length`` and not on the number of documents. The longest
    pieces go first. Each is joined by one, two or three pieces that fill its
    gap exactly, as often as those last; where no such combination is left,
    the longest piece that fits goes in and the search goes on in the rest.
    """
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []
    for size in range(length, 0, -1):
        while left[size]:
            chosen, gap = [size], length - size
            left[size] -= 1
            while gap:
                exact = _exact_filling(left, gap)
                if exact:
                    chosen += exact
                    for x in exact:
                        left[x] -= 1
                    break
                fitting = np.flatnonzero(left[:gap + 1])
                if not len(fitting):
                    break
                chosen.append(int(fitting[-1]))
                left[fitting[-1]] -= 1
                gap -= int(fitting[-1])
            more = min(int(left[x]) // n for x, n in Counter(chosen).items())
            for x in chosen:
                left[x] -= more
            plan.append((tuple(chosen), more + 1))
    return plan


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, gapless from 0) to ``pieces``.

    ``pieces`` has ``doc_id, piece``, ``length`` (1 to the sequences' length) and any other columns. Only the number of pieces of each
    length reaches the planner; every piece then finds its place from its
    number among the pieces of its length. The numbers are counted per
    partition first, so a length that most pieces share is not gathered
    anywhere. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    sized = stored(pieces.withColumn("part", F.spark_partition_id()), "token-pieces")
    counts = sized.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "length-counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # For each length, consecutive runs of its pieces: the run's first number, its first sequence,
    # how many of the length each sequence takes, and the offset of the first of them.
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for chosen, times in plan_sequences(totals, length):
        offset = 0
        for size, each in sorted(Counter(chosen).items(), reverse=True):
            runs.setdefault(size, []).append((used[size], sequence, each, offset))
            used[size] += times * each
            offset += size * each
        sequence += times
    shared = spark.sparkContext.broadcast({k: np.array(v).T for k, v in runs.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            sizes, numbers = (batch.column(c).to_numpy() for c in ("length", "number"))
            out = np.empty((2, len(sizes)), np.int64)
            for size in np.unique(sizes).tolist():
                own = sizes == size
                first, sequences, each, offsets = plan[size]
                run = np.searchsorted(first, numbers[own], "right") - 1
                ahead = numbers[own] - first[run]
                out[0, own] = sequences[run] + ahead // each[run]
                out[1, own] = offsets[run] + ahead % each[run] * size
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(out[0]), pa.array(out[1])],
                                             [*kept, "sequence_id", "offset"])

    inside = Window.partitionBy("part", "length").orderBy("doc_id", "piece")
    kept = pieces.columns
    numbered = (sized.join(counts.drop("n"), ["part", "length"])
                .withColumn("number", F.col("earlier") + F.row_number().over(inside) - 1))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*kept, "number").mapInArrow(place, f"{schema}, sequence_id long, offset long")
