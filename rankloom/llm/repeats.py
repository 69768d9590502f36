"""Removing passages that repeat byte for byte across a corpus or within a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.shingles import byte_hashes, mix
from rankloom.llm.tables import stored

#: Bytes of the strings whose smallest hash names a passage.
ANCHOR = 24
#: Bytes of a text worked on at once.
BLOCK = 4_000_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - width + have], values[width - have:]) if have < width else values


def _stretches(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``length``-byte strings that share the place of their smallest anchor.

    Equal strings have equal anchors in equal places, so a string can only
    repeat in other runs of its anchor, never in its own. Returns each run's anchor, a hash of all its bytes, its first
    start and its number of starts.
    """
    inner = byte_hashes(raw, ANCHOR)
    anchors = _least(inner, length - ANCHOR + 1)
    first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (inner[:len(anchors) - 1] == anchors[:-1])))
    count = np.diff(np.append(first, len(anchors)))
    # The hashes of all strings of a run in a row tell the run's bytes and length.
    place = np.arange(len(anchors)) - np.repeat(first, count)
    whole = np.add.reduceat(byte_hashes(raw, length) * (2 * place + 1).astype(np.uint64), first)
    return anchors[first], whole, first, count


def _settled(anchor: np.ndarray, whole: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which runs equal one further up."""
    key = mix(anchor + mix(whole + count.astype(np.uint64)))
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    return again


def _starts(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, whole, id, at, n, copy``: every run of every text, in blocks.

    Runs that equal an earlier one of the same block are copies for certain.
    They get an anchor of their own, so that a passage which a third of all
    documents share costs its anchor one row per block instead of one per document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            batch = batch.take(pc.sort_indices(batch.column("id")))
            for i, text in enumerate(batch.column("text")):
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                for at in range(0, len(raw) - length + 1, BLOCK):
                    anchor, whole, first, count = _stretches(raw[at:at + BLOCK + length - 1], length)
                    found.append((anchor, whole, first + at, count))
                    rows.append(np.full(len(first), i))
                if sum(map(len, rows[-1000:])) > 1_000_000 or i == len(batch) - 1:
                    if rows:
                        anchor, whole, at, count = (np.concatenate(c) for c in zip(*found, strict=True))
                        row = np.concatenate(rows)
                        copy = _settled(anchor, whole, count)
                        anchor = np.where(copy, mix(anchor + mix((at << 32 | row).astype(np.uint64))), anchor)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("id").take(pa.array(row)),
                             pa.array(at, pa.int64()), pa.array(count, pa.int32()), pa.array(copy)],
                            ["anchor", "whole", "id", "at", "n", "copy"])
                    found, rows = [], []

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"anchor long, whole long, id {kind}, at long, n int, copy boolean")


def _repeated_parts(runs: DataFrame, docs: DataFrame, texts_of: DataFrame, length: int) -> DataFrame:
    """Compare runs ``anchor, id, at, n`` string by string: ``id, at, end`` of bytes in strings that start earlier too."""
    kind = docs.schema["id"].dataType.simpleString()

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                raw, own = text.as_py().encode(), batch.column("runs")[i].as_py()
                for k in range(0, len(own), 10_000):
                    some = own[k:k + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r["anchor"] for r in some], pa.int64()), pa.array([batch.column("id")[i].as_py()] * len(some), batch.schema.field("id").type),
                         pa.array([r["at"] for r in some], pa.int64()),
                         pa.array([raw[r["at"]:r["at"] + r["n"] + length - 1] for r in some], pa.binary())],
                        ["anchor", "id", "at", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.zeros(0, np.uint64)  # strings already met under the anchor that the last batch ended with
        for batch in batches:
            pieces = [np.frombuffer(b, np.uint8) for b in batch.column("bytes").to_pylist()]
            counts = np.array([len(p) - length + 1 for p in pieces])
            joined = byte_hashes(np.concatenate(pieces), length)
            begins = np.cumsum([0, *map(len, pieces[:-1])])
            ends = np.cumsum(counts)
            prints = joined[np.repeat(begins - (ends - counts), counts) + np.arange(ends[-1])]
            keys = batch.column("anchor").to_numpy()
            if keys[0] != last:
                seen = seen[:0]
            everything = np.concatenate([seen, prints])
            new = np.zeros(len(everything), bool)
            new[np.unique(everything, return_index=True)[1]] = True
            again = ~new[len(seen):]
            tail = np.repeat(keys == keys[-1], counts)
            seen = np.unique(np.concatenate([seen if keys[-1] == last else seen[:0], prints[tail]]))
            last = keys[-1]
            edge = np.zeros(len(again) + 1, bool)
            edge[ends - counts] = True  # a new run never continues the one before
            start = np.flatnonzero(again & (edge[:-1] | ~np.append(False, again[:-1])))
            stop = np.flatnonzero(again & (np.append(edge[1:-1], True) | ~np.append(again[1:], False))) + 1
            row = np.searchsorted(ends, start, "right")
            at = batch.column("at").to_numpy()[row] + start - (ends - counts)[row]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), pa.array(at), pa.array(at + stop - start + length - 1)],
                                             ["id", "at", "end"])

    own = runs.groupBy("id").agg(F.collect_list(F.struct("anchor", "at", "n")).alias("runs"))
    texts = _with_text(docs, own.join(texts_of, "id")).select(docs["id"], "text", "runs").mapInArrow(fetch, f"anchor long, id {kind}, at long, bytes binary")
    # Sorted by document and place, so the first string met is the earliest.
    return (texts.repartition("anchor").sortWithinPartitions("anchor", "id", "at")
            .mapInArrow(compare, f"id {kind}, at long, end long"))


def _with_text(docs: DataFrame, named: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents with rows ``id, h`` that name one text of an id by its hashes.

    Only the id is a join key: texts are then dealt by id alone, which every join of a plan can share.
    """
    same = (docs["h1"].bitwiseXOR(named["h.h1"]) == 0) & (docs["h2"].bitwiseXOR(named["h.h2"]) == 0)
    return docs.join(named, (docs["id"] == named["id"]) & same, how)


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier.

    Texts are taken as UTF-8. Earlier means in a document with a smaller id, or
    further up in the same one; strings are judged on the texts as given, may
    overlap, and never reach over a text's end. Returns the id, ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``others``, a struct of the other columns if there are any. With ``as_text``
    what remains is a string; characters of which only a part was cut go whole.

    Whole copies of a text go first, by hash, whatever their number. In the
    other texts, neighbouring strings are gathered into runs by their smallest
    inner hash: a few dozen strings a row, and equal strings always under the
    same hash. Equal runs are settled by one sort; only runs that share an
    anchor but differ somewhere are fetched and compared string by string.

    A null text counts as empty. Rows with a null id are returned as they are.
    Where rows repeat an id with different texts, one of them (by hash) takes
    part and the others are returned as they are. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    others = [F.struct(*others).alias("others")] if others else []
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *others)
    names = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    named = rows.filter(F.col("id").isNotNull() & (F.octet_length("text") >= length)).select("id", *names)
    named = stored(named.groupBy("id").agg(F.min(F.struct("h1", "h2")).alias("h")), "text-names")
    first = named.groupBy("h").agg(F.min("id").alias("first"))
    names_of = stored(named.join(first, "h").select("id", "h", "first"), "text-copies")
    firsts = names_of.filter("id = first").select("id", "h.*")
    originals = rows.filter(F.octet_length("text") >= length).select("id", "text", *names).join(
        firsts, ["id", "h1", "h2"], "left_semi").select("id", "text")

    more = ["others"] if others else []
    by_anchor = Window.partitionBy("anchor")
    runs = (_starts(originals, length)
            .withColumn("copy", F.col("copy") | (F.row_number().over(Window.partitionBy("anchor", "whole", "n").orderBy("id", "at")) > 1))
            .withColumn("rows", F.count("*").over(by_anchor))
            .withColumn("differ", F.min("whole").over(by_anchor) != F.max("whole").over(by_anchor))
            .filter("rows > 1 OR copy")
            .withColumn("open", F.col("differ") & ~F.col("copy"))
            .select("id", "at", "n", "copy", F.when(F.col("open"), F.col("anchor")).alias("anchor")))
    runs = stored(runs, "repeated-runs")
    whole = runs.filter("copy").select("id", "at", (F.col("at") + F.col("n") + length - 1).alias("end"))
    known = rows.select("id", "text", *names, *more)
    parts = _repeated_parts(runs.filter("anchor IS NOT NULL"), known, names_of.select("id", "h"), length)
    spans = whole.union(parts).groupBy("id").agg(F.collect_list(F.struct("at", "end")).alias("spans"))
    marks = names_of.select("id", "h", (F.col("id") != F.col("first")).alias("copy")).join(spans, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, cuts = [], [], [], []
            for text, copy, own in zip(*(batch.column(c) for c in ("text", "copy", "spans")), strict=True):
                raw = text.as_py().encode()
                gone = np.zeros(len(raw) + 2, np.int64)
                if copy.as_py():
                    gone[1], gone[-1] = 1, -1
                elif own.is_valid:
                    np.add.at(gone, own.values.field("at").to_numpy() + 1, 1)
                    np.add.at(gone, own.values.field("end").to_numpy() + 1, -1)
                gone = np.cumsum(gone) > 0
                rest = np.frombuffer(raw, np.uint8)[~gone[1:-1]].tobytes()
                kept.append(rest.decode(errors="ignore") if as_text else rest)
                sizes.append(len(raw))
                removed.append(len(raw) - len(rest))
                cuts.append(int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.string() if as_text else pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (sizes, removed, cuts)), *(batch.column(c) for c in more)],
                [id_col, "kept", "n_bytes", "n_removed", "n_spans", *more])

    kind = docs.schema[id_col].dataType.simpleString()
    joined = _with_text(known, marks, "left").select(known["id"], "text", "copy", "spans", *more)
    schema = f"`{id_col}` {kind}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long"
    return joined.mapInArrow(cut, schema + "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in more))


def cut_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without passages that occur earlier; texts that are left
    empty by it go."""
    cut = remove_repeats(docs, length, id_col, text_col, as_text=True)
    return cut.filter("n_removed = 0 OR kept != ''").select(
        *[F.col(id_col) if c == id_col else F.col("kept").alias(c) if c == text_col else F.col("others")[c].alias(c)
          for c in docs.columns])
