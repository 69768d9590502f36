"""Near-duplicate documents: MinHash bands propose, odd sketches estimate, full shingle sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.graph import components
from rankloom.llm.shingles import mix, shingles
from rankloom.llm.tables import stored

#: Bands, and MinHash samples in each. Two sets of similarity 0.8 share a whole band
#: with probability 1 - (1 - 0.8 ** 4) ** 32, all but 1 in 20 million.
BANDS, BAND_SAMPLES = 32, 4
#: MinHash samples that an odd sketch holds (a set's smallest hashes, so smaller sets are there
#: whole), and its bits.
SAMPLES, SKETCH_BITS = 1024, 2048

_DRAWS = np.random.default_rng(7)
_FACTORS = _DRAWS.integers(0, 2 ** 32, BANDS * BAND_SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = _DRAWS.integers(0, 2 ** 32, BANDS * BAND_SAMPLES, np.uint32)


def _least_values(items: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of hashed items."""
    least = np.full(BANDS * BAND_SAMPLES, 2 ** 32 - 1, np.uint32)
    high = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 1024):
        np.minimum(least, (high[at:at + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def odd_sketch(items: np.ndarray) -> np.ndarray:
    """A bitmap in which each of a sorted set's smallest hashes turns one bit over. What two sets
    share cancels in the XOR of their bitmaps, so only the differing hashes count there."""
    bits = np.bincount((mix(items[:SAMPLES]) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _close(a: str, b: str, percent: int) -> Column:
    """Whether the signatures in structs ``a`` and ``b`` allow a similarity of ``percent``.

    Sets of that similarity differ in few enough items, and an XOR never has more bits than
    items differ. Of sets above :data:`SAMPLES`, one may hold the other, which shifts their samples.
    """
    similar = percent / 100
    sizes = [F.col(x)["n_shingles"] for x in (a, b)]
    differ = F.when(F.greatest(*sizes) <= SAMPLES, (sizes[0] + sizes[1]) * (1 - similar) / (1 + similar)).otherwise(
        2 * SAMPLES * (1 - similar))
    words = range(SKETCH_BITS // 64)
    return sum((F.bit_count(F.col(a)["sketch"][i].bitwiseXOR(F.col(b)["sketch"][i])) for i in words), F.lit(0)) <= differ + 1e-6


def signatures(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, n_shingles, same`` (equal for equal sets), ``bands`` and ``sketch`` of every whole text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                items = shingles((text.as_py() or "").encode(), words)
                groups = _least_values(items).reshape(BANDS, -1).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for column in groups.T:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                sizes.append(len(items))
                same.append(np.array([items.sum(), mix(items).sum()], np.uint64).tobytes())
                bands.append(key.view(np.int64))
                sketches.append(odd_sketch(items))
            lists = lambda rows, n: pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * n, pa.int32()), pa.array(np.concatenate(rows) if rows else [], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 lists(bands, BANDS), lists(sketches, SKETCH_BITS // 64)],
                ["id", "n_shingles", "same", "bands", "sketch"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, f"id {kind}, n_shingles long, same binary, bands array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets have a Jaccard similarity of at least ``percent``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                y = y.as_py()
                if y != last:  # pairs come sorted by b, so its set is made once
                    last, own = y, shingles(y.encode(), words)
                other = shingles(x.as_py().encode(), words)
                shared = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(own) + len(other) - shared) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text = lambda side: docs.select(F.col(id_col).alias(side), F.col(text_col).alias(f"text_{side}"))
    both = pairs.join(text("a"), "a").join(text("b"), "b").filter("text_a IS NOT NULL AND text_b IS NOT NULL")
    kind = docs.schema[id_col].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` between shingle sets.

    Returns the id, ``n_shingles`` (size of the set of ``words``-word
    shingles), ``component_id`` (smallest id reachable over links) and ``kept``
    (true for that document).

    Equal sets become one class first, so copies cost one row. Classes that
    share a MinHash bucket are then compared with the bucket's most central
    class alone, never each with each: the one that meets most others over all
    its buckets, such as the text that many edited copies come from. Where that
    leaves a bucket in several components, the members outside the central one's
    are compared with the others too, so no link within a bucket is missed; a
    pair that meets in several buckets is compared in the first of them. Sketches
    are compared inside the joins; only pairs they allow get their texts fetched
    and their full sets compared.

    Null and empty texts have no shingles and are linked with nothing; a null
    id forms no group. Repeated ids count as one document. An empty table gives
    an empty result.
    """
    signed = stored(signatures(docs, words, id_col, text_col), "signatures")
    full = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(full.groupBy("same").agg(F.min(F.struct("id", "bands", "n_shingles", "sketch")).alias("first"))
                     .select("same", "first.*"), "shingle-classes")
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = stored(rows.join(sizes, "bucket"), "shared-buckets")
    central = met.join(met.groupBy("id").agg(F.sum("size").alias("near")), "id")
    heads = central.groupBy("bucket").agg(F.min(F.struct(-F.col("near"), "id"))["id"].alias("head"))
    shared = stored(met.select("bucket", "id").join(heads, "bucket"), "bucket-heads")
    of = lambda side: classes.select(F.col("id").alias(side), F.struct("n_shingles", "sketch").alias(f"sketch_{side}"))
    pairs = (shared.filter("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
             .join(of("a"), "a").join(of("b"), "b").filter(_close("sketch_a", "sketch_b", percent)).select("a", "b"))
    links = stored(confirmed(pairs, docs, words, percent, id_col, text_col), "near-links")
    groups = components(links)

    labelled = shared.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    heads = groups.select(F.col("id").alias("head"), F.col("component").alias("first"))
    labelled = labelled.join(shared.filter("id = head").select("bucket", "head").join(heads, "head", "left").select(
        "bucket", F.coalesce("first", "head").alias("first")), "bucket")
    labelled = stored(labelled, "bucket-components")
    bands = lambda side: classes.select(F.col("id").alias(side), F.col("bands").alias(f"bands_{side}"))
    outside = labelled.filter("component != first").select(
        "bucket", F.col("id").alias("a"), F.col("component").alias("own")).join(of("a"), "a").join(bands("a"), "a")
    open_buckets = outside.select("bucket").distinct()
    members = labelled.join(open_buckets, "bucket", "left_semi").select(
        "bucket", F.col("id").alias("b"), "component", "first").join(of("b"), "b").join(bands("b"), "b")
    more = (outside.join(members, "bucket").filter(F.col("own") != F.col("component"))
            .filter((F.col("component") == F.col("first")) | (F.col("a") > F.col("b")))
            .filter(_close("sketch_a", "sketch_b", percent))
            .filter(F.array_intersect("bands_a", "bands_b")[0] == F.col("bucket"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    more = stored(confirmed(more, docs, words, percent, id_col, text_col), "near-links")
    if not more.isEmpty():
        groups = components(links.union(more))

    first = classes.select("same", F.col("id").alias("first")).join(
        groups.withColumnRenamed("id", "first"), "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    found = signed.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same")).join(first, "same", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, but for all except the first of each near-duplicate group.

    Rows are told apart by id and text, so a text of its own stays even if its id
    is repeated or null, and copies with a null id go like others. Rows that
    repeat both id and text stay once. A 64-bit hash of both stands for a row,
    since every band's row carries it.
    """
    key = F.xxhash64(id_col, text_col).alias("key")
    texts = docs.select(key, F.col(text_col).alias("text"))
    groups = near_duplicates(texts, words, percent, "key", "text").select("key", "component_id")
    named = groups.join(docs.select(key, F.col(id_col).alias("id")), "key")
    kept = named.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    rows = docs.select(key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
