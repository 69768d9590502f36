"""Aligning the tokens of a byte-level and a piece tokenizer, to carry labels or vectors from one to the other."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import stored

#: How a byte-level tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded by the tokenizers library, which no run of blanks is too long for.
LONG_TEXT = 100_000
#: Id pairs shared with all tasks: those that make up at least this fraction of the links of irregular
#: groups. There can't be more of them than its inverse.
FREQUENT = 1 / 1_000_000


def _byte_of_name() -> dict[str, int]:
    """Byte-level vocabularies name each byte by a printable character: itself, or the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenPair:
    """Both tokenizers, the bytes of all their tokens, and the ids that mean the same bytes in both."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.long = Tokenizer.from_file(byte_level)
        self.long.encode_special_tokens = True
        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        names = _byte_of_name()
        special = {t.content for t in self.long.get_added_tokens_decoder().values()}
        ranks = {bytes(names[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        self.short = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        size = self.pieces.get_piece_size()
        self.b_bytes = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # A plain piece goes before the byte token that means the same.
        ids = {t: i for i, t in enumerate(self.b_bytes) if self.pieces.is_byte(i)}
        ids |= {t: i for i, t in enumerate(self.b_bytes)
                if not (self.pieces.is_byte(i) or self.pieces.is_control(i) or self.pieces.is_unknown(i))}
        #: For each A id the B id of the same bytes, or -1.
        self.same = np.array([ids.get(t, -1) if t else -1 for t in self.a_bytes])
        shown = [str(i) for i in range(max(len(self.a_bytes), size))]
        #: Written ids: followed by a comma, by a bar (the last A id of a group), by a semicolon (its last B id).
        self.shown = np.array([s + mark for mark in ",|;" for s in shown], object)
        self.width = len(shown)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """A ids of the text after a blank and B ids of the text; none where either does not spell it out."""
        given = " " + text
        a = (self.long.encode(given, add_special_tokens=False).ids if len(given) > LONG_TEXT
             else self.short.encode_ordinary(given))
        b = self.pieces.encode(text)
        raw = given.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != raw or b"".join(map(self.a_bytes.__getitem__, a)) != raw:
            return None
        return np.array(a), np.array(b)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str]:
        """Whether each A and each B id ends a group, and all groups written out."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.zeros(a_ends[-1] + 1, np.int8)
        at[a_ends] += 1
        at[b_ends] += 1
        a_last, b_last = at[a_ends] == 2, at[b_ends] == 2
        # Each id's group is the number of group ends before it; the other side's ids of earlier groups precede it.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_count = np.append(0, np.flatnonzero(a_last) + 1)
        b_count = np.append(0, np.flatnonzero(b_last) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_count[a_group]] = a + self.width * a_last
        order[np.arange(len(b)) + a_count[b_group + 1]] = b + 2 * self.width * b_last
        return a_last, b_last, "".join(self.shown[order].tolist())[:-1]


_PAIRS: dict[tuple[str, str], TokenPair] = {}


def token_pair(byte_level: str, pieces: str) -> TokenPair:
    """This process's copy of both tokenizers."""
    if (byte_level, pieces) not in _PAIRS:
        _PAIRS[byte_level, pieces] = TokenPair(byte_level, pieces)
    return _PAIRS[byte_level, pieces]


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                    pa.array(np.concatenate(rows) if rows else [], kind))


@dataclass
class Alignment:
    """What :func:`align` found: ``documents`` (one row each, with its links counted by id), ``same`` (for
    each A id with a B id of the same bytes, how often they are linked) and ``others`` (all other linked pairs)."""

    documents: DataFrame
    same: DataFrame
    others: DataFrame

    def pairs(self) -> DataFrame:
        """``a, b, n``: how often each pair of ids is linked in the whole corpus."""
        return self.same.union(self.others)


def align(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> Alignment:
    """Cut the tokens of both tokenizers into groups that cover the same bytes and link their last tokens.

    ``byte_level`` is a tokenizers file (A) and ``pieces`` a sentencepiece model
    (B), which puts a blank before a text; A is given the same blank. Where both
    tokenizers end a token at the same byte, a group ends and its last tokens
    are linked.

    Groups of one A and one B token hold the same bytes, so a lookup by A id
    tells the B id and a vector as long as the vocabulary counts them. Only
    pairs from groups of other shapes are shuffled, summed beforehand per document.

    Null and empty texts, and texts that a tokenizer doesn't spell out byte by
    byte, have no tokens. Null and repeated ids keep their rows. An empty table
    gives empty tables. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pair(byte_level, pieces)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), *_aligned(both, part.column(1))], names)

    names = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "same_n", "other", "other_n"]
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
                "same array<int>, same_n array<int>, other array<long>, other_n array<int>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b_of = token_pair(byte_level, pieces).same
        total = np.zeros(len(b_of), np.int64)
        for batch in batches:
            ids, n = batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy()
            total += np.bincount(ids, n, len(total)).astype(np.int64)
        a = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b_of[a], pa.int32()), pa.array(total[a])], ["a", "b", "n"])

    same = (found.select("same", "same_n").mapInArrow(count, "a int, b int, n long")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))
    others = (found.select(F.explode(F.arrays_zip("other", "other_n")).alias("x"))
              .groupBy(F.col("x.other").alias("pair")).agg(F.sum("x.other_n").alias("n"))
              .select(F.shiftright("pair", 32).cast("int").alias("a"),
                      F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n"))
    return Alignment(found, stored(same, "same-tokens"), stored(others, "other-tokens"))


def _aligned(both: TokenPair, texts: pa.Array) -> list[pa.Array]:
    """The columns that :func:`align` finds for a few texts."""
    sizes, digests, none = [], [], np.zeros(0, np.int64)
    links = {"same": [], "same_n": [], "other": [], "other_n": []}
    for text in texts.to_pylist():
        ids = both.encode(text) if text else None
        if ids is None:
            sizes.append((0, 0, 0))
            digests.append("")
            for rows in links.values():
                rows.append(none)
            continue
        a, b = ids
        a_last, b_last, written = both.groups(a, b)
        ends_a, ends_b = a[a_last], b[b_last]
        plain = both.same[ends_a] == ends_b  # the same bytes, so the group has no other tokens
        sizes.append((len(a), len(b), len(ends_a)))
        digests.append(hashlib.sha256(written.encode()).hexdigest())
        for name, keys in (("same", ends_a[plain]), ("other", (ends_a[~plain] << 32) | ends_b[~plain])):
            distinct, n = np.unique(keys, return_counts=True)
            links[name].append(distinct)
            links[f"{name}_n"].append(n)
    columns = np.array(sizes, np.int64).reshape(-1, 3).T
    return [*map(pa.array, columns), pa.array(digests, pa.string()), _lists(links["same"], pa.int32()),
            _lists(links["same_n"], pa.int32()), _lists(links["other"], pa.int64()), _lists(links["other_n"], pa.int32())]


def agreement(found: Alignment) -> DataFrame:
    """How well each document's links agree with the whole corpus.

    Returns the id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its B id, ties
    included), ``count_sum`` (the sum of the links' corpus-wide counts) and
    ``groups_sha256`` (of all groups written as ``a1,a2|b1;a3|b2``, empty without tokens).

    Counts of same-byte pairs and of frequent other pairs go to all tasks:
    their number is bounded by the vocabulary and by :data:`FREQUENT`. The
    rest, none of which can be frequent, is joined.
    """
    spark = found.documents.sparkSession
    best = found.pairs().groupBy("b").agg(F.max("n").alias("most"))
    others = found.others.join(F.broadcast(best), "b").select(
        (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "n", (F.col("n") == F.col("most")).alias("best"))
    least = (found.others.agg(F.sum("n")).first()[0] or 0) * FREQUENT
    array = lambda df: {c: df[c].to_numpy() for c in df}
    same = array(found.same.join(F.broadcast(best), "b").select("a", "n", (F.col("n") == F.col("most")).alias("best")).toPandas())
    known = array(others.filter(F.col("n") >= least).orderBy("pair").toPandas())
    shared = spark.sparkContext.broadcast((same, known))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, known = shared.value
        size = int(same["a"].max(initial=0)) + 1
        same_n, same_best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        same_n[same["a"]], same_best[same["a"]] = same["n"], same["best"]
        keys = np.append(known["pair"], np.iinfo(np.int64).max)
        key_n, key_best = np.append(known["n"], 0).astype(np.int64), np.append(known["best"], False).astype(np.int64)
        for batch in batches:
            flat = {c: batch.column(c).flatten().to_numpy() for c in ("same", "same_n", "other", "other_n")}
            row = {c: np.repeat(np.arange(len(batch)), batch.column(c).value_lengths().to_numpy()) for c in ("same", "other")}
            at = np.searchsorted(keys, flat["other"])
            hit = keys[at] == flat["other"]
            sums = []
            for plain, frequent in ((same_n, key_n), (same_best, key_best)):
                total = np.zeros(len(batch), np.int64)
                np.add.at(total, row["same"], plain[flat["same"]] * flat["same_n"])
                np.add.at(total, row["other"], frequent[at] * hit * flat["other_n"])
                sums.append(pa.array(total))
            rest = np.bincount(row["other"][~hit], minlength=len(batch))
            cuts = pa.array(np.append(0, np.cumsum(rest)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *sums, pa.ListArray.from_arrays(cuts, pa.array(flat["other"][~hit], pa.int64())),
                 pa.ListArray.from_arrays(cuts, pa.array(flat["other_n"][~hit], pa.int32()))],
                ["row", "count_sum", "n_best", "rare", "rare_n"])

    weighed = stored(found.documents.select("row", "same", "same_n", "other", "other_n").mapInArrow(
        weigh, "row long, count_sum long, n_best long, rare array<long>, rare_n array<int>"), "weighed-links")
    rare = (weighed.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("x"))
            .select("row", F.col("x.rare").alias("pair"), F.col("x.rare_n").alias("times"))
            .join(others.filter(F.col("n") < least), "pair")
            .select("row", (F.col("n") * F.col("times")).alias("count_sum"), (F.col("best").cast("long") * F.col("times")).alias("n_best")))
    sums = (weighed.select("row", "count_sum", "n_best").union(rare).groupBy("row")
            .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return found.documents.join(sums, "row").select(
        "id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
