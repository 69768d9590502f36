"""Nearest-neighbour search over learned partitions of the vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.tables import stored

#: Vectors that partitions and router are fitted on, and the neighbours of each in the graph.
FIT_ROWS, GRAPH_NEIGHBOURS = 10_000, 10
#: Vectors that a partition holds on average, up to a highest number of partitions.
PART_ROWS, MOST_PARTS = 4000, 1024
#: Share of the true neighbours that the router must reach on fitted vectors it holds back.
RECALL = 0.97
#: Vectors and queries compared in one task step.
BLOCK_ROWS = 8192


@dataclass
class Router:
    """A linear classifier that names the most probable partitions of a vector."""

    weights: np.ndarray  # a row per partition, with a bias behind
    probes: int

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable partitions of each vector, the likeliest first."""
        return np.argsort(-(vectors @ self.weights[:, :-1].T + self.weights[:, -1]), axis=1, kind="stable")[:, :count]


def _nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    rows = [np.argpartition(-(queries[a:a + 500] @ vectors.T), min(count, len(vectors) - 1), axis=1)[:, :count].copy()
            for a in range(0, len(queries), 500)]
    return np.concatenate(rows)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size that keep neighbours together.

    ``graph`` has each vertex's neighbours. Parts grow from a split of the
    vectors along random directions; then, round by round, the vertices with
    the most neighbours elsewhere move there while the part has room (5 % above
    its share).
    """
    n = len(graph)
    draws = np.random.default_rng(11)
    part, room = np.zeros(n, np.int64), int(np.ceil(1.05 * n / parts)) + 1
    groups = [(np.arange(n), 0, parts)]
    while groups:
        own, first, count = groups.pop()
        if count == 1:
            part[own] = first
            continue
        half = count // 2
        a, b = vectors[draws.choice(own, 2)]
        order = own[np.argsort(vectors[own] @ (a - b), kind="stable")]
        cut = len(own) * half // count
        groups += [(order[:cut], first, half), (order[cut:], first + half, count - half)]
    both = np.concatenate([np.column_stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()]),
                           np.column_stack([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])])
    for _ in range(rounds):
        votes = np.zeros((n, parts), np.int32)
        np.add.at(votes, (both[:, 0], part[both[:, 1]]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for v in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())].tolist():
            if sizes[best[v]] < room:
                sizes[part[v]] -= 1
                sizes[best[v]] += 1
                part[v] = best[v]
                moved += 1
        if moved < n // 500:
            break
    return part


def fit(vectors: np.ndarray, parts: int, count: int) -> Router:
    """Partition the neighbour graph of ``vectors``, train the router on it and choose its probes.

    The number of probes is the smallest with which held-back vectors find
    :data:`RECALL` of their ``count`` nearest.
    """
    parts = max(1, min(parts, len(vectors) // 8))
    x = np.column_stack([vectors, np.ones(len(vectors))])
    if parts == 1:
        return Router(np.zeros((1, x.shape[1])), 1)
    graph = _nearest(vectors, vectors, GRAPH_NEIGHBOURS + 1)
    part = balanced_parts(graph, vectors, parts)
    held = np.arange(len(vectors)) % 10 == 0
    wanted = np.eye(parts)[part]
    scale = np.abs(vectors).max()
    w = np.zeros((parts, x.shape[1]))
    speed = np.zeros_like(w)
    x[:, :-1] /= scale
    for _ in range(300):  # softmax regression by gradient steps with momentum
        z = x[~held] @ w.T
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - ((p - wanted[~held]).T @ x[~held] / (~held).sum() + 1e-5 * w) * 4
        w += speed
    w[:, :-1] /= scale
    router = Router(w, parts)
    near = _nearest(vectors[held], vectors, count)
    order = router.ranked(vectors[held], parts)
    home = router.ranked(vectors, 1)[:, 0]
    place = (order[:, :, None] == home[near][:, None, :]).argmax(axis=1)  # probes needed to reach each neighbour
    router.probes = int(np.searchsorted(np.cumsum(np.bincount(place.ravel(), minlength=parts)) / place.size, RECALL)) + 1
    return router


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite numbers and is not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, count: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", parts: int | None = None) -> DataFrame:
    """The ``count`` vectors with the largest inner product found for every row that ``queries`` marks.

    Returns ``query_id, rank`` (from 1), the id and ``score`` (in double
    precision on the vectors as given). Ties go to the smaller id. A row is
    never its own neighbour; with fewer other rows all of them are returned.

    Partitions and router are fitted on :data:`FIT_ROWS` rows; every row is then
    indexed in its most probable partition, and every query visits as many
    partitions as the fit found necessary. Full partitions, as copies of one
    vector make them, are compared in blocks.

    Vectors that :func:`usable` rejects, rows without an id and vectors of
    another length than most take no part. Repeated ids are separate rows, and
    a query skips all rows of its id.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).filter(usable(F.col("vector")) & F.col("id").isNotNull())
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = (lengths["length"], lengths["count"]) if lengths else (1, 0)
    rows = rows.filter(F.size("vector") == length)
    sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(FIT_ROWS).collect()
    sample = np.array([r.vector for r in sample]).reshape(-1, length)
    shared = spark.sparkContext.broadcast(fit(sample, parts or min(MOST_PARTS, max(1, total // PART_ROWS)), count))
    kind = vectors.schema[id_col].dataType.simpleString()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = shared.value
        for batch in batches:
            matrix = batch.column("vector").flatten().to_numpy().reshape(-1, length)
            near = router.ranked(matrix, router.probes)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * near.shape[1], pa.int32()), pa.array(near.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "vector", "asks")), lists], ["id", "vector", "asks", "near"])

    routed = stored(rows.mapInArrow(route, f"id {kind}, vector array<double>, asks boolean, near array<int>"), "routed-vectors")
    spread = lambda n: F.pmod(F.xxhash64("id"), n)
    held = routed.select("id", "vector", F.col("near")[0].alias("part"))
    asked = routed.filter("asks").select("id", "vector", F.explode("near").alias("part"))
    # Both sides of a partition are dealt into blocks, and each block of one meets each of the other.
    sizes = held.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    asks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("turns"))
    sizes = F.broadcast(stored(sizes.join(asks, "part"), "part-sizes"))  # a row per partition
    held = held.join(sizes, "part").select("part", spread(F.col("blocks")).alias("block"),
                                           F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "id", "vector")
    asked = asked.join(sizes, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                             spread(F.col("turns")).alias("turn"),
                                             F.col("id").alias("query_id"), F.col("vector").alias("query"))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        matrix = lambda t, name: t.column(name).combine_chunks().flatten().to_numpy().reshape(-1, length)
        own, other, ids = matrix(queries, "query"), matrix(candidates, "vector"), candidates.column("id").to_numpy()
        asking, out = queries.column("query_id").to_numpy(), ([], [], [])
        for a in range(0, len(own) if len(other) else 0, 256):
            # Rounding makes copies tie here; the stable sort then leaves them in the order of their ids.
            close = np.round(own[a:a + 256] @ other.T, 12)
            close[asking[a:a + 256, None] == ids] = -np.inf
            best = np.argsort(-close, axis=1, kind="stable")[:, :count]
            row = np.repeat(np.arange(a, a + len(best)), best.shape[1])
            column = best.ravel()
            true = close.ravel()[(row - a) * len(ids) + column] > -np.inf
            row, column = row[true], column[true]
            out[0].append(asking[row])
            out[1].append(ids[column])
            out[2].append((own[row] * other[column]).sum(axis=1))
        join = lambda x, like: np.concatenate(x) if x else np.zeros(0, like)
        return pa.table({"query_id": join(out[0], asking.dtype), "id": join(out[1], ids.dtype), "score": join(out[2], float)})

    keys = ["part", "block", "turn"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
