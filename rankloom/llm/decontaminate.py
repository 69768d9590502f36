"""Finding documents that hold benchmark items, also with their sentences reordered."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.shingles import PUNCTUATION, in_rows, word_hashes

#: Words of the shortest match that counts.
LEAST_WORDS = 5
#: Share of an item's words that a document must hold.
COVERAGE = 0.5
#: Seed pairs of a document and an item that are listed; more of them, from repetitive texts, are never listed.
LISTED_PAIRS = 1_000_000
#: Bytes of benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 16_000_000


def tile(pairs: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: non-overlapping common stretches, the longest first.

    ``pairs`` has a row ``i, j`` for every place where ``least`` words from i in
    one text equal those from j in the other. Returns ``i, j, words`` per tile.
    Ties go to the smaller i, then j.
    """
    # Seeds next to each other on a diagonal are one longer match.
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 0] - pairs[:, 1]))]
    steps = np.diff(pairs, axis=0)
    first = np.flatnonzero(np.append(True, (steps != 1).any(axis=1)))
    sizes = np.diff(np.append(first, len(pairs))) + least - 1
    queue = [(-n, i, j) for (i, j), n in zip(pairs[first].tolist(), sizes.tolist(), strict=True)]
    heapq.heapify(queue)
    used_i, used_j, tiles = set(), set(), []
    while queue:
        n, i, j = heapq.heappop(queue)
        free = [i + k not in used_i and j + k not in used_j for k in range(-n)]
        if all(free):
            tiles.append((i, j, -n))
            used_i.update(range(i, i - n))
            used_j.update(range(j, j - n))
            continue
        k = 0
        while k < -n:  # what is still free of it may be a shorter match
            end = k
            while end < -n and free[end]:
                end += 1
            if end - k >= least:
                heapq.heappush(queue, (k - end, i + k, j + k))
            k = max(end, k + 1)
    return tiles


def _ranges(low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges that start at ``low``, and which range it belongs to."""
    row = np.repeat(np.arange(len(low)), count)
    return row, np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(row))


def _free_windows(words: np.ndarray, used: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all stretches of ``size`` words of which none is used."""
    taken = np.concatenate([[0], np.cumsum(used)])
    places = np.flatnonzero(taken[size:] == taken[:-size])
    return in_rows(words, size)[places], places


def tile_repetitive(own: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The same tiles as :func:`tile`, found from the texts' hashed words without listing pairs.

    Looks for the longest length at which hashes of free stretches still meet,
    marks the first such match and starts again, so memory follows the text's length.
    """
    used_i, used_j, tiles = np.zeros(len(own), bool), np.zeros(len(item), bool), []
    longest = min(len(own), len(item))
    while longest >= least:
        low, high, found = least, longest, None
        while low <= high:
            size = (low + high) // 2
            (a, at_a), (b, at_b) = _free_windows(own, used_i, size), _free_windows(item, used_j, size)
            if (hits := np.flatnonzero(np.isin(a, b))).size:
                found = int(at_a[hits[0]]), int(at_b[np.flatnonzero(b == a[hits[0]])[0]]), size
                low = size + 1
            else:
                high = size - 1
        if found is None:
            break
        i, j, longest = found
        used_i[i:i + longest] = used_j[j:j + longest] = True
        tiles.append(found)
    return tiles


class Benchmark:
    """A block of benchmark items with an index of their seeds."""

    def __init__(self, ids: list, texts: list[str], least: int):
        words = [word_hashes((t or "").lower().encode(), PUNCTUATION) for t in texts]
        seeds = [in_rows(w, least) for w in words]
        self.ids, self.least, self.words, self.sizes = ids, least, words, [len(w) for w in words]
        item = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.zeros(0, np.int64)])
        seeds = np.concatenate(seeds or [np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]

    def matches(self, text: str, coverage: float) -> Iterator[tuple]:
        """``item_id, coverage, tiles, longest`` of every item of which ``text`` holds enough."""
        words = word_hashes(text.lower().encode(), PUNCTUATION)
        own = in_rows(words, self.least)
        distinct, times = np.unique(own, return_counts=True)
        low, high = np.searchsorted(self.seeds, distinct, "left"), np.searchsorted(self.seeds, distinct, "right")
        if not (count := high - low).any():
            return
        row, at = _ranges(low, count)
        item, place = self.item[at], self.place[at]
        pairs = np.bincount(item, times[row], len(self.ids))
        # The words that any match covers bound what tiles can cover.
        for k in np.flatnonzero(pairs).tolist():
            mine = item == k
            reach = len(np.unique(place[mine][:, None] + np.arange(self.least)))
            if reach < coverage * self.sizes[k]:
                continue
            if pairs[k] > LISTED_PAIRS:
                tiles = tile_repetitive(words, self.words[k], self.least)
            else:
                seeds = self.seeds[at[mine]]
                order = np.argsort(seeds, kind="stable")
                low, high = np.searchsorted(seeds[order], own, "left"), np.searchsorted(seeds[order], own, "right")
                i, j = _ranges(low, high - low)
                tiles = tile(np.column_stack([i, place[mine][order][j]]), self.least)
            if (share := sum(n for _, _, n in tiles) / self.sizes[k]) >= coverage:
                yield self.ids[k], share, len(tiles), max(n for _, _, n in tiles)


def _blocks(benchmark: DataFrame, least: int, item_col: str, item_text: str) -> Iterator:
    """The benchmark as broadcast indexes of at most some :data:`BLOCK_BYTES` of text each."""
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark([r.id for r in rows], [r.text for r in rows], least))


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_WORDS, coverage: float = COVERAGE,
          id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of whose words it holds at least ``coverage``.

    Returns the document's id, the item's id, ``coverage``, ``tiles`` (matched
    stretches) and ``longest`` (words of the longest one). Matches have at least
    ``least`` words, ignore case and ASCII punctuation, and may stand in any order.

    The items are searched for in blocks of bounded size, each in one pass over
    the whole texts without a shuffle. Null and empty texts match nothing, nor do
    items of fewer than ``least`` words. Repeated rows on either side give repeated
    pairs. An empty table on either side gives an empty result.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    names = [id_col, item_col, "coverage", "tiles", "longest"]

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *m) for i, text in enumerate(batch.column(1)) if text.is_valid
                         for m in shared.value.matches(text.as_py(), coverage)]
                if found:
                    rows, *columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], names)
        return run

    result = None
    for shared in _blocks(benchmark, least, item_col, item_text):
        part = docs.select(id_col, text_col).mapInArrow(
            search(shared), f"`{id_col}` {kind}, `{item_col}` {item_kind}, coverage double, tiles long, longest long")
        result = part if result is None else result.union(part)
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_WORDS, coverage: float = COVERAGE,
               text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark item as :func:`leaks` finds them.

    Each row is judged by its own text where it is read, so null and repeated ids don't matter.
    """
    def sift(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not t.is_valid or next(shared.value.matches(t.as_py(), coverage), None) is None
                         for t in batch.column(text_col)]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return run

    for shared in _blocks(benchmark, least, item_col, item_text):
        docs = docs.mapInArrow(sift(shared), docs.schema)
    return docs
