"""Toxicity scores from how well two zstandard dictionaries compress a text's words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a model is fitted on, and the longest text taken for it.
FIT_DOCUMENTS, FIT_BYTES = 4000, 50_000
#: Bytes of frequent word windows in each dictionary.
DICTIONARY_BYTES = 16_384
#: Characters of a word's beginning (with the blank before it) that can mark it as toxic.
START = 5
#: How much larger a beginning's share of the words must be in toxic texts (as a logarithm), how many
#: standard errors the difference must have, and how many toxic texts must hold it. The last is the
#: share of toxic texts that is enough where no ordinary text holds the beginning.
LOG_ODDS, ERRORS, LEAST_TEXTS, ENOUGH = 1.5, 2.0, 3, 0.02
#: Fewest words that a share is taken of, and the largest share that counts, so no single text decides.
SHARE_OF, LARGEST_SHARE = 20, 0.03
#: Words in a window, whose highest saving shows a toxic passage in a long text.
WINDOW_WORDS = 200
#: Words whose lengths a worker remembers before it starts anew.
REMEMBERED_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def _window(word: str) -> bytes:
    """A word as the dictionaries hold it: twice, so that knowing all of it saves more than any part."""
    return f" {word}  {word} ".encode()


def _start(word: str) -> str:
    return f" {word} "[:START]


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn their differences into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (-9.0, 0.0, 0.0)
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _packers: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "_known": {}, "_packers": None}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def _compressor(self, content: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, hash_log=15, chain_log=16, search_log=8, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress

    def gain(self, token: str) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one, at most over a token's words."""
        if self._packers is None:
            self._packers = self._compressor(self.ordinary), self._compressor(self.toxic + self.ordinary)
        plain, toxic = self._packers
        most = 0
        for word in _WORD.findall(token.lower()):
            if word not in self._known:
                window = _window(word)
                self._known[word] = len(plain(window)) - len(toxic(window))
            most = max(most, self._known[word])
        return most

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the mean gain of its words, and that of its best window of :data:`WINDOW_WORDS`.

        Means, because ordinary texts hold some of the toxic texts' words too, only fewer.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        gains = np.array([self.gain(w) for w in coded.dictionary.to_pylist()] or [0], np.int64)
        total = np.concatenate([[0], np.cumsum(gains[coded.indices.to_numpy()])])
        cuts = words.offsets.to_numpy() - words.offsets[0].as_py()
        out = np.zeros((len(texts), 2))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if total[a] < total[b]:
                size = min(b - a, WINDOW_WORDS)
                out[i] = (total[b] - total[a]) / (b - a), (total[a + size:b + 1] - total[a:b + 1 - size]).max() / size
        return np.log1p(10 * out)  # so one text of a single repeated word can't outweigh the others

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = self.features(texts)
        return 1 / (1 + np.exp(-(self.weights[0] + x @ np.array(self.weights[1:]))))


def _dictionary(words: Iterable[str]) -> bytes:
    """The first words' windows that fit, the first of them last, where references are cheapest."""
    parts, size = [], 0
    for word in words:
        part = _window(word)
        if size + len(part) > DICTIONARY_BYTES:
            break
        parts.append(part)
        size += len(part)
    return b"".join(reversed(parts))


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression (Newton's method, lightly held towards 0)."""
    x = np.column_stack([np.ones(len(x)), x])
    w, hold = np.zeros(x.shape[1]), np.diag([1e-3, *[1e-2] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train both dictionaries on two thirds of the labelled texts and calibrate on the rest.

    The ordinary dictionary holds the most frequent words of ordinary texts.
    The toxic one holds, before those, the most frequent words of toxic texts
    whose beginning takes a larger share of the words there. Ordinary texts may
    hold such words too: what is an insult in one language can be the chance
    start of a plain word. Without labelled toxic texts every score is near 0.
    """
    rows = list(zip(texts, toxic, strict=True))
    words = {0: Counter(), 1: Counter()}
    holders = {0: Counter(), 1: Counter()}
    sums = {0: Counter(), 1: Counter()}
    squares = {0: Counter(), 1: Counter()}
    docs = Counter()
    known = set()
    for i, (text, label) in enumerate(rows):
        if i % 3 == 2 or text in known:
            continue
        known.add(text)
        own = set(_WORD.findall(text.lower()))
        words[label].update(own)
        docs[label] += 1
        for start, n in Counter(map(_start, own)).items():
            share = min(n / max(len(own), SHARE_OF), LARGEST_SHARE)
            sums[label][start] += share
            squares[label][start] += share * share
            holders[label][start] += 1

    def marks_toxic(start: str) -> bool:
        if not holders[0][start] and holders[1][start] >= ENOUGH * docs[1]:
            return True
        mean = [(sums[y][start] + 0.002 * (y == 0)) / max(docs[y], 1) for y in (0, 1)]
        error = math.sqrt(sum(max(squares[y][start] / max(docs[y], 1) - mean[y] ** 2, 0) / max(docs[y], 1) for y in (0, 1)))
        return mean[1] - mean[0] > ERRORS * error and math.log(mean[1] / mean[0]) > LOG_ODDS

    marks = {s for s, n in holders[1].items() if n >= LEAST_TEXTS and marks_toxic(s)}
    by_count = lambda label: [w for w, _ in sorted(words[label].items(), key=lambda x: (-x[1], x[0]))]
    model = ToxicityModel(_dictionary(w for w in by_count(0) if _start(w) not in marks),
                          _dictionary(w for w in by_count(1) if _start(w) in marks))
    rest = rows[2::3]
    if marks and any(label for _, label in rest):
        x = np.vstack([model.features(pa.array([t])) for t, _ in rest])
        model.weights = _calibrated(x, np.array([label for _, label in rest], float))
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on at most :data:`FIT_DOCUMENTS` labelled documents of each class.

    They are drawn by a hash of the id, so the same tables give the same model.
    Null labels, ids and texts and texts above :data:`FIT_BYTES` are left out of
    the fit (never of the scoring).
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    # Draw ids first, so that only the drawn documents' texts move.
    drawn = marked.filter("label = 1").orderBy(F.xxhash64("id"), "id").limit(FIT_DOCUMENTS).union(
        marked.filter("label = 0").orderBy(F.xxhash64("id"), "id").limit(FIT_DOCUMENTS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(
        F.octet_length("text") <= FIT_BYTES)
    rows = texts.join(F.broadcast(drawn), "id").toPandas()
    rows = rows.assign(order=rows["id"].astype(str) + rows["text"]).sort_values("order")
    return fit(rows["text"].tolist(), rows["label"].tolist())


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``score``, the probability (0 to 1) that its whole text is toxic.

    Only the text counts. Null and empty texts get the score of a text in which
    the toxic dictionary helps nowhere. Repeated ids give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own.scores(part.column(1)))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array(own.scores(part.column(text_col)) < threshold))

    return docs.mapInArrow(sift, docs.schema)
