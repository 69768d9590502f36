"""Document quality from two classifiers that teach each other."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled and unlabelled documents that the classifiers are fitted on, at most.
FIT_LABELLED, FIT_UNLABELLED = 8000, 8000
#: Hashed character triples that the text view counts, and hashed values of the metadata view.
TEXT_FEATURES, META_FEATURES = 1024, 64
#: Rounds in which the views exchange labels, how many of each class at most, and how sure they must be.
ROUNDS, EXCHANGED, SURE = 4, 500, 0.95
#: Bytes of a text counted at once.
BLOCK = 4_000_000


def text_view(text: str) -> np.ndarray:
    """Logarithmic shares of hashed character triples over the whole text. Letters count by case only,
    so the view sees how a text is written and not which words it has."""
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.arange(256, dtype=np.uint32)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 97, 65, 48, 97
    counts = np.zeros(TEXT_FEATURES)
    for at in range(0, len(raw) - 2, BLOCK):
        x = kinds[raw[at:at + BLOCK + 2]]
        triples = ((x[:-2] * 65536 + x[1:-1] * 256 + x[2:]) * np.uint32(2654435761)) >> np.uint32(22)
        counts += np.bincount(triples, minlength=TEXT_FEATURES)
    return np.log1p(1000 * counts / max(len(raw), 1)).astype(np.float32)


def meta_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """What is known of a page besides its words: source, language, length and line structure."""
    out = np.zeros(META_FEATURES + 4, np.float32)
    for value in (f"source {source}", f"language {lang}"):
        out[zlib.crc32(value.encode()) % META_FEATURES] += 1
    lines = text.count("\n") + 1
    out[META_FEATURES:] = (np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines),
                           len(set(text.split("\n"))) / lines)
    return out


def _chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[1:] + w[0], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, hold: float = 1e-3) -> np.ndarray:
    """Weights (bias first) of a logistic regression in which both classes weigh the same."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = (x - mean) / spread
    share = np.where(y > 0.5, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    w, bias, speed, bias_speed = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
    step = 4 / (1 + (z ** 2).sum(axis=1).mean())
    for _ in range(400):
        off = (1 / (1 + np.exp(-np.clip(z @ w + bias, -30, 30))) - y) * share
        speed = 0.9 * speed - step * (z.T @ off + hold * w)
        bias_speed = 0.9 * bias_speed - step * off.sum()
        w, bias = w + speed, bias + bias_speed
    w = w / spread
    return np.append(bias - mean @ w, w)


@dataclass
class QualityModel:
    """A classifier for each view, and the weights that join their log-odds."""

    text: np.ndarray
    meta: np.ndarray
    joint: np.ndarray

    def scores(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        odds = [np.log(p / (1 - p)) for p in (_chance(text, self.text), _chance(meta, self.meta))]
        return _chance(np.column_stack(odds), self.joint)


def fit(text: np.ndarray, meta: np.ndarray, label: np.ndarray) -> QualityModel:
    """Co-train on two views of the same documents; ``label`` is 1, 0 or, where unknown, nan.

    In every round each view labels the unknown documents it is surest of, and
    the other view learns from them. A fifth of the labelled documents is held
    back to weigh the views against each other.
    """
    known = np.flatnonzero(~np.isnan(label))
    if len(set(label[known].tolist())) < 2:  # nothing to tell apart
        flat = np.append(8.0 if label[known].sum() else 0.0, np.zeros(2))
        return QualityModel(np.zeros(text.shape[1] + 1), np.zeros(meta.shape[1] + 1), flat)
    held, own = known[::5], np.setdiff1d(known, known[::5])
    views = {"text": text, "meta": meta}
    taught = {name: {} for name in views}
    weights = {}
    for turn in range(ROUNDS + 1):
        for name, x in views.items():
            rows = np.append(own, np.array(list(taught[name]), np.int64))
            weights[name] = _logistic(x[rows], np.append(label[own], list(taught[name].values())))
        if turn == ROUNDS:
            break
        for name, other in (("text", "meta"), ("meta", "text")):
            unknown = np.setdiff1d(np.flatnonzero(np.isnan(label)), np.array(list(taught[other]), np.int64))
            p = _chance(views[name][unknown], weights[name])
            for value, sure in ((1.0, p), (0.0, 1 - p)):
                best = np.argsort(-sure, kind="stable")[:EXCHANGED]
                taught[other].update((int(unknown[i]), value) for i in best if sure[i] >= SURE)
    model = QualityModel(weights["text"], weights["meta"], np.array([0.0, 1.0, 1.0]))
    if len(set(label[held].tolist())) == 2:
        odds = np.column_stack([np.log(p / (1 - p)) for p in (_chance(text[held], model.text), _chance(meta[held], model.meta))])
        model.joint = _logistic(odds, label[held], 1e-2)
    return model


def _views(docs: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.col(source_col).alias("source"), F.col(lang_col).alias("lang"))


def _measured(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts, sources, langs = (batch.column(c).to_pylist() for c in ("text", "source", "lang"))
    return (np.array([text_view(t) for t in texts]),
            np.array([meta_view(*x) for x in zip(texts, sources, langs, strict=True)]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source", lang_col: str = "lang", label_col: str = "quality") -> QualityModel:
    """Fit a model on a bounded draw of labelled and of other documents.

    Rows are drawn by a hash of the id. Null ids and labels are left out of the fit.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    ids = docs.select(F.col(id_col).alias("id")).dropna()
    drawn = (ids.join(marked, "id").orderBy(F.xxhash64("id"), "id").limit(FIT_LABELLED)
             .union(ids.join(marked.select("id"), "id", "left_anti").withColumn("label", F.lit(None).cast("double"))
                    .orderBy(F.xxhash64("id"), "id").limit(FIT_UNLABELLED)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                text, meta = _measured(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), pa.array([x.tobytes() for x in text]), pa.array([x.tobytes() for x in meta])],
                    ["id", "label", "words", "page"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = (_views(docs, id_col, text_col, source_col, lang_col).join(F.broadcast(drawn), "id")
            .mapInArrow(measure, f"id {kind}, label double, words binary, page binary").toPandas().sort_values(["id", "words"]))
    matrix = lambda name, width: np.frombuffer(b"".join(rows[name]), np.float32).reshape(-1, width).astype(float)
    return fit(matrix("words", TEXT_FEATURES), matrix("page", META_FEATURES + 4), rows["label"].to_numpy(float))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Each row's id and ``score``, the probability (0 to 1) of good quality.

    Null texts count as empty, null sources and languages as values of their own.
    Repeated ids give a row each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.scores(*_measured(part)))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _views(docs, id_col, text_col, source_col, lang_col).mapInArrow(measure, f"`{id_col}` {kind}, score double")
