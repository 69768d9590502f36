"""Finding personal data in texts: fixed rules, and a span classifier taught by labelers that vote."""

from __future__ import annotations

import ipaddress
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
#: Spans of each kind that the classifier is fitted on, drawn by a hash; all spans count for the labelers' reliabilities.
FIT_SPANS = 20_000
#: From this probability on a span that no fixed rule found counts as personal data.
LEAST = 0.8
#: Hashed features of the classifier.
FEATURES = 4096

_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digits are never given back, which keeps long runs of them linear and changes no match.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms, which only propose spans.
_AT = re.compile(r"@| ?[(\[{]at[)\]}] ?", re.IGNORECASE)
_BEFORE_AT = re.compile(r"[\w.%+'-]{1,64}\Z")
_AFTER_AT = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[(\[{](?:dot|punkt|point|punto)[)\]}] ?)[\w-]{1,63}){1,8}", re.IGNORECASE)
_IP6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:.])")
_CARD_INSIDE = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])")
_NATIONAL = re.compile(r"(?<![\w.+/-])(?<!\) )(?:\([0-9]{2,5}\) ?|0[0-9]{2,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![\w-]|\.[0-9])")

#: Words that stand before each kind, in English, German, French and Spanish.
CUES = {
    "email": {"mail", "email", "contact", "write", "kontakt", "schreiben", "courriel", "écrire", "correo", "contacto"},
    "ip": {"ip", "address", "host", "server", "from", "adresse", "rechner", "serveur", "dirección", "servidor"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "kreditkarte", "carte", "crédit", "tarjeta", "crédito"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "anruf", "handy", "téléphone", "appeler", "teléfono", "llamar", "móvil"},
}
#: Words that stand before numbers which are nobody's.
OTHER_CUES = {"version", "isbn", "issn", "order", "invoice", "id", "token", "hash", "serial", "release", "bestellung",
              "rechnung", "commande", "facture", "pedido", "factura"}
#: First digits of payment cards by issuer.
CARD_STARTS = ("34", "37", "36", "38", "4", "51", "52", "53", "54", "55", "2221", "2720", "6011", "62", "65", "35")
#: Endings of common host names besides country codes, which have two letters.
HOST_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "biz", "int", "mil", "name", "app", "dev", "online", "shop"}
#: The labelers, each of which votes yes (1), no (2) or not at all (0).
LABELERS = ("form", "check", "gazetteer", "words before", "surroundings")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [2 * int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def fixed_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """``kind, start, end`` of all spans that the fixed rules find, by kind and start, and of those that they turn down."""
    found, failed, last = [], [], 0
    for m in _AT_HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            last = m.end()
    for kind, pattern, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, lambda t: 9 <= len(_digits(t)) <= 15)):
        for m in pattern.finditer(text):
            (found if holds(m[0]) else failed).append((kind, m.start(), m.end()))
    return found, failed


def _proposed(text: str, failed: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans of looser forms, some of them overlapping: written-out mail signs, foreign letters, long addresses,
    national numbers, and parts of longer runs that the fixed rules turn down as a whole."""
    for m in _AT.finditer(text):
        before = _BEFORE_AT.search(text, max(0, m.start() - 64), m.start())
        after = _AFTER_AT.match(text, m.end())
        if before and after:
            yield 0, before.start(), after.end()
    if text.count(":") > 1:
        for m in _IP6.finditer(text):
            yield 1, m.start(), m.end()
    for kind, start, end in failed:
        if kind == 2 and end - start >= 13:
            for m in _CARD_INSIDE.finditer(text, start, end):
                if _is_card(m[0]):  # a wrong check digit rules a number out
                    yield 2, m.start(), m.end()
        elif kind == 3:
            # The number may end at any group of digits, as long as it has no more than 15 of them.
            for m in re.finditer(r"[0-9](?![0-9])", text[start:min(end, start + 40)]):
                if 9 <= len(_digits(text[start:start + m.end()])) <= 15:
                    yield 3, start, start + m.end()
    for m in _NATIONAL.finditer(text):
        yield 3, m.start(), m.end()


def _words_before(text: str, start: int) -> list[str]:
    return re.findall(r"[^\W\d_]+", text[max(0, start - 40):start].lower())[-3:]


def votes(text: str, kind: int, start: int, end: int) -> list[int]:
    """What each of :data:`LABELERS` says of a span."""
    own = text[start:end]
    digits = _digits(own)
    yes_no = lambda holds: 1 if holds else 2
    if kind == 0:
        name, _, host = own.rpartition("@")
        ending = re.split(r"\W+", own.rstrip(")]}"))[-1].lower()
        form = yes_no(name and "." in host)
        check = yes_no(".." not in own and not own.startswith(".") and not ending.isdigit())
        known = yes_no(ending in HOST_ENDINGS or (len(ending) == 2 and ending.isalpha()))
    elif kind == 1:
        try:
            address = ipaddress.ip_address(own)
            check, known = 1, 2 if address.is_unspecified or address.is_multicast else 0
        except ValueError:
            check, known = yes_no(":" not in own and _is_ip(own)), 0
        form = yes_no(own.count(".") == 3 or own.count(":") >= 4)
    elif kind == 2:
        form = yes_no(len(digits) in (15, 16))
        check = yes_no(passes_luhn(digits))
        known = yes_no(digits.startswith(CARD_STARTS))
    else:
        groups = re.findall("[0-9]+", own)
        form = yes_no(own[0] in "+(0" and own.count("(") == own.count(")"))
        check = yes_no(9 <= len(digits) <= 13 and len(groups[-1]) >= 3 and len(groups) <= 5)
        known = 1 if own[0] == "+" and digits[0] != "0" else 0
    before = _words_before(text, start)
    words = 1 if CUES[KINDS[kind]] & {*before} else 2 if OTHER_CUES & {*before} else 0
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return [form, check, known, words, yes_no(not any(c.isalnum() or c in "=_\\/\"" for c in around))]


def _features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Hashed features of a span: its shape, its check digit, and what stands around it."""
    own = text[start:end]
    digits = _digits(own)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", own) if kind == 3 else re.sub(r"[0-9]+", "9", own))
    side = lambda c: "a" if c.isalpha() else "9" if c.isdigit() else c
    before = (_words_before(text, start) or [""])[-1]
    named = [f"shape {shape[:40]}", f"digits {len(digits)}", f"luhn {kind == 2 and passes_luhn(digits)}",
             f"starts {own[:1]}", f"ends {own[-3:] if kind == 0 else ''}", f"left {side(text[max(0, start - 1):start])}",
             f"right {side(text[end:end + 1])}", f"cue {before in CUES[KINDS[kind]]}", f"other {before in OTHER_CUES}"]
    return [zlib.crc32(f"{kind} {n}".encode()) % FEATURES for n in named]


def reliabilities(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Expectation-maximisation over distinct vote ``patterns``: the probability that a span with each is right.

    Starts from the majority. Each labeler has a share of yes and no votes
    among right and among wrong spans, held lightly towards being right four times in five.
    """
    yes, no = (patterns == 1), (patterns == 2)
    right = (yes.sum(axis=1) + 0.5) / (yes.sum(axis=1) + no.sum(axis=1) + 1)
    for _ in range(steps):
        logs = np.zeros((2, len(patterns)))
        for side, share in enumerate((1 - right, right)):
            weight = share * counts
            agree, differ = (yes, no) if side else (no, yes)
            good, bad = weight @ agree + 8, weight @ differ + 2
            logs[side] = agree @ np.log(good / (good + bad)) + differ @ np.log(bad / (good + bad)) + np.log(weight.sum() + 1)
        right = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return right


def _fit(features: np.ndarray, right: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on hashed features towards probabilities (Adam, lightly held towards 0)."""
    weights, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    columns = np.column_stack([features, np.full(len(features), FEATURES)])
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-weights[columns].sum(axis=1))) - right
        slope = np.bincount(columns.ravel(), np.repeat(error, columns.shape[1]), FEATURES + 1) / len(right) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


@dataclass
class SpanModel:
    """Weights of hashed features, and each kind's vote patterns with the probability that they are right."""

    weights: np.ndarray
    patterns: dict[tuple[int, int], float]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights[features].sum(axis=1) - self.weights[FEATURES]))


SPAN = "kind: int, start: int, end: int"


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fixed, spans``: what the fixed rules find in every whole text, and all spans that the labelers judge.

    ``spans`` holds those of the fixed rules and looser ones that overlap none
    of them, with their ``votes`` (one decimal digit per labeler) and hashed ``features``.
    """
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    judged = pa.struct([*span, pa.field("votes", pa.int32()), pa.field("fixed", pa.bool_()), pa.field("features", pa.list_(pa.int32()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, spans = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found, failed = fixed_spans(text)
                taken = sorted((a, b) for _, a, b in found)
                starts = np.array([a for a, _ in taken])
                ends = np.maximum.accumulate(np.array([b for _, b in taken])) if taken else starts
                free = lambda a, b: not taken or (k := int(np.searchsorted(starts, b))) == 0 or ends[k - 1] <= a
                more = [s for s in dict.fromkeys(_proposed(text, failed)) if free(s[1], s[2])]
                fixed.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
                spans.append([{"kind": s[0], "start": s[1], "end": s[2], "fixed": k < len(found), "features": _features(text, *s),
                               "votes": int("".join(map(str, votes(text, *s))))} for k, s in enumerate(found + more)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fixed, pa.list_(span)), pa.array(spans, pa.list_(judged))],
                                             ["id", "fixed", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"id {kind}, fixed array<struct<{SPAN}>>, spans array<struct<{SPAN}, votes: int, fixed: boolean, features: array<int>>>")


def train(found: DataFrame) -> SpanModel:
    """Estimate the labelers' reliabilities from all spans of :func:`candidates` and fit the span classifier.

    The votes of all spans are counted by pattern, of which there are only a
    few hundred. The classifier learns from at most :data:`FIT_SPANS` spans of
    each kind, drawn by a hash, and never sees the votes themselves.
    """
    spans = found.select(F.xxhash64("id").alias("id"), F.explode("spans").alias("s")).select("id", "s.*")
    counts = spans.groupBy("kind", "votes").count().toPandas()
    patterns, drawn = {}, []
    for kind, own in counts.groupby("kind"):
        table = np.array([[int(c) for c in str(v).zfill(len(LABELERS))] for v in own["votes"]])
        patterns |= zip(zip([int(kind)] * len(own), own["votes"].tolist(), strict=True), reliabilities(table, own["count"].to_numpy()), strict=True)
        share = min(1.0, FIT_SPANS / own["count"].sum())
        draw = F.pmod(F.xxhash64("id", "start"), F.lit(1_000_000)) < int(share * 1_000_000)
        drawn.append(spans.filter((F.col("kind") == int(kind)) & draw).select("kind", "votes", "features").limit(2 * FIT_SPANS))
    weights = np.zeros(FEATURES + 1)
    weights[FEATURES] = -10.0  # without any span nothing is personal data
    rows = [r for part in drawn for r in part.collect()]
    if rows:
        weights = _fit(np.array([r.features for r in rows]), np.array([patterns[r.kind, r.votes] for r in rows]))
    return SpanModel(weights, patterns)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``fixed`` and ``added``: arrays of ``kind, start, end`` in code points, by kind and start.

    ``kind`` counts from 0 in :data:`KINDS`. ``fixed`` are the spans of the
    fixed rules; ``added`` are others that the classifier gives at least
    :data:`LEAST`, the likeliest first where they overlap.

    Null and empty texts have no spans. Null and repeated ids keep their rows.
    An empty table gives an empty result; other columns are ignored. Texts are
    read once: everything after the search works on spans alone.
    """
    found = stored(candidates(docs, id_col, text_col), "span-candidates")
    shared = docs.sparkSession.sparkContext.broadcast(train(found))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            added = []
            for spans in batch.column("spans").to_pylist():
                open_spans = [s for s in spans if not s["fixed"]]
                keep = []
                if open_spans:
                    scores = model.scores(np.array([s["features"] for s in open_spans]))
                    for score, s in sorted(zip(scores.tolist(), open_spans, strict=True), key=lambda x: (-x[0], x[1]["start"], x[1]["end"])):
                        if score >= LEAST and all(s["end"] <= k["start"] or k["end"] <= s["start"] for k in keep):
                            keep.append(s)
                added.append(sorted(({n: s[n] for n in ("kind", "start", "end")} for s in keep), key=lambda s: (s["kind"], s["start"])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("fixed"), pa.array(added, batch.column("fixed").type)],
                                             [id_col, "fixed", "added"])

    kind = docs.schema[id_col].dataType.simpleString()
    return found.mapInArrow(choose, f"`{id_col}` {kind}, fixed array<struct<{SPAN}>>, added array<struct<{SPAN}>>")
