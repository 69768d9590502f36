"""Personal data: the fixed rules against plain patterns, and what the labelers' classifier adds."""

from __future__ import annotations

import random
import re

import numpy as np

from rankloom.llm import personal

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
SCHEMA = "doc_id long, text string, spans string, kind int"


def _luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    holds = [lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
             lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15]
    return [(k, m.start(), m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds[k](m[0])]


def test_fixed_rules_match_plain_patterns():
    draw = random.Random(9)
    parts = ["1", "12", "255", "256", "4111111111111111", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "%", "\n", "0049", "@x.y"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert personal.fixed_spans(text)[0] == _expected(text), text


def test_long_runs_stay_linear():
    for run in ("1" * 2_000_000, "a" * 2_000_000, "1." * 500_000, "+1 " * 500_000, "a@" * 500_000, "1 " * 1_000_000, ":" * 1_000_000):
        assert personal.fixed_spans(run)[0] == [] or run.startswith("1.")


def _texts():
    """Made-up personal data between invented words, some of it written so that no fixed rule finds it whole."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aeinrst", k=5))
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    def card():
        first = "4" + number(14)
        return next(first + c for c in "0123456789" if _luhn(first + c))
    kinds = [lambda: f"mail {word()}.{word()}@{word()}.com", lambda: f"host 10.{draw.randint(0, 255)}.1.{draw.randint(0, 255)}",
             lambda: f"card {card()}", lambda: f"call +1 (555) 555-{number(4)}", lambda: f"order {number(9)}"]
    texts = [f"{word()} {word()} {draw.choice(kinds)()} {word()} {word()}" for _ in range(600)]
    hidden = [("two cards {} {} here", card(), card()), ("call {} 10.1.2.3", "+1 (555) 555-0100"), ("mail {} now", "josé.ruiz@exämple.com")]
    return texts, hidden


def test_classifier_adds_what_the_rules_turn_down(spark):
    texts, hidden = _texts()
    rows = texts + [form.format(*own) for form, *own in hidden] + [None, "", "version 1.2.3 of 12 34 56", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(rows)], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in personal.personal_data(docs).collect()}
    for i, text in enumerate(rows):
        assert [tuple(s) for s in got[i].fixed] == _expected(text or "")
        if i < len(texts) or i >= len(texts) + len(hidden):
            assert got[i].added == []
    for i, (_, *own) in enumerate(hidden, len(texts)):
        assert [rows[i][s.start:s.end] for s in got[i].added] == own


def test_odd_rows_are_kept(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (3, "a@b.c"), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.fixed)) for r in personal.personal_data(docs).collect()) == [(0, 1), (3, 0), (3, 1)]
    assert personal.personal_data(docs.limit(0)).count() == 0


def test_reliabilities_follow_the_agreeing_labelers():
    draws = np.random.default_rng(4)
    truth = draws.random(5000) < 0.4
    right_share = np.array([0.95, 0.9, 0.9, 0.8, 0.5])  # the last labeler only guesses
    table = np.where((draws.random((5000, 5)) < right_share) == truth[:, None], 1, 2)
    patterns, index, counts = np.unique(table, axis=0, return_inverse=True, return_counts=True)
    right = personal.reliabilities(patterns, counts)[index.ravel()]
    assert np.mean((right > 0.5) == truth) > 0.95
