"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rankloom.llm import manifest

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, text string, lang string, node string, path int, pos string"


def _digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, i):
    for level in levels[:-1]:
        first = i - i % 8
        yield "".join(level[first:i]), "".join(level[i + 1:first + 8])
        i //= 8


def _expected(rows):
    """Every row's ``id, leaf, subroot, root, siblings``, in tree order."""
    groups = {}
    for i, text, lang in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, _digest(map(_field, (i, lang, text))), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [(sorted(groups[g]), _levels([leaf for *_, leaf, _ in sorted(groups[g])])) for g in names]
    top = _levels([levels[-1][0] for _, levels in trees])
    for g, (own, levels) in enumerate(trees):
        for i, (_, _, leaf, name) in enumerate(own):
            yield name, leaf, levels[-1][0], top[-1][0], [*_siblings(levels, i), *_siblings(top, g)]


@pytest.mark.parametrize("sizes", [[1], [8, 9], [1, 64, 65, 700], [2] * 11], ids=str)
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(100 * n + i, f"text {i}", f"g{n}") for n, size in enumerate(sizes) for i in range(size)]
    if len(sizes) == 4:  # null ids, texts and groups, empty texts, repeated rows and ids
        rows += [(None, None, None), (None, "", None), (7, "x", "é"), (7, "x", "é"), (7, "y", "é"), (8, None, "")]
    docs = spark.createDataFrame([(*r, "n", 1, "p") for r in rows], SCHEMA).repartition(5)
    got = manifest.build(docs, FIELDS).proofs().collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], r[4])
    found = sorted(((r.id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got), key=order)
    assert found == sorted(_expected(rows), key=order)


def test_changed_documents_fail_their_proof(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang"), F.lit("Text").alias("text"))
    changed = F.when(F.col("doc_id") % 7 == 0, manifest.leaf_hash(F.col("doc_id"), F.col("lang"), F.lit("text")))
    proofs = manifest.build(docs, FIELDS, carry={"changed": changed}).proofs()
    for r in proofs.select("id", "root", manifest.folded(F.coalesce("changed", "leaf"), F.col("path")).alias("got")).collect():
        assert (r.got == r.root) == (r.id % 7 != 0)


def test_empty_table_has_no_root(spark):
    found = manifest.build(spark.createDataFrame([], SCHEMA), FIELDS)
    assert found.root().count() == 0 and found.proofs().count() == 0
