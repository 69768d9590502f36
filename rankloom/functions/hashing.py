"""Repeatable pseudo-random draws keyed by id.

A draw for ``id`` under ``seed`` is the first 8 hex digits of the MD5 of the
ASCII text ``'seed:id'`` read as an integer and divided by 2^32, a number in
[0, 1). The same seed and id always give the same draw on any engine, so
samples are repeatable and independent of partitioning; different seeds give
independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, id_col: Column) -> Column:
    text = F.concat(F.lit(f"{seed}:"), id_col.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
