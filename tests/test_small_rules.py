"""Small rules: the repeatable draw, weight validation, quarantine while streaming."""

from __future__ import annotations

import glob
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from rankloom.functions.hashing import unit_hash
from rankloom.streaming import jobs
from tests.conftest import scale_dir


def test_unit_hash_matches_md5(spark):
    ids = [0, 7, 10, 3000017, 500923275, 2**40 + 3]
    got = {r.i: r.h for r in spark.createDataFrame([(i,) for i in ids], "i bigint")
           .select("i", unit_hash(2016, F.col("i")).alias("h")).collect()}
    for i in ids:
        want = int(hashlib.md5(f"2016:{i}".encode("ascii")).hexdigest()[:8], 16) / 2**32
        assert got[i] == want


def test_stream_quarantines_invalid_rows(spark):
    d = scale_dir("0.001")
    state = tempfile.mkdtemp(prefix="rankloom-state-")
    jobs.streaming_history_recommendations(spark, d, state_dir=state)
    rejected = spark.read.parquet(f"{state}/quarantine")
    raw = spark.read.parquet(f"{d}/interactions.parquet")
    bad = raw.where(F.col("interaction_type").isNull() | F.col("ts").isNull()
                    | ~F.col("interaction_type").isin(1, 2, 3, 4)).count()
    assert rejected.count() == bad > 0
    assert glob.glob(f"{state}/checkpoint/commits/*")
