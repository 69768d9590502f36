"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from rankloom.session import build_session

PROJECT_TABLES = ["members", "postings", "interactions", "impressions", "target_members", "holdout",
                  "submissions", "scored_submissions", "similarity_lists", "tag_counts", "rank_curve",
                  "results_ledger"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rankloom-tests-")
    session = build_session("local[8]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="rankloom-run-")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def frames_equal(spark_df, oracle_pdf, keys, float_cols=(), tol=1e-6):
    """Compare a Spark result with an oracle pandas frame, row order ignored."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(oracle_pdf.columns), (list(left.columns), list(oracle_pdf.columns))
    assert len(left) == len(oracle_pdf), (len(left), len(oracle_pdf))
    cols = list(left.columns)
    left = left.sort_values(keys, na_position="first").reset_index(drop=True)
    right = oracle_pdf.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = left[c], right[c]
        if c in float_cols:
            diff = ((a.astype(float) - b.astype(float)).abs() > tol) & ~(a.isna() & b.isna())
            assert not diff.any(), (c, left[diff].head(), right[diff].head())
        else:
            xs, ys = [_plain(x) for x in a.tolist()], [_plain(y) for y in b.tolist()]
            mism = [(i, x, y) for i, (x, y) in enumerate(zip(xs, ys)) if x != y]
            assert not mism, (c, mism[:5])


def _plain(v):
    """Comparable form of a cell: arrays as tuples, NaN and None as None, numbers as Python numbers."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and v != v:
        return None
    return v
