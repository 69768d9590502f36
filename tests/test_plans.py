"""Physical plans: work stays on the JVM, filters and projections reach the scans, top-k limits early."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.readwriter import DataFrameWriter

from rankloom.operators import fusion
from rankloom.plans import  history, stacks
from tests.conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def explained(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def plan_text(spark, monkeypatch):
    """The plans of everything that a job computes: frames it keeps or writes on the way, and its result."""
    texts = []

    def noted(owner, method, frame):
        original = getattr(owner, method)

        def call(self, *args, **kwargs):
            texts.append(explained(frame(self)))
            return original(self, *args, **kwargs)
        monkeypatch.setattr(owner, method, call)

    noted(ClassicDataFrame, "persist", lambda df: df)
    for method in ("parquet", "csv"):
        noted(DataFrameWriter, method, lambda writer: writer._df)

    def run(job) -> str:
        texts.clear()
        texts.append(explained(job(spark, scale_dir("0.001"))))
        return "\n".join(texts)
    return run


def test_history_top_k_limits_before_shuffle(plan_text):
    text = plan_text(history.history_recommendations)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_are_pruned_and_filtered(plan_text):
    assert "ReadSchema: struct<user_id:bigint>" in plan_text(history.member_activity)
    text = plan_text(history.flagship_recommendations)
    assert "EqualTo(active_during_test,1)" in text
    assert "ReadSchema: struct<item_id:bigint,active_during_test:string>" in text


def test_ensembles_are_fused_once_for_all_metrics(spark):
    assert "WindowGroupLimit" not in explained(stacks.ensemble_results(spark, scale_dir("0.001")))


def test_parts_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(fusion, "MOST_ENTRIES", 10)
    runs = spark.range(1000).selectExpr("'a' AS run", "id AS user_id", "id AS item_id", "1 AS rank")
    assert fusion.colocate(runs).rdd.getNumPartitions() == 100


def test_grid_search_sorts_hits_only(plan_text):
    text = plan_text(stacks.grid_search_layer)
    assert not re.search(r"user_id#\d+L? ASC[^\]]* score#\d+L? DESC", text), "lists are sorted under every configuration"
