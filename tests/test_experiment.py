"""The sample experiment against SQL over the exported files and over the whole tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from rankloom.plans.dataset import EXPORTS
from rankloom.plans.experiment import sample_experiment
from rankloom.plans.sql_spec import LAYER_METRICS
from rankloom.sources.runs import read_submissions
from tests.conftest import data_root, duck_views

TABLES = {"postings": "items", "interactions": "interactions", "impressions": "impressions", "holdout": "test_set"}


def exported_views(export_dir: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """The exported files under the names of the raw tables, and the submitted lists of the test members."""
    con = duckdb.connect()
    for table, export in TABLES.items():
        columns = {c.split()[0]: c.split()[1].upper() for c in EXPORTS[export].split(", ")}
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM read_csv('{export_dir}/{export}/part-*', delim='\t', "
                    f"header=true, quote='', escape='', nullstr='', columns={columns})")
    con.execute("CREATE VIEW target_members AS SELECT user_id FROM holdout")
    con.execute(f"CREATE VIEW submissions AS SELECT * FROM read_parquet('{data_dir}/submissions.parquet') "
                "WHERE user_id IN (SELECT user_id FROM holdout)")
    return con


def placed(metrics: pd.DataFrame) -> dict:
    metrics = metrics.assign(score=(metrics["competition_score"] / metrics["users"].where(metrics["users"] > 0)).round(6))
    metrics = metrics.sort_values(["score", "stage"], ascending=[False, True], na_position="last")
    return {r.stage: (r.users, r.score, n) for n, r in enumerate(metrics.itertuples(), 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_halves_match_sql(spark, scratch_dir, folder):
    d = os.path.join(data_root(), folder)
    got = sample_experiment(spark, d, scratch_dir).toPandas().set_index("stage")
    sides = {"sample": exported_views(f"{scratch_dir}/dataset", d), "full": duck_views(d)}
    for which, con in sides.items():
        want = placed(con.execute(LAYER_METRICS).df())
        assert set(want) == set(got.index) and len(got) == 14
        for stage, (users, score, place) in want.items():
            row = got.loc[stage]
            assert row[f"{which}_users"] == users
            assert row[f"{which}_score"] == pytest.approx(score, abs=1.1e-6, nan_ok=True)
            assert row[f"{which}_position"] == place
    written = read_submissions(spark, f"{scratch_dir}/runs")
    assert {r.run for r in written.select("run").distinct().collect()} <= {"layer_1.1", "layer_1.2", "layer_2", "layer_3"}
    assert folder == "odd" or (got["sample_users"] < got["full_users"]).all() and written.count() > 0
