"""History runs and the flagship fusion, checked against DuckDB SQL."""

from __future__ import annotations

from rankloom.plans import history
from rankloom.plans.sql_spec import FLAGSHIP_RECOMMENDATIONS, HISTORY_RECOMMENDATIONS
from tests.conftest import duck_views, frames_equal, scale_dir


def test_history_runs_match_sql(spark):
    d = scale_dir("0.01")
    got = history.history_recommendations(spark, d)
    want = duck_views(d).execute(HISTORY_RECOMMENDATIONS).df()
    frames_equal(got, want, ["run", "user_id", "rank"], float_cols=["score"])


def test_flagship_matches_sql(spark):
    d = scale_dir("0.01")
    got = history.flagship_recommendations(spark, d)
    want = duck_views(d).execute(FLAGSHIP_RECOMMENDATIONS).df()
    frames_equal(got, want, ["user_id", "rank"], float_cols=["score"])


def test_flagship_ranks_have_no_gaps(spark):
    d = scale_dir("0.001")
    pdf = history.flagship_recommendations(spark, d).toPandas()
    for _, g in pdf.groupby("user_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert g["item_id"].is_unique
        assert len(g) <= 30
        assert list(g.sort_values("rank")["score"]) == sorted(g["score"], reverse=True)


def test_history_written_as_submission_files(spark, scratch_dir):
    from rankloom.sources.runs import ranked_runs, read_submissions
    d = scale_dir("0.001")
    result = history.history_recommendations(spark, d, out_dir=scratch_dir)
    back = ranked_runs(read_submissions(spark, scratch_dir))
    a = result.select("run", "user_id", "item_id", "rank").toPandas().sort_values(["run", "user_id", "rank"])
    b = back.toPandas().sort_values(["run", "user_id", "rank"])
    assert a.reset_index(drop=True).equals(b[a.columns].reset_index(drop=True))


def test_member_activity_counts_valid_rows(spark):
    d = scale_dir("0.01")
    got = history.member_activity(spark, d)
    want = duck_views(d).execute("""
        WITH m AS (SELECT DISTINCT user_id FROM members WHERE user_id IS NOT NULL)
        SELECT m.user_id, CAST(count(i.user_id) AS BIGINT) AS interactions FROM m
        LEFT JOIN interactions i ON i.user_id = m.user_id AND i.item_id IS NOT NULL
             AND i.ts IS NOT NULL AND i.interaction_type IN (1, 2, 3, 4)
        GROUP BY m.user_id""").df()
    frames_equal(got, want, ["user_id"])
