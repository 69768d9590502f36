"""Reports and sketch estimates against exact counts."""

from __future__ import annotations

import pytest

from rankloom.plans import profiling
from tests.conftest import duck_views, scale_dir


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_approx_report_within_two_percent(spark, sf):
    d = scale_dir(sf)
    got = profiling.approx_dataset_report(spark, d).first().asDict()
    exact = duck_views(d).execute("""
        SELECT (SELECT count(DISTINCT user_id) FROM members) AS members,
               (SELECT count(DISTINCT user_id) FROM interactions) AS members_with_interactions,
               (SELECT count(DISTINCT item_id) FROM interactions) AS interacted_items,
               (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM interactions
                                      WHERE user_id IS NOT NULL AND item_id IS NOT NULL)) AS member_item_pairs
    """).df().iloc[0].to_dict()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v, (k, got[k], v)


def test_posting_reach_within_five_percent_everywhere(spark):
    d = scale_dir("0.1")
    got = profiling.approx_posting_reach(spark, d).toPandas().set_index("item_id")
    exact = duck_views(d).execute("""
        SELECT item_id, count(*) AS events, count(DISTINCT user_id) AS reach FROM interactions
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND interaction_type IN (1, 2, 3, 4)
        GROUP BY item_id""").df().set_index("item_id")
    assert len(got) == len(exact)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined["events"] == joined["events_exact"]).all()
    assert ((joined["reach"] - joined["reach_exact"]).abs() <= 0.05 * joined["reach_exact"]).all()


def test_activity_quantiles_rank_error(spark):
    d = scale_dir("0.1")
    rows = {r.quantile: r.value for r in profiling.approx_activity_quantiles(spark, d).collect()}
    counts = sorted(duck_views(d).execute("""
        SELECT count(*) AS n FROM interactions
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND interaction_type IN (1, 2, 3, 4)
        GROUP BY user_id""").df()["n"].tolist())
    total = len(counts)
    assert rows[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        v = rows[q]
        lo = sum(1 for c in counts if c < v) / total
        hi = sum(1 for c in counts if c <= v) / total
        assert lo - 0.01 <= q <= hi + 0.01, (q, v, lo, hi)


def test_dataset_report_counts(spark):
    d = scale_dir("0.01")
    got = profiling.dataset_report(spark, d).first().asDict()
    con = duck_views(d)
    one = lambda sql: con.execute(sql).fetchone()[0]
    assert got["members"] == one("SELECT count(DISTINCT user_id) FROM members")
    assert got["interactions"] == one("SELECT count(*) FROM interactions")
    assert got["active_postings"] == one("SELECT count(*) FROM postings WHERE active_during_test = '1'")
    assert got["members_with_interactions"] == one(
        "SELECT count(DISTINCT m.user_id) FROM members m JOIN interactions i USING (user_id)")
    assert got["test_items"] == one("""SELECT count(*) FROM (SELECT unnest(list_filter(string_split(items, ','),
        lambda x: x <> '')) FROM holdout)""")
    assert got["members_with_nothing"] == one("""SELECT count(*) FROM (SELECT DISTINCT user_id FROM members) m
        WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = m.user_id)
          AND NOT EXISTS (SELECT 1 FROM impressions p WHERE p.user_id = m.user_id
                          AND len(list_filter(string_split(p.items, ','), lambda x: x <> '')) > 0)""")
    assert got["active_ratio"] == pytest.approx(got["active_postings"] / got["postings"])


def test_validation_counts(spark):
    d = scale_dir("0.01")
    got = {(r.table, r.check): r.rows for r in profiling.validate_raw_tables(spark, d).collect()}
    con = duck_views(d)
    one = lambda sql: con.execute(sql).fetchone()[0]
    assert len(got) == 13
    assert got[("interactions", "repeat")] == one(
        "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions)) FROM interactions")
    assert got[("interactions", "bad_type")] == one(
        "SELECT count(*) FROM interactions WHERE interaction_type NOT IN (1, 2, 3, 4)")
    assert got[("submissions", "blank_member")] == one("SELECT count(*) FROM submissions WHERE user_id IS NULL")
    assert got[("members", "repeat")] == one(
        "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) FROM members")
