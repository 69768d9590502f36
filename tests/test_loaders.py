"""Readers on small hand-built rows, including the awkward ones (all rows are made up for the test)."""

from __future__ import annotations

from rankloom.sources import events, runs, truth


def lists(df, key=("run", "user_id")):
    out = {}
    for r in df.orderBy(*key, "rank").collect():
        k = tuple(r[c] for c in key)
        out.setdefault(k, [])
        if r.item_id is not None:
            out[k].append((r.item_id, r.rank))
    return out


def test_ranked_runs_edges(spark):
    raw = spark.createDataFrame([
        ("a", 1, "10,,20,"),          # empty tokens take no rank
        ("a", 2, ""),                 # empty list stays as one NULL row
        ("a", None, "5,6"),           # blank member skipped
        ("a", 3, "7,7,8"),            # repeats keep their own ranks
        ("a", 3, "7,7,8"),            # whole-row repeat counts once
        ("a", 4, "9"), ("a", 4, "1"),  # several texts: byte-wise first ("1") wins
        ("b", 5, ",".join(str(i) for i in range(100, 151))),  # 51 items kept whole
    ], "run string, user_id bigint, recommended_items string")
    got = lists(runs.ranked_runs(raw))
    assert got[("a", 1)] == [(10, 1), (20, 2)]
    assert got[("a", 2)] == []
    assert got[("a", 3)] == [(7, 1), (7, 2), (8, 3)]
    assert got[("a", 4)] == [(1, 1)]
    assert len(got[("b", 5)]) == 51
    assert ("a", None) not in got


def test_submission_round_trip(spark, scratch_dir):
    raw = spark.createDataFrame([("a", 1, "10,20"), ("a", 2, ""), ("b", 1, "3,3,4")],
                                "run string, user_id bigint, recommended_items string")
    first = runs.ranked_runs(raw)
    runs.write_submissions(first, scratch_dir)
    back = runs.ranked_runs(runs.read_submissions(spark, scratch_dir))
    assert lists(first) == lists(back)
    text = open(next(p for p in __import__("glob").glob(f"{scratch_dir}/run=a/*.csv"))).read()
    assert text.startswith("user_id\trecommended_items\n")
    assert '""' not in text


def test_scored_runs_quarantine_bad_tokens(spark):
    raw = spark.createDataFrame([
        ("x", 1, "10 0.5,20 1e-05"), ("x", 2, ""), ("x", 3, "10 0.5,oops"), ("x", None, "1 1")],
        "run string, user_id bigint, scored_items string")
    got = {(r.user_id, r.position): (r.item_id, r.score) for r in runs.scored_runs(raw).collect()}
    assert got == {(1, 1): (10, 0.5), (1, 2): (20, 1e-05), (2, None): (None, None)}
    bad = runs.scored_run_quarantine(raw).collect()
    assert [(b.key, b.reason) for b in bad] == [("x|3", "bad_token")]


def test_interactions_split_into_valid_and_quarantine(spark):
    raw = spark.createDataFrame([
        (1, 10, 1, 100), (1, 10, 1, 100), (1, 11, 4, 100), (1, 12, None, 100),
        (1, 13, 5, 100), (1, 14, 2, None)], "user_id bigint, item_id bigint, interaction_type int, ts bigint")
    valid = events.valid_interactions(raw)
    bad = events.interaction_quarantine(raw)
    assert valid.count() == 3
    assert sorted(r.reason for r in bad.collect()) == ["bad_type", "missing", "missing"]
    assert valid.count() + bad.count() == raw.count()
    assert events.positive_interactions(raw).count() == 2


def test_impressions_positions_and_quarantine(spark):
    raw = spark.createDataFrame([
        (1, 2026, 30, "5,,6,5"), (1, 2026, 30, "5,,6,5"), (2, 2026, 31, ""), (3, 2026, 31, "7,x")],
        "user_id bigint, year int, week int, items string")
    shown = [(r.user_id, r.position, r.item_id) for r in events.shown_items(raw).collect()]
    assert sorted(shown) == sorted([(1, 1, 5), (1, 2, 6), (1, 3, 5)] * 2)
    reasons = {r.key: r.reason for r in events.impression_quarantine(raw).collect()}
    assert reasons == {"2|2026|31": "empty_list", "3|2026|31": "bad_token"}


MEMBER_COLS = ("user_id bigint, jobroles string, career_level string, discipline_id string, industry_id string, "
               "country string, region string, experience_n_entries_class string, "
               "experience_years_experience string, experience_years_in_current string, edu_degree string, "
               "edu_fieldofstudies string")


POSTING_COLS = ("item_id bigint, title string, career_level string, discipline_id string, industry_id string, "
                "country string, region string, latitude string, longitude string, employment string, "
                "tags string, ts string, active_during_test string")


def test_clean_truth_keeps_order_repeats_and_emptied_members(spark):
    holdout = spark.createDataFrame([(1, "30,10,99,10,"), (2, "99"), (3, "")], "user_id bigint, items string")
    active = spark.createDataFrame([(10,), (30,)], "item_id bigint")
    got = {r.user_id: (r["items"], r.before, r.after, r.removed)
           for r in truth.clean_truth_lists(holdout, active).collect()}
    assert got == {1: ([30, 10, 10], 4, 3, 1), 2: ([], 1, 0, 1), 3: ([], 0, 0, 0)}
    pairs = sorted((r.user_id, r.item_id) for r in truth.clean_truth_pairs(holdout, active).collect())
    assert pairs == [(1, 10), (1, 30)]


def test_submission_writes_replace_only_their_runs(spark, scratch_dir):
    a = runs.ranked_runs(spark.createDataFrame([("a", 1, "1,2")], "run string, user_id bigint, recommended_items string"))
    b = runs.ranked_runs(spark.createDataFrame([("b", 1, "3")], "run string, user_id bigint, recommended_items string"))
    runs.write_submissions(a, scratch_dir)
    runs.write_submissions(b, scratch_dir)
    runs.write_submissions(a, scratch_dir)  # written again, as after a retry
    back = lists(runs.ranked_runs(runs.read_submissions(spark, scratch_dir)))
    assert back == {("a", 1): [(1, 1), (2, 2)], ("b", 1): [(3, 1)]}
