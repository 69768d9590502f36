"""Streaming jobs: restart without loss or double counting, and equality with the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from rankloom.plans import history
from rankloom.plans.sql_spec import STREAMING_POSTING_RESPONSE
from rankloom.streaming import jobs
from tests.conftest import duck_views, frames_equal, scale_dir


def split_copy(src_dir: str, table: str, parts: int, first: int) -> tuple[str, list]:
    """A data folder whose ``table`` is a folder of ``parts`` files, only the first ``first`` present.

    Returns the folder and the remaining parts to add later.
    """
    dst = tempfile.mkdtemp(prefix="rankloom-stream-")
    for name in sorted({"target_members", "postings", "members"} - {table}):
        pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")),
                       os.path.join(dst, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-data.num_rows // parts)
    chunks = [data.slice(i * step, step) for i in range(parts)]
    for i, chunk in enumerate(chunks[:first]):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    later = [(os.path.join(folder, f"part-{i:03d}.parquet"), c) for i, c in enumerate(chunks) if i >= first]
    return dst, later


def test_history_stream_survives_restart(spark):
    src = scale_dir("0.001")
    data_dir, later = split_copy(src, "interactions", parts=4, first=2)
    state = tempfile.mkdtemp(prefix="rankloom-state-")
    run = lambda: jobs.streaming_history_recommendations(spark, data_dir, state_dir=state, files_per_batch=1,
                                                         compact_every=2)
    run()
    for path, chunk in later:
        pq.write_table(chunk, path)
    # Resume with the same state (folding deltas every two batches), then run once more with nothing new.
    run()
    got = run()
    want = history.history_recommendations(spark, src).where("run = 'hist_interactions'").drop("run")
    frames_equal(got, want.toPandas(), ["user_id", "rank"], float_cols=["score"])


def test_weekly_activity_stream_matches_iso_weeks(spark):
    src = scale_dir("0.001")
    data_dir, later = split_copy(src, "interactions", parts=3, first=3)
    got = jobs.streaming_weekly_activity(spark, data_dir, state_dir=tempfile.mkdtemp(), files_per_batch=1)
    want = duck_views(src).execute("""
        SELECT user_id, CAST(isoyear(to_timestamp(ts)) AS INTEGER) AS iso_year,
               CAST(week(to_timestamp(ts)) AS INTEGER) AS iso_week, interaction_type,
               CAST(count(*) AS BIGINT) AS events
        FROM interactions
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
          AND interaction_type IN (1, 2, 3, 4)
        GROUP BY ALL""").df()
    frames_equal(got, want, ["user_id", "iso_year", "iso_week", "interaction_type"])


def test_posting_response_survives_restart_and_any_split(spark):
    src = scale_dir("0.001")
    data_dir, later = split_copy(src, "interactions", parts=5, first=2)
    shown = pq.read_table(os.path.join(src, "impressions.parquet"))
    pq.write_table(shown, os.path.join(data_dir, "impressions.parquet"))
    state = tempfile.mkdtemp(prefix="rankloom-state-")
    run = lambda: jobs.streaming_posting_response(spark, data_dir, state_dir=state, files_per_batch=1, compact_every=2)
    run()
    for path, chunk in later:
        pq.write_table(chunk, path)
    # The first file arrives once more under another name: repeated rows change nothing.
    folder = os.path.join(data_dir, "interactions.parquet")
    pq.write_table(pq.read_table(os.path.join(folder, "part-000.parquet")), os.path.join(folder, "part-again.parquet"))
    run()
    got = run()
    want = duck_views(src).execute(STREAMING_POSTING_RESPONSE).df()
    assert (want["responded"] > 0).any() and (want["unprompted"] > 0).any() and (want["shown"] == 0).any()
    frames_equal(got, want, ["item_id", "iso_year", "iso_week"], float_cols=["rate"])


def test_run_upsert_ignores_arrival_order(spark):
    from rankloom.plans import loading
    src = scale_dir("0.001")
    data_dir, later = split_copy(src, "submissions", parts=5, first=5)
    got = jobs.incremental_run_upsert(spark, data_dir, state_dir=tempfile.mkdtemp(), files_per_batch=2)
    want = loading.load_runs(spark, src).toPandas()
    frames_equal(got, want, ["run", "user_id", "rank"])


def test_profile_upsert_equals_batch_load(spark):
    from rankloom.plans import loading
    src = scale_dir("0.001")
    data_dir, _ = split_copy(src, "members", parts=3, first=3)
    got = jobs.incremental_profile_upsert(spark, data_dir, state_dir=tempfile.mkdtemp(), files_per_batch=1)
    want = loading.load_member_profiles(spark, src).toPandas()
    frames_equal(got, want, ["user_id"])


def test_compaction_survives_a_crash_while_it_is_written(spark, scratch_dir):
    from pyspark.sql import types as T

    from rankloom.streaming.batchlog import CompactedLog
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    log = CompactedLog(spark, scratch_dir, schema, ["k"], "n", every=2)
    batch = spark.createDataFrame([(k, 1) for k in range(40)], schema).repartition(4)
    for i in range(3):
        log.write(batch, i)
    folder = os.path.join(scratch_dir, "compacted", "batch_id=2")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    os.remove(os.path.join(folder, parts[0]))
    os.remove(os.path.join(folder, "_SUCCESS"))
    total = lambda: log.read().agg({"n": "sum"}).first()[0]
    assert total() == 120  # an unfinished compaction is passed over
    log.write(batch, 2)
    assert total() == 120


def test_a_large_log_is_summed_in_parts_that_do_not_grow(spark, scratch_dir, monkeypatch):
    from rankloom.operators import fusion
    from rankloom.streaming.batchlog import CompactedLog
    monkeypatch.setattr(fusion, "MOST_ENTRIES", 10)
    log = CompactedLog(spark, scratch_dir, spark.range(0).selectExpr("id AS k", "id AS n").schema, ["k"], "n")
    for batch in range(2):
        log.write(spark.range(500).selectExpr("id AS k", "id AS n"), batch)
    summed = log.read()
    assert summed.rdd.getNumPartitions() == 100
    assert {r.k: r.n for r in summed.collect()} == {k: 2 * k for k in range(500)}
