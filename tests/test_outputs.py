"""Files the jobs write, and the laws they promise about them."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from rankloom.plans import dataset, evaluation, loading, profiling
from tests.conftest import scale_dir


def test_interactions_valid_plus_quarantine_is_input(spark, scratch_dir):
    d = scale_dir("0.01")
    valid = loading.load_interactions(spark, d, out_dir=scratch_dir)
    written = spark.read.parquet(f"{scratch_dir}/interactions").count()
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine/interactions")
    raw = spark.read.parquet(f"{d}/interactions.parquet").count()
    assert written == valid.count()
    assert written + quarantined.count() == raw
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"missing", "bad_type"}


def test_clean_truth_file(spark, scratch_dir):
    d = scale_dir("0.01")
    cleaned = dataset.clean_ground_truth(spark, d, out_dir=scratch_dir)
    files = sorted(glob.glob(f"{scratch_dir}/clean_truth/part-*"))
    lines = [ln for f in files for ln in open(f).read().splitlines()]
    assert lines[0] == "user_id\titems"
    body = [ln for ln in lines if ln != "user_id\titems"]
    assert len(body) == cleaned.count()
    ids = [int(ln.split("\t")[0]) for ln in body]
    assert ids == sorted(ids)
    assert '"' not in "".join(body)


def test_compare_runs_file_sorted_by_overlap(spark, scratch_dir):
    d = scale_dir("0.01")
    result = evaluation.compare_runs(spark, d, out_dir=scratch_dir)
    total = result.where(F.col("user_id").isNull()).first()
    sums = result.where(F.col("user_id").isNotNull()).agg(F.sum("length"), F.sum("overlap")).first()
    assert (total.length, total.overlap) == (sums[0], sums[1])
    files = sorted(glob.glob(f"{scratch_dir}/compare_runs/part-*"))
    rows = [ln.split("\t") for f in files for ln in open(f).read().splitlines()[1:]]
    overlaps = [int(r[2]) for r in rows]
    assert overlaps == sorted(overlaps, reverse=True)


def test_ledger_upsert_is_idempotent(spark):
    d = scale_dir("0.01")
    merged = evaluation.evaluate_runs_leaderboard(spark, d)
    fresh = merged.join(spark.read.parquet(f"{d}/submissions.parquet").select(F.col("run").alias("name"))
                        .distinct(), "name", "left_semi")
    again = evaluation.upsert_ledger(merged, fresh)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(again) == key(merged)
    names = [r.name for r in merged.collect()]
    runs = {r.run for r in spark.read.parquet(f"{d}/submissions.parquet").select("run").distinct().collect()}
    for run in runs:
        assert names.count(run) == 1


def test_validation_report_written(spark, scratch_dir):
    d = scale_dir("0.01")
    report = profiling.validate_raw_tables(spark, d, out_dir=scratch_dir)
    back = spark.read.option("header", True).csv(f"{scratch_dir}/validation_report")
    assert back.count() == report.count() == 13


def test_sample_exports(spark, scratch_dir):
    d = scale_dir("0.01")
    counts = {r.export: r.rows for r in dataset.build_sample_dataset(spark, d, out_dir=scratch_dir).collect()}
    assert set(counts) == {"test_set", "user_profile", "items", "interactions", "impressions"}
    assert counts["test_set"] == dataset.sample_test_users(spark, d).count()
    assert counts["items"] == dataset.sample_postings(spark, d).count()
    for name in counts:
        head = open(sorted(glob.glob(os.path.join(scratch_dir, name, "part-*")))[0]).readline()
        assert "\t" in head or name == "test_set"


def test_stack_writes_every_layer(spark, scratch_dir):
    from rankloom.plans import stacks
    from rankloom.sources.runs import ranked_runs, read_submissions
    d = scale_dir("0.001")
    top = stacks.layered_linear_ensemble(spark, d, out_dir=scratch_dir)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/run=*"))
    assert folders == ["run=layer_1.1", "run=layer_1.2", "run=layer_2", "run=layer_3"]
    back = ranked_runs(read_submissions(spark, scratch_dir)).where(F.col("run") == "layer_3")
    key = lambda df: sorted((r.user_id, r.item_id, r.rank) for r in df.collect())
    assert key(back) == key(top)


def test_exported_texts_keep_their_white_space(spark, scratch_dir):
    from rankloom.sources.rawfiles import write_lines
    write_lines(spark.createDataFrame([(1, " de"), (2, "at "), (3, "")], "id long, country string").coalesce(1), f"{scratch_dir}/t")
    lines = "".join(open(f"{scratch_dir}/t/{f}").read() for f in os.listdir(f"{scratch_dir}/t") if f.startswith("part-"))
    assert lines == "id\tcountry\n1\t de\n2\tat \n3\t\n"
