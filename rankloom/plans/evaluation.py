"""Evaluation jobs: score submitted runs against the cleaned held-out truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.operators.fusion import colocate
from rankloom.operators.metrics import METRIC_COLUMNS, per_user_metrics, summarize
from rankloom.plans.inputs import Inputs
from rankloom.session import job_folder, materialize
from rankloom.sources.runs import run_members

SUMMARY_COLUMNS = ["recall", "user_success", "map2", "map5", "map10", "map20", "ndcg"]
LEDGER_COLUMNS = ["name", "ndcg", "competition_score", "map10", "map2", "map20", "map5", "recall",
                  "user_success"]


def _run_names(runs: DataFrame) -> DataFrame:
    return runs.select("run").distinct()


def per_user_metric_table(spark: SparkSession, data_dir: str, cutoff: int = 30) -> DataFrame:
    """Precision, recall, success, AP, DCG, NDCG and challenge points per run and member with truth."""
    inputs = Inputs(spark, data_dir)
    return per_user_metrics(inputs.learner_runs, inputs.truth, ["run"], cutoff).select(
        "run", "user_id", *METRIC_COLUMNS)


def run_summary(runs: DataFrame, truth: DataFrame, cutoff: int = 30) -> DataFrame:
    """Mean metrics, challenge total and members of each run."""
    per_user = per_user_metrics(runs, truth, ["run"], cutoff)
    members = run_members(runs).groupBy("run").agg(F.count(F.lit(1)).alias("members"))
    return summarize(per_user, members, ["run"]).withColumn(
        "users_without_truth", (F.col("members") - F.col("users")).cast("bigint"))


def _summary(inputs: Inputs, cutoff: int = 30) -> DataFrame:
    return run_summary(inputs.learner_runs, inputs.truth, cutoff)


def metric_summary(spark: SparkSession, data_dir: str, cutoff: int = 30) -> DataFrame:
    """Mean metrics of each run over its members with truth, and how many members had none."""
    s = _summary(Inputs(spark, data_dir), cutoff)
    return s.select("run", "users", "users_without_truth", *SUMMARY_COLUMNS)


def challenge_score(spark: SparkSession, data_dir: str, cutoff: int = 30) -> DataFrame:
    """Total challenge points of each run over its members with truth (0 when none has truth)."""
    s = _summary(Inputs(spark, data_dir), cutoff)
    return s.select("run", "competition_score")


def evaluate_runs_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every run's metrics into the results ledger by name.

    Ledger rows whose name matches a run (repeated names included) are
    replaced by that run's single new entry; the others stay unchanged. The
    merged ledger is also written as CSV sorted by recall, to ``out_dir`` or a
    fresh folder under the shared checkpoint folder.
    """
    inputs = Inputs(spark, data_dir)
    fresh = _summary(inputs).select(F.col("run").alias("name"), *[c for c in LEDGER_COLUMNS if c != "name"])
    merged = materialize(upsert_ledger(inputs.raw("results_ledger"), fresh))
    (merged.orderBy(F.col("recall").desc(), F.col("name")).coalesce(1).write.mode("overwrite")
     .option("header", True).csv(f"{out_dir or job_folder(spark, 'leaderboard')}/results_ledger"))
    return merged


def upsert_ledger(ledger: DataFrame, fresh: DataFrame) -> DataFrame:
    """Ledger rows whose name has no fresh entry, plus the fresh entries (one per name).

    Upserting the same entries into the result again gives the same rows.
    """
    kept = ledger.select(*LEDGER_COLUMNS).join(fresh.select("name"), "name", "left_anti")
    return kept.unionByName(fresh.select(*LEDGER_COLUMNS))


def perfect_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truth scored against itself: the best metrics any run could reach."""
    inputs = Inputs(spark, data_dir)
    truth = inputs.truth
    ideal = truth.select(F.lit("truth").alias("run"), "user_id", "item_id",
                         F.row_number().over(Window.partitionBy("user_id").orderBy("item_id"))
                         .cast("int").alias("rank"))
    per_user = per_user_metrics(ideal, truth, ["run"])
    s = summarize(per_user, spark.range(1).select(F.lit("truth").alias("run")), ["run"])
    return s.select("users", *SUMMARY_COLUMNS, "competition_score")


def compare_runs(spark: SparkSession, data_dir: str, run_a: str = "cf_user_knn", run_b: str = "cf_item_knn",
                 out_dir: str | None = None) -> DataFrame:
    """Per member of either run: entries of ``run_a`` and how many of them ``run_b`` also lists.

    Repeats in ``run_a`` are counted. One extra row with NULL ``user_id`` holds
    the totals. The table is also written sorted by overlap, to ``out_dir`` or
    a fresh folder under the shared checkpoint folder.
    """
    inputs = Inputs(spark, data_dir)
    a = inputs.run(run_a)
    b = inputs.run(run_b)
    members = a.select("user_id").unionByName(b.select("user_id")).distinct()
    b_items = b.where(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    a_entries = a.where(F.col("item_id").isNotNull()).select("user_id", "item_id")
    shared = a_entries.join(b_items, ["user_id", "item_id"], "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("overlap"))
    lengths = a_entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("length"))
    per_member = (members.join(lengths, "user_id", "left").join(shared, "user_id", "left")
                  .select("user_id", F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
                          F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap")))
    total = per_member.agg(F.sum("length").alias("length"), F.sum("overlap").alias("overlap")).select(
        F.lit(None).cast("bigint").alias("user_id"), F.coalesce("length", F.lit(0)).cast("bigint")
        .alias("length"), F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap"))
    result = materialize(per_member.unionByName(total))
    (result.orderBy(F.col("overlap").desc(), F.col("user_id").asc_nulls_first())
     .write.mode("overwrite").option("header", True).option("sep", "\t")
     .csv(f"{out_dir or job_folder(spark, 'comparison')}/compare_runs"))
    return result


def _run_pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered pair of different runs that meet under ``keys``, as ``a, b`` with the columns of ``rows``.

    A group has one row per run, so it never holds more than there are runs.
    """
    rest = [c for c in rows.columns if c not in keys]
    groups = rows.groupBy(*keys).agg(F.collect_list(F.struct(*rest)).alias("a")).withColumn("b", F.col("a"))
    return groups.select(F.explode("a").alias("a"), "b").select("a", F.explode("b").alias("b")).where("a.run != b.run")


def run_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ordered pair of submitted runs, how many entries of the first the second lists for the same member.

    Only members with a list in both runs count, empty lists included. A low
    ``share`` means that the pair brings diversity to an ensemble.
    """
    # Dealt by member once, all that follows stays local until the sums over pairs of runs.
    lists = colocate(materialize(Inputs(spark, data_dir).learner_runs))
    sizes = lists.groupBy("user_id", "run").agg(F.count("item_id").alias("n"))
    items = lists.where("item_id IS NOT NULL").groupBy("user_id", "item_id", "run").agg(F.count(F.lit(1)).alias("n"))
    names = [F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")]
    shared = _run_pairs(sizes, ["user_id"]).groupBy(*names).agg(F.count(F.lit(1)).alias("members"), F.sum("a.n").alias("entries"))
    both = _run_pairs(items, ["user_id", "item_id"]).groupBy(*names).agg(F.sum("a.n").alias("overlap"))
    runs = sizes.select("run").distinct()
    pairs = runs.select(F.col("run").alias("run_a")).crossJoin(F.broadcast(runs.select(F.col("run").alias("run_b")))).where("run_a != run_b")
    zero = F.lit(0).cast("bigint")
    found = pairs.join(shared, ["run_a", "run_b"], "left").join(both, ["run_a", "run_b"], "left").select(
        "run_a", "run_b", *[F.coalesce(c, zero).alias(c) for c in ("members", "entries", "overlap")])
    return found.withColumn("share", F.try_divide(F.col("overlap").cast("double"), F.col("entries")))


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each submitted run: rows, blank members, members, entries, list sizes, truth coverage."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.raw("submissions")
    counts = raw.groupBy("run").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(F.col("user_id").isNull()).alias("blank_rows"))
    lists = inputs.learner_runs.groupBy("run", "user_id").agg(F.count("item_id").alias("len"))
    truth_users = inputs.truth.select("user_id").distinct().withColumn("has_truth", F.lit(1))
    per_run = (lists.join(truth_users, "user_id", "left").groupBy("run").agg(
        F.count(F.lit(1)).alias("users"), F.sum("len").alias("entries"),
        F.count_if(F.col("len") == 0).alias("empty_lists"), F.max("len").cast("int").alias("longest"),
        F.count("has_truth").alias("users_with_truth")))
    out = counts.join(per_run, "run", "left")
    return out.select("run", F.col("rows").cast("bigint"), F.col("blank_rows").cast("bigint"),
                      F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                      F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                      F.coalesce("empty_lists", F.lit(0)).cast("bigint").alias("empty_lists"),
                      "longest",
                      F.coalesce("users_with_truth", F.lit(0)).cast("bigint").alias("users_with_truth"))


def cold_flags(inputs: Inputs) -> DataFrame:
    """``user_id, cold`` for every distinct held-out member: cold when no interaction row exists."""
    holdout = inputs.raw("holdout").select("user_id").where(F.col("user_id").isNotNull()).distinct()
    acted = (inputs.raw("interactions").select("user_id").where(F.col("user_id").isNotNull())
             .distinct().withColumn("acted", F.lit(True)))
    return holdout.join(acted, "user_id", "left").select(
        "user_id", F.col("acted").isNull().alias("cold"))


def cold_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each held-out member cold (never interacted, of any type) or warm."""
    return cold_flags(Inputs(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each run on cold-start against warm members with truth."""
    inputs = Inputs(spark, data_dir)
    per_user = per_user_metrics(inputs.learner_runs, inputs.truth, ["run"])
    seg = per_user.join(cold_flags(inputs), "user_id", "left").withColumn(
        "segment", F.when(F.col("cold"), F.lit("cold")).otherwise(F.lit("warm")))
    return seg.groupBy("run", "segment").agg(
        F.count(F.lit(1)).alias("users"), F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg"),
        F.sum("challenge").alias("competition_score")).select(
        "run", "segment", F.col("users").cast("bigint"), "recall", "ndcg",
        F.col("competition_score").cast("double"))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue coverage of each submitted run.

    Per run: members, entries, distinct items, distinct active items, the
    share of the active postings it recommends anywhere (``catalog_coverage``)
    and the share of its entries that name inactive or unknown postings. A
    run can score well while recommending a handful of popular postings to
    everyone; coverage shows that.
    """
    inputs = Inputs(spark, data_dir)
    runs = inputs.learner_runs
    active = inputs.active
    entries = (runs.where(F.col("item_id").isNotNull())
               .join(active.withColumn("active", F.lit(True)), "item_id", "left"))
    per_run = entries.groupBy("run").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_distinct(F.when(F.col("active"), F.col("item_id"))).alias("active_items"),
        F.count_if(F.col("active").isNull()).alias("inactive_entries"))
    members = run_members(runs).groupBy("run").agg(F.count(F.lit(1)).alias("users"))
    # One number: the size of the active catalogue.
    n_active = active.count()
    totals = per_run.join(members, "run", "right").withColumn("n_active", F.lit(n_active))
    return totals.select(
        "run", F.col("users").cast("bigint"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"),
        F.coalesce("active_items", F.lit(0)).cast("bigint").alias("active_items"),
        F.try_divide(F.coalesce("active_items", F.lit(0)).cast("double"), F.col("n_active").cast("double"))
        .alias("catalog_coverage"),
        F.try_divide(F.col("inactive_entries").cast("double"), F.col("entries").cast("double"))
        .alias("inactive_entry_share"))
