"""Profiling jobs: dataset report, raw-table validation and fast estimates.

Every figure is an aggregate over the whole tables. Reports with many
figures are built as ``(metric, value)`` rows, one small aggregate each,
and turned into one row by a final aggregate over those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.tokens import nonempty_tokens
from rankloom.plans.inputs import Inputs
from rankloom.session import job_folder, materialize
from rankloom.sources import events, profiles

REPORT_COUNTS = ["members", "postings", "test_users", "test_users_in_members", "interactions",
                 "members_with_interactions", "test_users_with_interactions", "interacted_postings",
                 "test_items", "distinct_test_items", "test_items_in_postings", "active_postings",
                 "active_interactions", "members_without_interactions", "members_without_impressions",
                 "members_with_nothing", "test_users_with_nothing"]

# Size (log2 of the number of registers) of the HyperLogLog sketches.
# A sketch keeps an exact list of hashed ids until it grows, so small sets
# are counted almost exactly; past that its relative standard error is
# about 1.04 / sqrt(2^lg_k): 0.4% at 16 for the report (2% bound) and 0.8%
# at 14 for per-posting reach (5% bound), where one sketch per posting
# must stay small. Sketches are binary values, so partial sketches merge
# across partitions, and could be stored and merged across days.
REPORT_LG_K = 16
REACH_LG_K = 14


def _distinct_estimate(col, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def _ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()


def _figure(name: str, value: Column, source: DataFrame) -> DataFrame:
    return source.agg(value.cast("double").alias("value")).select(F.lit(name).alias("metric"), "value")


def _pivot(figures: list[DataFrame], names: list[str]) -> DataFrame:
    rows = figures[0]
    for f in figures[1:]:
        rows = rows.unionByName(f)
    return rows.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])


def dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table sizes, key coverage, activity and active-posting ratios of the whole data set."""
    return report(Inputs(spark, data_dir))


def report(inputs: Inputs) -> DataFrame:
    """The figures of :func:`dataset_report` for any tables."""
    members = _ids(inputs.raw("members"), "user_id").withColumnRenamed("id", "user_id")
    postings = _ids(inputs.raw("postings"), "item_id").withColumnRenamed("id", "item_id")
    holdout = inputs.raw("holdout")
    test_users = _ids(holdout, "user_id").withColumnRenamed("id", "user_id")
    inter = inputs.raw("interactions")
    acting = _ids(inter, "user_id").withColumnRenamed("id", "user_id").withColumn("acted", F.lit(True))
    shown_to = (_ids(inputs.raw("impressions"), "user_id")
                .withColumnRenamed("id", "user_id").withColumn("shown", F.lit(True)))
    tokens = holdout.select(F.explode(nonempty_tokens(F.col("items"))).alias("t"))
    test_items = tokens.select(F.col("t").try_cast("bigint").alias("item_id"))
    distinct_test_items = test_items.where(F.col("item_id").isNotNull()).distinct()
    member_flags = members.join(acting, "user_id", "left").join(shown_to, "user_id", "left")
    test_flags = (test_users.join(members.withColumn("member", F.lit(True)), "user_id", "left")
                  .join(acting, "user_id", "left").join(shown_to, "user_id", "left"))
    acted_items = _ids(inter, "item_id").withColumnRenamed("id", "item_id")
    active = inputs.active
    one = F.count(F.lit(1))
    figures = [
        _figure("members", one, members),
        _figure("postings", one, postings),
        _figure("test_users", one, test_flags),
        _figure("test_users_in_members", F.count("member"), test_flags),
        _figure("interactions", one, inter),
        _figure("members_with_interactions", F.count("acted"), member_flags),
        _figure("test_users_with_interactions", F.count("acted"), test_flags),
        _figure("interacted_postings", one, postings.join(acted_items, "item_id", "left_semi")),
        _figure("test_items", one, tokens),
        _figure("distinct_test_items", one, distinct_test_items),
        _figure("test_items_in_postings", one, distinct_test_items.join(postings, "item_id", "left_semi")),
        _figure("active_postings", one, active),
        _figure("active_interactions", one, inter.join(active, "item_id", "left_semi")),
        _figure("members_without_interactions", F.count_if(F.col("acted").isNull()), member_flags),
        _figure("members_without_impressions", F.count_if(F.col("shown").isNull()), member_flags),
        _figure("members_with_nothing", F.count_if(F.col("acted").isNull() & F.col("shown").isNull()),
                member_flags),
        _figure("test_users_with_nothing", F.count_if(F.col("acted").isNull() & F.col("shown").isNull()),
                test_flags),
    ]
    row = _pivot(figures, REPORT_COUNTS)
    return row.select(
        *[F.col(c).cast("bigint").alias(c) for c in REPORT_COUNTS[:12]],
        F.try_divide(F.col("active_postings"), F.col("postings")).alias("active_ratio"),
        *[F.col(c).cast("bigint").alias(c) for c in REPORT_COUNTS[12:]],
        F.try_divide(F.col("interactions"), F.col("members")).alias("interactions_per_member"),
        F.try_divide(F.col("test_items"), F.col("test_users")).alias("test_items_per_user"),
    )


def _check(table: str, check: str, value: Column, source: DataFrame) -> DataFrame:
    return source.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit(table).alias("table"), F.lit(check).alias("check"), "rows")


def _repeats(df: DataFrame) -> DataFrame:
    """Rows that are extra copies: a row present k times adds k - 1."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))


def validate_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of each raw table failing each data check (zero counts included).

    A row counts under every check it fails. The counts are also written as a
    CSV validation report, to ``out_dir`` or a fresh folder under the shared
    checkpoint folder.
    """
    inputs = Inputs(spark, data_dir)
    members = inputs.raw("members")
    postings = inputs.raw("postings")
    inter = inputs.raw("interactions")
    imps = inputs.raw("impressions")
    subs = inputs.raw("submissions")
    hold = inputs.raw("holdout")
    member_ids = _ids(members, "user_id").withColumnRenamed("id", "user_id")
    posting_ids = _ids(postings, "item_id").withColumnRenamed("id", "item_id")
    problem = events.interaction_problem(inter)
    no_token = F.size(nonempty_tokens(F.col("items"))) == 0
    one = F.count(F.lit(1))
    checks = [
        _check("members", "repeat", F.sum(F.col("k") - 1), _repeats(members)),
        _check("members", "unparsable", one, profiles.member_quarantine(members)),
        _check("postings", "unparsable", one, profiles.posting_quarantine(postings)),
        _check("interactions", "repeat", F.sum(F.col("k") - 1), _repeats(inter)),
        _check("interactions", "missing", F.count_if(problem == "missing"), inter),
        _check("interactions", "bad_type", F.count_if(F.col("interaction_type").isNotNull()
                                                      & ~F.col("interaction_type").isin(events.KNOWN_TYPES)),
               inter),
        _check("interactions", "unknown_member", one,
               inter.join(member_ids, "user_id", "left_anti")),
        _check("interactions", "unknown_posting", one,
               inter.join(posting_ids, "item_id", "left_anti")),
        _check("impressions", "repeat", F.sum(F.col("k") - 1), _repeats(imps)),
        _check("impressions", "empty_list", F.count_if(no_token), imps),
        _check("submissions", "repeat", F.sum(F.col("k") - 1), _repeats(subs)),
        _check("submissions", "blank_member", F.count_if(F.col("user_id").isNull()), subs),
        _check("holdout", "empty_list", F.count_if(no_token), hold),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    out = materialize(out)
    (out.coalesce(1).write.mode("overwrite").option("header", True)
     .csv(f"{out_dir or job_folder(spark, 'validation')}/validation_report"))
    return out


def approx_dataset_report(spark: SparkSession, data_dir: str, lg_k: int = REPORT_LG_K) -> DataFrame:
    """Sketch-based distinct counts of the report, each within 2% of the exact count.

    Each table is scanned once with its sketches side by side in one
    aggregate; sketches merge across partitions without shuffling ids.
    """
    inputs = Inputs(spark, data_dir)
    inter = inputs.raw("interactions")
    shown = events.shown_items(inputs.raw("impressions"))
    pair = F.when(F.col("user_id").isNotNull() & F.col("item_id").isNotNull(),
                  F.xxhash64("user_id", "item_id"))
    members = inputs.raw("members").agg(_distinct_estimate(F.col("user_id"), lg_k).alias("members"))
    acts = inter.agg(_distinct_estimate(F.col("user_id"), lg_k).alias("members_with_interactions"),
                     _distinct_estimate(F.col("item_id"), lg_k).alias("interacted_items"),
                     _distinct_estimate(pair, lg_k).alias("member_item_pairs"))
    shows = shown.agg(_distinct_estimate(F.col("item_id"), lg_k).alias("shown_items"))
    rows = (members.select(F.lit("members").alias("metric"), F.col("members").alias("value"))
            .unionByName(acts.select(F.explode(F.create_map(
                F.lit("members_with_interactions"), F.col("members_with_interactions"),
                F.lit("interacted_items"), F.col("interacted_items"),
                F.lit("member_item_pairs"), F.col("member_item_pairs"))).alias("metric", "value")))
            .unionByName(shows.select(F.lit("shown_items").alias("metric"), F.col("shown_items").alias("value"))))
    names = ["members", "members_with_interactions", "interacted_items", "shown_items", "member_item_pairs"]
    return rows.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).cast("double").alias(n)
                      for n in names])


def approx_posting_reach(spark: SparkSession, data_dir: str, lg_k: int = REACH_LG_K) -> DataFrame:
    """Exact valid events per posting beside a sketch estimate of its distinct members.

    One partial-then-final aggregate: map tasks build per-posting sketches,
    so only sketches (not member ids) cross the shuffle, whatever the skew.
    """
    valid = Inputs(spark, data_dir).interactions
    return valid.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("events"),
        _distinct_estimate(F.col("user_id"), lg_k).alias("reach"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str,
                              quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                              accuracy: int = 10000) -> DataFrame:
    """Quantiles of valid interactions per member (rank error ``1 / accuracy``) and the exact maximum."""
    per_member = Inputs(spark, data_dir).interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    qs = per_member.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"),
                        F.max("n").alias("top"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles], F.lit(1.0)).alias("q"),
                         F.concat("v", F.array("top")).alias("x"))
    return qs.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("quantile"), F.col("p.x").cast("bigint").alias("value"))
