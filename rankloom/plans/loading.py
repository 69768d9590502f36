"""Loading jobs: validate raw tables into typed tables and quarantine the rest.

Each job writes its clean table as Parquet under ``out_dir/<table>`` and
rejected rows under ``out_dir/quarantine/<table>`` (columns ``table, key,
reason, raw``), and returns the clean table as written. Without ``out_dir``
they go to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.plans.inputs import Inputs
from rankloom.session import job_folder
from rankloom.sources import events, profiles, runs, similarity, truth


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table and return it as read back, so that it is computed once."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid interaction events with their repeats; the rest quarantined with a reason.

    Valid: user, item, type and time all set and a type of 1 to 4. Valid rows
    plus quarantined rows are exactly the input rows.
    """
    raw = Inputs(spark, data_dir).raw("interactions")
    out = out_dir or job_folder(spark, "load_interactions")
    _write(events.interaction_quarantine(raw), out, "quarantine/interactions")
    return _write(events.valid_interactions(raw), out, "interactions")


def load_impressions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per item shown: ``user_id, year, week, position, item_id``, repeats kept."""
    raw = Inputs(spark, data_dir).raw("impressions")
    out = out_dir or job_folder(spark, "load_impressions")
    _write(events.impression_quarantine(raw), out, "quarantine/impressions")
    return _write(events.shown_items(raw), out, "impressions")


def load_member_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed member profiles, one per member, with the missing-value defaults and region rule."""
    raw = Inputs(spark, data_dir).raw("members")
    out = out_dir or job_folder(spark, "load_members")
    _write(profiles.member_quarantine(raw), out, "quarantine/members")
    return _write(profiles.member_profiles(raw), out, "members")


def load_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed postings, one per posting, with the posting defaults and region rule."""
    raw = Inputs(spark, data_dir).raw("postings")
    out = out_dir or job_folder(spark, "load_postings")
    _write(profiles.posting_quarantine(raw), out, "quarantine/postings")
    return _write(profiles.posting_profiles(raw), out, "postings")


def load_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submitted runs as ``run, user_id, item_id, rank``; empty lists kept as one NULL row."""
    return _write(Inputs(spark, data_dir).learner_runs, out_dir or job_folder(spark, "load_runs"), "runs")


def load_scored_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored runs as ``run, user_id, item_id, position, score``; unparsable lists quarantined."""
    raw = Inputs(spark, data_dir).raw("scored_submissions")
    out = out_dir or job_folder(spark, "load_scored_runs")
    _write(runs.scored_run_quarantine(raw), out, "quarantine/scored_submissions")
    return _write(runs.scored_runs(raw), out, "scored_runs")


def load_similarity_lists(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Best ``k`` scored neighbours of every id per learner."""
    return similarity.similarity_lists(Inputs(spark, data_dir).raw("similarity_lists"), k)


def load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct held-out ``user_id, item_id`` pairs, before any posting filter."""
    return truth.holdout_pairs(Inputs(spark, data_dir).raw("holdout"))


def write_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submission lines per run and member: items joined by commas in rank order.

    One folder per run is written with the header
    ``user_id<TAB>recommended_items``; the lines returned are read back from it.
    """
    out = out_dir or job_folder(spark, "submissions")
    runs.write_submissions(Inputs(spark, data_dir).learner_runs, out)
    return runs.read_submissions(spark, out)


def tag_counts(inputs: Inputs, tag_type: str) -> DataFrame:
    """``user_id, tag, count`` of the target members, tags read as ``tag_type``: of equal tags the largest count holds.

    Rows whose tag is not of that type are left out.
    """
    counts = inputs.raw("tag_counts").select("user_id", F.col("tag").try_cast(tag_type).alias("tag"), "count")
    if tag_type != "string":
        counts = counts.where(F.col("tag").isNotNull())
    return (counts.where(F.col("user_id").isNotNull()).join(inputs.targets, "user_id", "left_semi")
            .groupBy("user_id", "tag").agg(F.max("count").alias("count")))


def user_tag_weights(spark: SparkSession, data_dir: str, tag_type: str = "string") -> DataFrame:
    """Tag weights of each target member relative to that member's largest count.

    Tags are matched as texts, or as another ``tag_type``: as ``bigint``, '7', '07' and ' 7' are one tag.

    A repeated ``(user, tag)`` keeps its largest count; a member whose largest
    count is 0 gets NULL weights; a target with no tags gets one NULL row.
    """
    inputs = Inputs(spark, data_dir)
    counts = tag_counts(inputs, tag_type)
    # Each member's largest count comes from a partial-then-final aggregate
    # (one row per member) joined back, so a member with a huge number of
    # tags is never gathered into one task; the join's large side can be
    # split by adaptive skew handling.
    top = counts.groupBy("user_id").agg(F.max("count").alias("top"))
    weighted = counts.join(top, "user_id").select(
        "user_id", "tag", F.try_divide(F.col("count").cast("double"), F.col("top").cast("double"))
        .alias("weight"))
    # Targets without tags are added by a union: an outer join could not split
    # a member with very many tags.
    tagless = inputs.targets.join(top, "user_id", "left_anti").select(
        "user_id", F.lit(None).cast(counts.schema["tag"].dataType).alias("tag"),
        F.lit(None).cast("double").alias("weight"))
    return weighted.unionByName(tagless)
