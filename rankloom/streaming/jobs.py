"""Streaming versions of the history, activity and upsert jobs.

Every job takes ``(spark, data_dir)`` plus an optional ``state_dir`` that
holds the stream checkpoint and the batch logs. Passing the same
``state_dir`` again resumes the job where it stopped. Without it, a fresh
folder under the session's shared checkpoint folder is used. The returned
DataFrame reads the current state, so it reflects every batch processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from rankloom.functions.weeks import iso_week_columns
from rankloom.operators.fusion import colocate
from rankloom.operators.history import eligible
from rankloom.operators.topk import top_k_by_score
from rankloom.plans.evaluation import LEDGER_COLUMNS, run_summary, upsert_ledger
from rankloom.plans.inputs import Inputs
from rankloom.session import job_folder
from rankloom.sources import events, profiles, runs
from rankloom.streaming.batchlog import BatchLog, CompactedLog, run_until_caught_up, table_stream

COUNT_SCHEMA = StructType([StructField("user_id", LongType()), StructField("item_id", LongType()),
                           StructField("n", LongType())])
QUARANTINE_SCHEMA = StructType([StructField(c, StringType()) for c in ["table", "key", "reason", "raw"]])
# Published lists: score is the event count of the item.
LIST_SCHEMA = StructType([StructField("user_id", LongType()), StructField("item_id", LongType()),
                          StructField("rank", IntegerType()), StructField("score", LongType())])


def _top_from_counts(counts: DataFrame, k: int = 30) -> DataFrame:
    """Top ``k`` items per member from summed per-batch counts."""
    totals = counts.groupBy("user_id", "item_id").agg(F.sum("n").alias("score"))
    return top_k_by_score(totals, k).select("user_id", "item_id", "rank", "score")


def _counting_job(spark: SparkSession, data_dir: str, table: str, events_of, quarantine_of, name: str,
                  state_dir: str | None, files_per_batch: int | None, k: int, compact_every: int = 20) -> DataFrame:
    root = state_dir or job_folder(spark, name)
    inputs = Inputs(spark, data_dir)
    targets, active = inputs.targets, inputs.active
    counts = CompactedLog(spark, f"{root}/counts", COUNT_SCHEMA, ["user_id", "item_id"], "n",
                          every=compact_every)
    rejected = BatchLog(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    current = BatchLog(spark, f"{root}/current", LIST_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected.write(quarantine_of(batch), batch_id)
        delta = (eligible(events_of(batch), targets, active)
                 .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")))
        counts.write(delta, batch_id)
        # Refresh the published top list of the members this batch touched.
        touched = delta.select("user_id").distinct()
        fresh = _top_from_counts(counts.read(upto=batch_id).join(touched, "user_id", "left_semi"), k)
        current.write(fresh, batch_id)

    run_until_caught_up(table_stream(spark, data_dir, table, files_per_batch), handle, f"{root}/checkpoint")
    return latest_lists(current.read())


def latest_lists(log: DataFrame) -> DataFrame:
    """Each member's list as published by the last batch that touched the member."""
    last = log.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["user_id", "batch_id"]).select(
        "user_id", "item_id", "rank", F.col("score").cast("double").alias("score"))


def streaming_history_recommendations(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                      files_per_batch: int | None = None, k: int = 30,
                                      compact_every: int = 20) -> DataFrame:
    """Each target member's 30 most frequent interacted active postings, kept current per batch.

    Invalid rows are quarantined as they arrive; late rows count like any
    other, so the final lists equal the batch history run.
    """
    return _counting_job(spark, data_dir, "interactions", events.positive_interactions,
                         events.interaction_quarantine, "stream_history", state_dir, files_per_batch, k,
                         compact_every)


def streaming_impression_recommendations(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                         files_per_batch: int | None = None, k: int = 30,
                                         compact_every: int = 20) -> DataFrame:
    """Each target member's 30 most shown active postings while impression lists stream in."""
    return _counting_job(spark, data_dir, "impressions", events.shown_pairs,
                         events.impression_quarantine, "stream_impressions", state_dir, files_per_batch, k,
                         compact_every)


WEEK_SCHEMA = StructType([StructField("user_id", LongType()), StructField("iso_year", IntegerType()),
                          StructField("iso_week", IntegerType()), StructField("interaction_type", IntegerType()),
                          StructField("events", LongType())])


def streaming_weekly_activity(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Valid interactions per member, ISO week of their time and type; late rows land in their own week."""
    root = state_dir or job_folder(spark, "stream_weekly")
    log = BatchLog(spark, f"{root}/counts", WEEK_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = events.valid_interactions(batch)
        year, week = iso_week_columns(F.col("ts"))
        delta = (valid.select("user_id", year, week, "interaction_type")
                 .groupBy("user_id", "iso_year", "iso_week", "interaction_type")
                 .agg(F.count(F.lit(1)).alias("events")))
        log.write(delta, batch_id)

    run_until_caught_up(table_stream(spark, data_dir, "interactions", files_per_batch), handle,
                        f"{root}/checkpoint")
    return (log.read().groupBy("user_id", "iso_year", "iso_week", "interaction_type")
            .agg(F.sum("events").cast("bigint").alias("events")))


MET_KEYS = ["item_id", "iso_year", "iso_week", "user_id"]
MET_SCHEMA = StructType([StructField("item_id", LongType()), StructField("iso_year", IntegerType()),
                         StructField("iso_week", IntegerType()), StructField("user_id", LongType()),
                         StructField("n", LongType())])


def streaming_posting_response(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               files_per_batch: int | None = None, compact_every: int = 20) -> DataFrame:
    """How many members each posting was shown to in a week, how many of them responded, and who came unprompted.

    Impressions and interactions arrive as two streams. Each keeps a log of
    which members met which posting in which ISO week, and the logs are joined
    when read, so neither the order of arrival nor repeated or late rows matter.
    A response is a click, bookmark or reply. ``rate`` is null where a posting
    was shown to nobody. Rows without a member count for nobody.
    """
    root = state_dir or job_folder(spark, "stream_response")

    def shown(batch: DataFrame) -> DataFrame:
        return events.shown_items(batch).withColumnsRenamed({"year": "iso_year", "week": "iso_week"})

    def responses(batch: DataFrame) -> DataFrame:
        positive = events.valid_interactions(batch).where(F.col("interaction_type").isin(events.POSITIVE_TYPES))
        return positive.select("item_id", *iso_week_columns(F.col("ts")), "user_id")

    def met(table: str, meetings) -> DataFrame:
        log = CompactedLog(spark, f"{root}/{table}", MET_SCHEMA, MET_KEYS, "n", every=compact_every)

        def handle(batch: DataFrame, batch_id: int) -> None:
            known = colocate(meetings(batch).where("user_id IS NOT NULL"), keys=MET_KEYS)
            log.write(known.groupBy(*MET_KEYS)
                      .agg(F.count(F.lit(1)).alias("n")), batch_id)

        run_until_caught_up(table_stream(spark, data_dir, table, files_per_batch), handle, f"{root}/{table}-checkpoint")
        return log.read()

    prompted = met("impressions", shown).withColumnRenamed("n", "times_shown")
    responded = met("interactions", responses).withColumnRenamed("n", "responses")
    counts = (prompted.join(responded, MET_KEYS, "full").groupBy("item_id", "iso_year", "iso_week")
              .agg(F.count("times_shown").alias("shown"),
                   F.count_if(F.col("times_shown").isNotNull() & F.col("responses").isNotNull()).alias("responded"),
                   F.count_if(F.col("times_shown").isNull()).alias("unprompted")))
    return counts.withColumn("rate", F.try_divide(F.col("responded").cast("double"), F.col("shown")))


PROFILE_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("jobroles", ArrayType(LongType())),
    *[StructField(c, IntegerType()) for c in ["career_level", "discipline_id", "industry_id"]],
    StructField("country", StringType()), StructField("region", IntegerType()),
    *[StructField(c, IntegerType()) for c in ["experience_n_entries_class", "experience_years_experience",
                                              "experience_years_in_current", "edu_degree"]],
    StructField("edu_fieldofstudies", ArrayType(LongType())),
])


def incremental_profile_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Upsert streamed raw profile rows into a typed profile table keyed by member.

    A later batch replaces a member's earlier profile; repeats change nothing;
    rows that do not parse are quarantined.
    """
    root = state_dir or job_folder(spark, "profile_upsert")
    log = BatchLog(spark, f"{root}/profiles", PROFILE_SCHEMA)
    rejected = BatchLog(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected.write(profiles.member_quarantine(batch), batch_id)
        log.write(profiles.member_profiles(batch), batch_id)

    run_until_caught_up(table_stream(spark, data_dir, "members", files_per_batch), handle, f"{root}/checkpoint")
    cols = [c for c in PROFILE_SCHEMA.fieldNames() if c != "user_id"]
    latest = log.read().groupBy("user_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("p"))
    return latest.select("user_id", "p.*")


TEXT_SCHEMA = StructType([StructField("run", StringType()), StructField("user_id", LongType()),
                          StructField("text", StringType())])


def _list_texts(batch: DataFrame) -> DataFrame:
    """The byte-wise first list text of each ``run, user_id``."""
    return (batch.where(F.col("user_id").isNotNull()).groupBy("run", "user_id")
            .agg(F.min("recommended_items").alias("text")))


def incremental_run_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Merge streamed recommendation lists into one run table keyed by run and member.

    Each ``(run, user_id)`` keeps the byte-wise first list text seen so far,
    so the result does not depend on arrival order; the table is the long
    form ``run, user_id, item_id, rank``.
    """
    root = state_dir or job_folder(spark, "run_upsert")
    log = BatchLog(spark, f"{root}/lists", TEXT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(_list_texts(batch), batch_id)

    run_until_caught_up(table_stream(spark, data_dir, "submissions", files_per_batch), handle,
                        f"{root}/checkpoint")
    lists = log.read().groupBy("run", "user_id").agg(F.min("text").alias("text"))
    return runs.ranked_lists_from_text(lists)


LEDGER_SCHEMA = StructType([StructField(c, StringType() if c == "name" else DoubleType()) for c in LEDGER_COLUMNS])


def incremental_leaderboard(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep the results ledger current while recommendation lists arrive in batches.

    Every batch saves the whole ledger as a version of its own: the version
    before it, with one entry for each run of the batch, scored over all lists
    of that run so far. A batch that is delivered again starts from the same
    earlier version and replaces its own, so it changes nothing. The first
    version starts from ``results_ledger``.
    """
    root = state_dir or job_folder(spark, "leaderboard_stream")
    inputs = Inputs(spark, data_dir)
    lists = BatchLog(spark, f"{root}/lists", TEXT_SCHEMA)
    versions = BatchLog(spark, f"{root}/ledger", LEDGER_SCHEMA)

    def ledger(version: int | None) -> DataFrame:
        if version is None or version < 0:
            return inputs.raw("results_ledger").select(*LEDGER_COLUMNS)
        return versions.read().where(F.col("batch_id") == version).select(*LEDGER_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = _list_texts(batch)
        lists.write(delta, batch_id)
        so_far = lists.read().where(F.col("batch_id") <= batch_id).join(delta.select("run").distinct(), "run", "left_semi")
        ranked = runs.ranked_lists_from_text(so_far.groupBy("run", "user_id").agg(F.min("text").alias("text")))
        fresh = run_summary(ranked, inputs.truth).withColumnRenamed("run", "name")
        versions.write(upsert_ledger(ledger(batch_id - 1), fresh), batch_id)

    run_until_caught_up(table_stream(spark, data_dir, "submissions", files_per_batch), handle, f"{root}/checkpoint")
    return ledger(versions.read().agg(F.max("batch_id")).first()[0])
