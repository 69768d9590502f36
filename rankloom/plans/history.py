"""Jobs over member history: events, history runs and the flagship recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators.fusion import fuse_linear
from rankloom.operators.history import HISTORY_IMPRESSIONS, HISTORY_INTERACTIONS, eligible
from rankloom.plans.inputs import Inputs
from rankloom.session import job_folder, materialize
from rankloom.sources.runs import write_submissions, written_run

# Linear fusion of the two history runs: (value, decay) per run.
FLAGSHIP_PARAMS = {HISTORY_INTERACTIONS: (3, 0.0001), HISTORY_IMPRESSIONS: (2, 0.0001)}


def history_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each target member's 30 most frequent active postings, in two runs.

    ``hist_interactions`` counts valid clicks, bookmarks and replies;
    ``hist_impressions`` counts every time a posting was shown. Only events of
    target members on active postings count. Ties go to the lower item id.
    Each run is also written as a submission file, to ``out_dir`` or a fresh
    folder under the shared checkpoint folder.
    """
    result = materialize(Inputs(spark, data_dir).history)
    write_submissions(result, out_dir or job_folder(spark, "history"))
    return result


def flagship_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Thirty postings per target member from the two history runs fused linearly.

    An entry scores ``3 - rank * 0.0001`` in the interaction run and
    ``2 - rank * 0.0001`` in the impression run; scores are summed exactly
    per member and posting and the best 30 are kept.
    """
    inputs = Inputs(spark, data_dir)
    history = materialize(inputs.history.select("run", "user_id", "item_id", "rank"))
    return written_run(fuse_linear(history, FLAGSHIP_PARAMS), out_dir, "flagship")


def eligible_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive interactions and shown items of target members on active postings.

    ``source`` is ``interaction`` or ``impression``; repeated events stay repeated.
    This is the common input of the history recommenders.
    """
    inputs = Inputs(spark, data_dir)
    ev = (inputs.positive.select(F.lit("interaction").alias("source"), "user_id", "item_id")
          .unionByName(inputs.shown.select(F.lit("impression").alias("source"), "user_id", "item_id")))
    return eligible(ev, inputs.targets, inputs.active).select("source", "user_id", "item_id")


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``user_id, item_id`` a member interacted with (any type) or was shown."""
    return seen_pairs(Inputs(spark, data_dir))


def seen_sources(inputs: Inputs) -> list[DataFrame]:
    """Interaction pairs of any type and shown items, repeats included."""
    acted = inputs.raw("interactions").select("user_id", "item_id").where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return [acted, inputs.shown]


def seen_pairs(inputs: Inputs) -> DataFrame:
    acted, shown = seen_sources(inputs)
    return acted.unionByName(shown).distinct()


def member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid interactions per member, 0 for members who never acted.

    Events are counted before the join, so the member table meets one row per
    acting member rather than every event.
    """
    inputs = Inputs(spark, data_dir)
    members = inputs.raw("members").select("user_id").where(F.col("user_id").isNotNull()).distinct()
    counts = inputs.interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (members.join(counts, "user_id", "left")
            .select("user_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("interactions")))
