"""Ranked runs: one recommender's ordered item list per member.

The canonical long form is ``run, user_id, item_id, rank`` (plus ``score`` for
scored runs). Ranks start at 1 with no gaps inside ``(run, user_id)``. A
member with an empty list is one row with NULL ``item_id`` and ``rank`` so that
such members still count wherever members are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.tokens import id_array, nonempty_tokens
from rankloom.session import job_folder, materialize
from rankloom.sources.tables import quarantine_frame

RUN_COLUMNS = ["run", "user_id", "item_id", "rank"]


def _one_text_per_member(raw: DataFrame, text_col: str) -> DataFrame:
    """Skip blank members; keep the byte-wise first text of each ``(run, user_id)``.

    Whole-row repeats collapse here too. Partial aggregation runs before the
    shuffle, so a member with many repeated rows costs one row per partition.
    """
    return (raw.where(F.col("user_id").isNotNull())
            .groupBy("run", "user_id").agg(F.min(text_col).alias("text")))


def ranked_lists_from_text(lists: DataFrame, text_col: str = "text") -> DataFrame:
    """``run, user_id, <text>`` -> long form; empty tokens take no rank."""
    return (lists.select("run", "user_id",
                         F.posexplode_outer(id_array(F.col(text_col))).alias("pos", "item_id"))
            .select("run", "user_id", "item_id", (F.col("pos") + 1).cast("int").alias("rank")))


def ranked_runs(raw: DataFrame) -> DataFrame:
    """Raw ``run, user_id, recommended_items`` rows -> canonical long form.

    Repeated items keep every occurrence with its own rank, and lists of any
    length are kept whole.
    """
    return ranked_lists_from_text(_one_text_per_member(raw, "recommended_items"))


def first_occurrences(runs: DataFrame) -> DataFrame:
    """Each item at the rank of its first occurrence in its list; empty-list rows dropped."""
    return (runs.where(F.col("item_id").isNotNull())
            .groupBy("run", "user_id", "item_id").agg(F.min("rank").alias("rank")))


def run_members(runs: DataFrame) -> DataFrame:
    """Distinct ``run, user_id`` of a long-form table, empty lists included."""
    return runs.select("run", "user_id").distinct()


# ---------------------------------------------------------------- scored runs

def _scored_lists(raw: DataFrame) -> DataFrame:
    lists = _one_text_per_member(raw, "scored_items")
    pairs = F.transform(nonempty_tokens(F.col("text")),
                        lambda t: F.split(F.trim(t), r"\s+"))
    entries = F.transform(pairs, lambda p: F.struct(
        F.when(F.size(p) == 2, p[0].try_cast("bigint")).alias("item_id"),
        F.when(F.size(p) == 2, p[1].try_cast("double")).alias("score")))
    bad = F.exists(entries, lambda e: e["item_id"].isNull() | e["score"].isNull())
    return lists.select("run", "user_id", "text", entries.alias("entries"),
                        F.when(bad, F.lit("bad_token")).alias("reason"))


def scored_runs(raw: DataFrame) -> DataFrame:
    """Raw ``run, user_id, scored_items`` (``'item score,item score'``) -> long form.

    Output ``run, user_id, item_id, position, score``. An empty list gives one
    row with NULL item, position and score; a list with a token that does not
    parse gives no rows (see :func:`scored_run_quarantine`).
    """
    ok = _scored_lists(raw).where(F.col("reason").isNull())
    return (ok.select("run", "user_id", F.posexplode_outer("entries").alias("pos", "e"))
            .select("run", "user_id", F.col("e.item_id").alias("item_id"),
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("e.score").alias("score")))


def scored_run_quarantine(raw: DataFrame) -> DataFrame:
    bad = _scored_lists(raw).where(F.col("reason").isNotNull())
    return quarantine_frame(bad, "scored_submissions", ["run", "user_id"], "reason",
                            ["run", "user_id", "text"])


# ---------------------------------------------------------- submission files

def submission_lines(runs: DataFrame) -> DataFrame:
    """Long form -> ``run, user_id, recommended_items`` with items joined in rank order.

    Scores are dropped; an empty list becomes the empty string.
    """
    items = F.sort_array(F.collect_list(
        F.when(F.col("item_id").isNotNull(), F.struct("rank", "item_id"))))
    return (runs.groupBy("run", "user_id").agg(items.alias("entries"))
            .select("run", "user_id",
                    F.array_join(F.transform("entries", lambda e: e["item_id"].cast("string")),
                                 ",").alias("recommended_items")))


def write_submissions(runs: DataFrame, path: str) -> None:
    """Write one folder per run holding tab-separated ``user_id, recommended_items``.

    Every part file has the header line ``user_id<TAB>recommended_items``; empty
    lists are written as empty fields, not as quotes. Only the folders of the
    runs being written are replaced, so writing several runs one after the
    other, or writing a run again after a failure, leaves one copy of each.
    """
    (submission_lines(runs).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").option("sep", "\t").option("header", True).option("emptyValue", "")
     .option("quote", "\u0000").csv(path))


def written_run(result: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Compute a list once, write it as the submission file of run ``name``, and return it.

    Without ``out_dir`` the file goes to a fresh folder under the shared
    checkpoint folder.
    """
    result = materialize(result)
    write_submissions(result.withColumn("run", F.lit(name)), out_dir or job_folder(result.sparkSession, name))
    return result


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Read folders written by :func:`write_submissions` back as raw submission rows."""
    df = (spark.read.option("sep", "\t").option("header", True)
          .schema("user_id BIGINT, recommended_items STRING, run STRING").csv(path))
    return df.select("run", "user_id",
                     F.coalesce(F.col("recommended_items"), F.lit("")).alias("recommended_items"))


def with_run(df: DataFrame, run: str) -> DataFrame:
    """Label a ``user_id, item_id, rank`` list as one run of the long form."""
    return df.select(F.lit(run).alias("run"), "user_id", "item_id", F.col("rank").cast("int"))
