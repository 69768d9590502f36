"""Choosing and learning how runs are combined, and testing the history recommender over time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.functions.exact import fixed, fixed_from_double
from rankloom.functions.weeks import iso_week_columns
from rankloom.operators.fusion import colocate, fuse_linear, fuse_terms
from rankloom.operators.metrics import per_user_metrics, summarize, truth_sizes
from rankloom.operators.stacking import member_items, score_members
from rankloom.operators.topk import top_k_by_score
from rankloom.plans.inputs import TEN_RUNS, Inputs
from rankloom.session import job_folder, materialize
from rankloom.sources.events import POSITIVE_TYPES
from rankloom.sources.runs import first_occurrences, write_submissions, written_run

# Value and decay that every run gets in the greedy choice.
GREEDY_PARAMS = (1, 0.0001)


def greedy_run_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 30) -> DataFrame:
    """Start with the best submitted run and keep adding the one that raises the ensemble's challenge score most.

    Returns ``step, run, competition_score`` until no run raises the score.
    What the runs list for a member is gathered into one row and stored, and
    every step scores all remaining runs in one pass over these rows. The
    chosen set's fused lists are written as a submission file.
    """
    inputs = Inputs(spark, data_dir)
    runs = materialize(inputs.learner_runs)
    truth = materialize(inputs.truth)
    value, decay = map(fixed, GREEDY_PARAMS)
    names = sorted((r.run for r in runs.select("run").distinct().collect()), key=str.encode)
    listed = materialize(member_items(runs, truth, names).join(truth_sizes(truth), "user_id"))
    left, steps, best = list(names), [], 0.0
    while left:
        chosen = [run for _, run, _ in steps]
        tried = spark.createDataFrame([(run, member, value, decay) for run in left for member in [*chosen, run]],
                                      "config_id string, run string, value long, decay long")
        scores = {r.config_id: round(r.competition_score, 6) for r in score_members(listed, tried, names, k).collect()}
        run = max(left, key=scores.get)  # the first name of equal ones
        if scores[run] <= best:
            break
        best = scores[run]
        left.remove(run)
        steps.append((len(steps) + 1, run, best))
    if steps:
        fused = fuse_linear(runs, {run: GREEDY_PARAMS for _, run, _ in steps}, k)
        write_submissions(fused.withColumn("run", F.lit("greedy_selection")), out_dir or job_folder(spark, "greedy_selection"))
    return spark.createDataFrame(steps, "step int, run string, competition_score double")


def _entry_terms(weights: dict[str, tuple[float, float]]) -> Column:
    """What an entry adds to its posting's score: the run's weight and its slope over the logarithm of the rank."""
    term = F.lit(None).cast("long")
    for run, (listed, slope) in weights.items():
        worth = F.lit(listed) + F.lit(slope) * F.log(F.col("rank").cast("double"))
        term = F.when(F.col("run") == run, fixed_from_double(worth)).otherwise(term)
    return term


def _learned_weights(first: DataFrame, truth: DataFrame) -> dict[str, tuple[float, float]]:
    """A logistic regression from a posting's ranks in all runs to whether it is in a member's truth.

    Members without truth teach nothing. Where no listed posting is in any
    truth, every run gets one vote. Weights are rounded, so that the order in
    which partial sums arrive changes no list.
    """
    features = [f(r) for r in TEN_RUNS for f in (
        lambda r: F.max(F.when(F.col("run") == r, 1.0).otherwise(0.0)).alias(f"listed_{r}"),
        lambda r: F.max(F.when(F.col("run") == r, F.log(F.col("rank").cast("double"))).otherwise(0.0)).alias(f"rank_{r}"))]
    known = first.join(truth.select("user_id").distinct(), "user_id", "left_semi")
    rows = known.groupBy("user_id", "item_id").agg(*features)
    rows = materialize(rows.join(truth.withColumn("label", F.lit(1.0)), ["user_id", "item_id"], "left").fillna(0.0, ["label"]))
    if rows.where("label = 1").isEmpty():
        return {r: (1.0, 0.0) for r in TEN_RUNS}
    names = [c for c in rows.columns if c.startswith(("listed_", "rank_"))]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "label")
    fitted = dict(zip(names, LogisticRegression(regParam=1e-4, maxIter=50).fit(table).coefficients.toArray().tolist(), strict=True))
    return {r: (round(fitted[f"listed_{r}"], 4), round(fitted[f"rank_{r}"], 4)) for r in TEN_RUNS}


def learned_rank_fusion(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 30) -> DataFrame:
    """Combine the ten runs by weights learned from held-out truth, for members whose truth was not used.

    Members with an even and with an odd id form two halves. Each half's lists
    come from weights that the other half's truth taught, so no list depends on its own truth.
    """
    inputs = Inputs(spark, data_dir)
    first = materialize(first_occurrences(colocate(inputs.ten_runs())))
    truth = materialize(inputs.truth)
    half = lambda df, odd: df.where(F.pmod("user_id", F.lit(2)) == odd)
    scored = None
    for odd in (0, 1):
        weights = _learned_weights(half(first, 1 - odd), half(truth, 1 - odd))
        own = half(first, odd).withColumn("term", _entry_terms(weights))
        scored = own if scored is None else scored.unionByName(own)
    return written_run(fuse_terms(scored, "sum", k), out_dir, "learned_fusion")


def rolling_backtest(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Recommend each week from all earlier clicks, bookmarks and replies and score against what members did then.

    Returns a row per ISO week after the first: ``users`` with a history,
    ``new_members`` without one, and the quality of the lists. Events are read
    once. A posting's count holds from the week after an event up to the
    member's next event on it, so each row serves just the member's own weeks
    in that span, and only the best ``k`` of a week are kept before the next shuffle.
    """
    year, week = iso_week_columns(F.col("ts"))
    events = (Inputs(spark, data_dir).interactions.where(F.col("interaction_type").isin(POSITIVE_TYPES))
              .select("user_id", "item_id", year, week).withColumn("week", F.col("iso_year") * 100 + F.col("iso_week")))
    counts = materialize(events.groupBy("user_id", "item_id", "week").agg(F.count(F.lit(1)).alias("n")))
    # The weeks of a member and the counts that they meet are dealt alike, into parts that don't grow with the events.
    by_member = colocate(counts)
    weeks = by_member.groupBy("user_id").agg(F.array_sort(F.collect_set("week")).alias("weeks"))
    by_item = Window.partitionBy("user_id", "item_id").orderBy("week")
    states = by_member.select("user_id", "item_id", "week", F.sum("n").over(by_item).alias("score"), F.lead("week").over(by_item).alias("until"))
    served = F.filter("weeks", lambda w: (w > F.col("week")) & (F.col("until").isNull() | (w <= F.col("until"))))
    # A member is another one each week, so that every list meets the truth of its own week.
    member = lambda w: F.struct(F.col(w).alias("week"), "user_id").alias("user_id")
    lists = (states.join(weeks, "user_id").select("user_id", "item_id", "score", F.explode(served).alias("at"))
             .select(F.col("at").alias("week"), member("at"), "item_id", "score"))
    # The metrics read the lists twice.
    ranked = materialize(top_k_by_score(lists, k, keys=("week", "user_id")).drop("score"))
    truth = counts.select(member("week"), "item_id")
    members = weeks.select(F.posexplode("weeks").alias("place", "week")).groupBy("week").agg(
        F.count_if(F.col("place") == 0).alias("new_members"))
    first = members.agg(F.min("week").alias("first"))
    tested = members.crossJoin(F.broadcast(first)).where("week > first")
    summary = summarize(per_user_metrics(ranked, truth, ["week"]), tested.select("week", "new_members"), ["week"])
    return summary.select(F.floor(F.col("week") / 100).cast("int").alias("iso_year"), F.pmod("week", F.lit(100)).cast("int").alias("iso_week"),
                          "users", "new_members", "recall", "user_success", "ndcg", "competition_score")
