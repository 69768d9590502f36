"""Lazy access to the tables of one data folder, read and validated once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators.history import history_runs
from rankloom.sources import events, runs, tables, truth

# The eight learner runs and the two history runs that the ensembles fuse.
COLLABORATIVE_RUNS = ["cf_user_knn", "cf_item_knn", "cf_als", "cf_bpr", "cf_item_sim", "cf_cooccur"]
CONTENT_RUNS = ["cb_tfidf", "cb_concepts"]
HISTORY_RUNS = ["hist_interactions", "hist_impressions"]
TEN_RUNS = COLLABORATIVE_RUNS + CONTENT_RUNS + HISTORY_RUNS


class Inputs:
    """Tables of ``data_dir`` as DataFrames; nothing is read until a property is used."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def targets(self) -> DataFrame:
        return tables.target_members(self.spark, self.data_dir)

    @cached_property
    def active(self) -> DataFrame:
        return tables.active_posting_ids(self.raw("postings"))

    @cached_property
    def interactions(self) -> DataFrame:
        """Valid interaction rows, repeats kept."""
        return events.valid_interactions(self.raw("interactions"))

    @cached_property
    def positive(self) -> DataFrame:
        """Valid clicks, bookmarks and replies as ``user_id, item_id``."""
        return events.positive_interactions(self.raw("interactions"))

    @cached_property
    def shown(self) -> DataFrame:
        """Every item occurrence shown, as ``user_id, item_id``."""
        return events.shown_pairs(self.raw("impressions"))

    @cached_property
    def learner_runs(self) -> DataFrame:
        """All submitted runs in long form."""
        return runs.ranked_runs(self.raw("submissions"))

    @cached_property
    def history(self) -> DataFrame:
        """The two history runs: ``run, user_id, item_id, rank, score``."""
        return history_runs(self.positive, self.shown, self.targets, self.active)

    def ten_runs(self) -> DataFrame:
        """The eight learner runs plus the two history runs, long form without scores."""
        learners = self.learner_runs.where(self.learner_runs.run.isin(COLLABORATIVE_RUNS + CONTENT_RUNS))
        return learners.unionByName(self.history.select(*runs.RUN_COLUMNS))

    def run(self, name: str) -> DataFrame:
        """One run by name, from the history jobs or the submitted runs."""
        if name in HISTORY_RUNS:
            h = self.history
            return h.where(h.run == name).select(*runs.RUN_COLUMNS)
        lr = self.learner_runs
        return lr.where(lr.run == name)

    @cached_property
    def truth(self) -> DataFrame:
        """Clean truth: distinct ``user_id, item_id`` of held-out lists on active postings."""
        return truth.clean_truth_pairs(self.raw("holdout"), self.active)
