"""The whole experiment on a small sample of the data, next to the same experiment on all of it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.plans.dataset import build_sample_dataset
from rankloom.plans.importing import ExportedInputs
from rankloom.plans.inputs import Inputs
from rankloom.plans.stacks import stage_metrics
from rankloom.session import job_folder, materialize


class SampledExperiment(ExportedInputs):
    """A sample export, its test members as targets, and the lists that learners gave those members.

    An export holds no learner lists, so they come from ``whole``, unchanged.
    """

    def __init__(self, whole: Inputs, export_dir: str):
        super().__init__(whole.spark, export_dir)
        self.whole = whole

    @cached_property
    def targets(self) -> DataFrame:
        return self.raw("holdout").select("user_id").distinct()

    @cached_property
    def learner_runs(self) -> DataFrame:
        return self.whole.learner_runs.join(self.targets, "user_id", "left_semi")


def _placed(metrics: DataFrame, which: str) -> DataFrame:
    """Members, points per member and place of each stage, in columns that start with ``which``."""
    score = F.round(F.try_divide("competition_score", "users"), 6)
    # One row per stage, so a single window partition is small whatever the data.
    place = F.row_number().over(Window.orderBy(F.col("score").desc_nulls_last(), "stage"))
    return metrics.select("stage", "users", score.alias("score")).select(
        "stage", F.col("users").alias(f"{which}_users"), F.col("score").alias(f"{which}_score"),
        place.alias(f"{which}_position"))


def sample_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether a small sample ranks the runs and ensemble layers as the whole data does.

    Exports a sample, reads its files back, builds and scores every stage of
    the linear stack from them, and does the same on the whole data. A score is
    the challenge score per member with truth, null where a stage has none.
    The export goes to ``out_dir/dataset`` and the sample's layers, as
    submission files, to ``out_dir/runs``; without ``out_dir`` to a fresh folder
    under the shared checkpoint folder.
    """
    out = out_dir or job_folder(spark, "sample_experiment")
    whole = Inputs(spark, data_dir)
    build_sample_dataset(spark, data_dir, f"{out}/dataset")
    sample = stage_metrics(SampledExperiment(whole, f"{out}/dataset"), out_dir=f"{out}/runs")
    return materialize(_placed(sample, "sample").join(_placed(stage_metrics(whole), "full"), "stage"))
