"""Dataset jobs: truth cleaning, cold-start split, subsampling and export.

The subsample keeps held-out members (a small share of cold-start members
and a larger share of warm ones), training members drawn outside that test
sample with a cap per stratum, and the postings they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.functions.hashing import unit_hash
from rankloom.operators.sampling import capped_draw, stratified_draw
from rankloom.plans.evaluation import cold_flags
from rankloom.plans.inputs import Inputs
from rankloom.session import job_folder, materialize
from rankloom.sources.profiles import MEMBER_FIELDS, POSTING_FIELDS
from rankloom.sources.rawfiles import read_lines, write_lines
from rankloom.sources.truth import clean_truth_lists

# Sampling seeds and fractions of each step: test members (cold, warm),
# training members (cold, warm, with caps) and extra postings.
TEST_SEED, TEST_COLD, TEST_WARM = 2016, 0.02505, 0.1157
TRAIN_COLD_SEED, TRAIN_COLD, TRAIN_COLD_CAP = 2017, 0.016, 9000
TRAIN_WARM_SEED, TRAIN_WARM, TRAIN_WARM_CAP = 2018, 0.028, 21000
POSTING_SEED, POSTING_FRACTION = 2019, 0.045

# Columns of each exported table.
EXPORTS = {
    "test_set": "user_id bigint, items string",
    "user_profile": ", ".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in MEMBER_FIELDS),
    "items": ", ".join(f"{c} {'bigint' if c == 'item_id' else 'string'}" for c in POSTING_FIELDS),
    "interactions": "user_id bigint, item_id bigint, interaction_type int, ts bigint",
    "impressions": "user_id bigint, year int, week int, items string",
}


def _joined(items) -> F.Column:
    return F.array_join(F.transform(items, lambda x: x.cast("string")), ",")


def clean_ground_truth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out lists without inactive or unknown postings, with lengths before and after.

    The lists are also written as tab-separated text, to ``out_dir`` or a
    fresh folder under the shared checkpoint folder.
    """
    inputs = Inputs(spark, data_dir)
    result = materialize(clean_truth_lists(inputs.raw("holdout"), inputs.active))
    write_lines(result.select("user_id", _joined(F.col("items")).alias("items")).orderBy("user_id"),
         f"{out_dir or job_folder(spark, 'truth')}/clean_truth")
    return result


def _test_members(inputs: Inputs, cold_fraction: float = TEST_COLD, warm_fraction: float = TEST_WARM,
                  seed: int = TEST_SEED) -> DataFrame:
    lists = clean_truth_lists(inputs.raw("holdout"), inputs.active).select("user_id", "items")
    population = lists.join(cold_flags(inputs), "user_id")
    return stratified_draw(population, seed, cold_fraction, warm_fraction).select("user_id", "cold", "items")


def sample_test_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cold_fraction: float = TEST_COLD, warm_fraction: float = TEST_WARM) -> DataFrame:
    """Repeatable stratified sample of held-out members with their cleaned lists.

    The lists are also written as tab-separated text, to ``out_dir`` or a
    fresh folder under the shared checkpoint folder.
    """
    result = materialize(_test_members(Inputs(spark, data_dir), cold_fraction, warm_fraction))
    write_lines(result.select("user_id", _joined(F.col("items")).alias("items")).orderBy("user_id"),
         f"{out_dir or job_folder(spark, 'test_members')}/test_set")
    return result


def _training_members(inputs: Inputs, test: DataFrame) -> DataFrame:
    members = inputs.raw("members").select("user_id").where(F.col("user_id").isNotNull()).distinct()
    pool = members.join(test.select("user_id"), "user_id", "left_anti")
    acted = inputs.raw("interactions").select("user_id").where(F.col("user_id").isNotNull()).distinct()
    flagged = pool.join(acted.withColumn("acted", F.lit(True)), "user_id", "left").select(
        "user_id", F.col("acted").isNull().alias("cold"))
    cold = capped_draw(flagged.where(F.col("cold")), TRAIN_COLD_SEED, TRAIN_COLD, TRAIN_COLD_CAP)
    warm = capped_draw(flagged.where(~F.col("cold")), TRAIN_WARM_SEED, TRAIN_WARM, TRAIN_WARM_CAP)
    train = cold.unionByName(warm).select("user_id", F.lit("train").alias("role"), "cold")
    return train.unionByName(test.select("user_id", F.lit("test").alias("role"), "cold"))


def sample_training_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training members drawn outside the test sample (capped per stratum), plus the test members."""
    inputs = Inputs(spark, data_dir)
    return _training_members(inputs, _test_members(inputs))


def _sampled_postings(inputs: Inputs, sampled: DataFrame, test: DataFrame) -> DataFrame:
    postings = inputs.raw("postings").select("item_id").where(F.col("item_id").isNotNull()).distinct()
    interacted = (inputs.raw("interactions").select("user_id", "item_id")
                  .join(sampled.select("user_id"), "user_id", "left_semi")
                  .select("item_id").where(F.col("item_id").isNotNull()).distinct()
                  .withColumn("interacted", F.lit(True)))
    in_truth = (test.select(F.explode("items").alias("item_id")).distinct()
                .withColumn("in_truth", F.lit(True)))
    flagged = postings.join(interacted, "item_id", "left").join(in_truth, "item_id", "left")
    reason = (F.when(F.col("interacted"), F.lit("interacted"))
              .when(F.col("in_truth"), F.lit("truth"))
              .when(unit_hash(POSTING_SEED, F.col("item_id")) < POSTING_FRACTION, F.lit("sampled")))
    return flagged.select("item_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings the sampled members interacted with or hold in truth, plus a repeatable share of the rest."""
    inputs = Inputs(spark, data_dir)
    test = _test_members(inputs)
    return _sampled_postings(inputs, _training_members(inputs, test), test)


def build_sample_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut a consistent subsample and export five sorted tab-separated tables with headers.

    Exports ``test_set``, ``user_profile``, ``items``, ``interactions`` and
    ``impressions`` under ``out_dir`` (a fresh folder under the session's
    checkpoint folder when not given). Raw field texts are written unchanged;
    a row with a tab or line break in a text has no line, so it is left out.
    Returns ``export, rows``: the data rows read back from each export.
    """
    inputs = Inputs(spark, data_dir)
    out = out_dir or job_folder(spark, "sample_dataset")
    test = materialize(_test_members(inputs))
    sampled = materialize(_training_members(inputs, test))
    postings = _sampled_postings(inputs, sampled, test)
    keep_users = sampled.select("user_id")
    exports = {
        "test_set": test.select("user_id", _joined(F.col("items")).alias("items")).orderBy("user_id"),
        "user_profile": (inputs.raw("members").select(*MEMBER_FIELDS).join(keep_users, "user_id", "left_semi")
                         .distinct().orderBy(*MEMBER_FIELDS)),
        "items": (inputs.raw("postings").select(*POSTING_FIELDS).join(postings.select("item_id"), "item_id",
                                                                        "left_semi").orderBy("item_id")),
        "interactions": inputs.raw("interactions").join(keep_users, "user_id", "left_semi").select(
            "user_id", "item_id", "interaction_type", "ts"),
        "impressions": inputs.raw("impressions").join(keep_users, "user_id", "left_semi").select("user_id", "year", "week", "items"),
    }
    counts = None
    for name, df in exports.items():
        write_lines(df, f"{out}/{name}")
        back = read_lines(spark, f"{out}/{name}", StructType.fromDDL(EXPORTS[name]))
        c = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("export"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
