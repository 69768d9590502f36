"""Loading a raw data set that comes as tab-separated text files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.plans.dataset import EXPORTS, build_sample_dataset
from rankloom.plans.inputs import Inputs
from rankloom.plans.profiling import report
from rankloom.session import job_folder
from rankloom.sources import events, profiles, runs, similarity, truth
from rankloom.sources.rawfiles import read_lines
from rankloom.sources.tables import quarantine_frame


@dataclass
class RawTable:
    """How one raw table is read: its columns, its typed form, and what is quarantined.

    A quarantined row stands for all lines that are equal to it in ``keys``; without keys, for one line each.
    """

    columns: str
    typed: Callable[[DataFrame], DataFrame]
    quarantine: Callable[[DataFrame], DataFrame] | None = None
    keys: tuple[str, ...] = ()


def _texts(id_col: str, fields: list[str]) -> str:
    return ", ".join(f"{c} {'bigint' if c == id_col else 'string'}" for c in fields)


RAW_TABLES = {
    "members": RawTable(_texts("user_id", profiles.MEMBER_FIELDS), profiles.member_profiles, profiles.member_quarantine, ("user_id",)),
    "postings": RawTable(_texts("item_id", profiles.POSTING_FIELDS), profiles.posting_profiles, profiles.posting_quarantine, ("item_id",)),
    "interactions": RawTable("user_id bigint, item_id bigint, interaction_type int, ts bigint",
                             events.valid_interactions, events.interaction_quarantine),
    "impressions": RawTable("user_id bigint, year int, week int, items string", events.shown_items, events.impression_quarantine),
    "target_members": RawTable("user_id bigint", lambda raw: raw.where("user_id IS NOT NULL").distinct()),
    "holdout": RawTable("user_id bigint, items string", truth.holdout_pairs),
    "scored_submissions": RawTable("run string, user_id bigint, scored_items string", runs.scored_runs,
                                   runs.scored_run_quarantine, ("run", "user_id", "scored_items")),
    "similarity_lists": RawTable("learner string, id bigint, pairs string", similarity.similarity_lists),
    "rank_curve": RawTable("rank int, weight double", lambda raw: raw),
}


def import_tables(spark: SparkSession, raw_dir: str, header: bool = True, out_dir: str | None = None) -> DataFrame:
    """Load the text files ``raw_dir/<table>`` into typed tables and report what each gave.

    Writes every typed table under ``out_dir/<table>`` and what was rejected,
    with its reason, under ``out_dir/quarantine/<table>``; without ``out_dir``
    in a fresh folder under the shared checkpoint folder. Returns ``table,
    lines`` (data lines), ``loaded`` (rows of the typed table) and
    ``quarantined`` (lines rejected, repeats counted).
    """
    out = out_dir or job_folder(spark, "import")
    figures = None
    for name, table in RAW_TABLES.items():
        schema = StructType.fromDDL(table.columns)
        lines = read_lines(spark, f"{raw_dir}/{name}", schema, header)
        raw = lines.where("problem IS NULL").select(*schema.fieldNames())
        broken = lines.where("problem IS NOT NULL")
        rejected = quarantine_frame(broken, name, ["line"], "problem", ["line"])
        counts = [broken.select(F.lit(1).alias("one"))]
        if table.quarantine:
            rows = table.quarantine(raw)
            rejected = rejected.unionByName(rows)
            if table.keys:
                schema_of = ", ".join(f"{k} {schema[k].dataType.simpleString()}" for k in table.keys)
                kept = F.from_json("raw", schema_of.replace("scored_items", "text"))
                bad = rows.select(kept.alias("k")).select("k.*").distinct().toDF(*table.keys)
                rows = raw.join(bad, list(table.keys), "left_semi")
            counts.append(rows.select(F.lit(1).alias("one")))
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        table.typed(raw).write.mode("overwrite").parquet(f"{out}/{name}")
        one = F.count(F.lit(1))
        bad_lines = counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])
        row = (lines.agg(one.alias("lines")).crossJoin(spark.read.parquet(f"{out}/{name}").agg(one.alias("loaded")))
               .crossJoin(bad_lines.agg(one.alias("quarantined"))).select(F.lit(name).alias("table"), "*"))
        figures = row if figures is None else figures.unionByName(row)
    return figures


class ExportedInputs(Inputs):
    """The text files of a sample export in place of a data folder's tables."""

    NAMES = {"members": "user_profile", "postings": "items", "holdout": "test_set",
             "interactions": "interactions", "impressions": "impressions"}

    def raw(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(EXPORTS[self.NAMES[name]])
        return read_lines(self.spark, f"{self.data_dir}/{self.NAMES[name]}", schema).select(*schema.fieldNames())


def sample_dataset_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export a sample data set and report sizes, key coverage and ratios of what its files hold.

    The columns are those of ``dataset_report``. The files go to ``out_dir``
    or a fresh folder under the shared checkpoint folder.
    """
    out = out_dir or job_folder(spark, "sample_dataset")
    build_sample_dataset(spark, data_dir, out)
    return report(ExportedInputs(spark, out))
