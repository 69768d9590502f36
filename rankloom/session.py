"""Spark session settings and shared storage locations.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session, whose
executors all run on this machine, may do without that setting.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package: adaptive execution re-plans
# joins and shuffle sizes at runtime and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "rankloom",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Looks at ``spark.checkpoint.dir`` first, then at a folder set with
    ``SparkContext.setCheckpointDir``. Where neither is set, a session whose
    executors are threads of this process gets a temporary folder; on a
    cluster this is an error, since jobs must not fall back to a folder that
    only one machine can see.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context = spark.sparkContext
    jdir = context._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rankloom-checkpoints-"))
        return str(context._jsc.sc().getCheckpointDir().get()).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rankloom/{job}-{uuid.uuid4().hex[:12]}"


def data_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return the table written for it.

    The files live in the shared checkpoint folder, so the result survives the
    loss of the executors that computed it. They are Parquet, so later steps
    read only the columns they need, and counting rows reads no column at all.
    """
    folder = job_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
