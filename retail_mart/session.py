"""Session settings and the shared work folder.

The caller owns the session. `build_session` is a convenience for scripts and
tests; on a cluster, pass your own session and set `spark.checkpoint.dir` to a
shared folder (HDFS, S3, ABFS...). Loads write their tables under that folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job here relies on: adaptive execution for runtime re-planning
# (coalescing small shuffles, splitting skewed partitions, broadcasting small
# join sides by their measured size) and a fixed UTC session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "retail_mart",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    folder is created and set as the checkpoint folder. On a cluster an unset
    folder is an error: a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running loads")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retail-mart-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` under the shared folder and read it back.

    What led to it is then computed once, however often it is used, and never again
    after a lost executor.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
