"""Sinks: stage tables (append / overwrite), versioned mart tables, external databases.

Every write reports how many rows it wrote through an `Observation`, counted
while the rows stream to storage, so no second pass over the data is needed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def sink_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Add rows to a Parquet table without deduplication; returns the rows written."""
    out, obs = _observed(df)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def sink_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace a Parquet table's contents; returns the rows written.

    Never overwrite a path the same plan reads from; mart tables use
    `VersionedTable`, which writes each version to a new folder instead.
    """
    out, obs = _observed(df)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def sink_connector(df: DataFrame, fmt: str, options: Mapping[str, str], table: str, mode: str = "append") -> int:
    """Write a named table of an external database through a connector.

    `options` come from the caller (URL, credentials, driver); the table goes in
    as `dbtable`. Works with any `DataFrameWriter` format that takes `dbtable`,
    such as `jdbc`. Returns the rows written.
    """
    out, obs = _observed(df)
    out.write.format(fmt).options(**dict(options)).option("dbtable", table).mode(mode).save()
    return int(obs.get["rows"])


_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("TABLE_NAME", T.StringType()),
        T.StructField("PATH", T.StringType()),
        T.StructField("JOB_ID", T.StringType()),
        T.StructField("COMMITTED_AT", T.TimestampType()),
        T.StructField("ROW_COUNT", T.LongType()),
        T.StructField("SEQ", T.LongType()),
    ]
)


class VersionedTable:
    """A mart table whose every refresh is written to a new folder.

    A refresh often reads the current version (an upsert), and Spark cannot
    overwrite a path it is reading. Each version therefore goes to its own
    folder, and a small append-only `TABLE_VERSIONS` table names the committed
    versions; readers take the newest by commit sequence (wall-clock
    nanoseconds, independent of any injected clock). A failed write leaves no
    committed version behind, so the previous one stays readable. One writer
    per table is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, versions_table: str = "TABLE_VERSIONS"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.versions_path = f"{self.root}/meta/{versions_table}"

    def _versions(self) -> DataFrame | None:
        if not path_exists(self.spark, self.versions_path):
            return None
        return self.spark.read.schema(_VERSIONS_SCHEMA).parquet(self.versions_path)

    def current_path(self) -> str | None:
        versions = self._versions()
        if versions is None:
            return None
        latest = (
            versions.where(F.col("TABLE_NAME") == self.name)
            .orderBy(F.col("SEQ").desc(), F.col("PATH").desc())
            .select("PATH")
            .limit(1)
            .collect()
        )
        return latest[0]["PATH"] if latest else None

    def read(self) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def commit(self, df: DataFrame, job_id: str, clock=None, partition_by: Sequence[str] = ()) -> int:
        """Write `df` as a new version and record it; returns the rows written."""
        now = (clock or _utc_now)()
        seq = time.time_ns()
        path = f"{self.root}/mart/{self.name}/version={seq}-{job_id}"
        rows = sink_overwrite(df, path, partition_by)
        values = (self.name, path, job_id, now, rows, seq)
        record = self.spark.range(1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, _VERSIONS_SCHEMA.fields)]
        )
        record.write.mode("append").parquet(self.versions_path)
        return rows


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
