"""Process log: the start and end of every load step, under one job id per load.

Each step appends a STARTED row, then a SUCCEEDED row with the rows it wrote,
or a FAILED row with the error class (never the message, which could echo
connection options) before the error propagates. The log is an append-only
Parquet table; `step_summary` pairs start and end rows per step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STARTED, SUCCEEDED, FAILED = "STARTED", "SUCCEEDED", "FAILED"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("JOB_ID", T.StringType()),
        T.StructField("STEP", T.StringType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("LOGGED_AT", T.TimestampType()),
        T.StructField("ROW_COUNT", T.LongType()),
        T.StructField("ERROR_CLASS", T.StringType()),
    ]
)


def literal_row(values: tuple, schema: T.StructType) -> list:
    """Columns of one row of literals typed by `schema` (a cheap one-row DataFrame)."""
    return [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields)]


def new_job_id() -> str:
    """A fresh random identifier for one load run."""
    return str(uuid.uuid4())


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class StepResult:
    """Filled in by a step body: the number of rows the step wrote."""

    def __init__(self) -> None:
        self.rows: int | None = None


class ProcessLog:
    """Append-only log of load steps in `<root>/meta/PROCESS_LOG`."""

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], datetime] = utc_now):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/meta/PROCESS_LOG"
        self.clock = clock

    def record(self, job_id: str, step: str, status: str, rows: int | None = None,
               error_class: str | None = None) -> None:
        values = (job_id, step, status, self.clock(), rows, error_class)
        self.spark.range(1).select(*literal_row(values, LOG_SCHEMA)).write.mode("append").parquet(self.path)

    def record_many(self, entries: Iterable[tuple[str, str, str, int | None]], at: datetime | None = None) -> None:
        """Append several (job_id, step, status, rows) entries in one write, as of `at` or now."""
        now = at or self.clock()
        rows = [(job_id, step, status, now, n, None) for job_id, step, status, n in entries]
        if rows:
            self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(self.path)

    @contextmanager
    def step(self, job_id: str, step: str):
        """Log the start, run the body, then log success with its row count or failure."""
        self.record(job_id, step, STARTED)
        result = StepResult()
        try:
            yield result
        except BaseException as exc:
            self.record(job_id, step, FAILED, error_class=type(exc).__name__)
            raise
        self.record(job_id, step, SUCCEEDED, rows=result.rows)

    def read(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)


def step_summary(log: DataFrame, job_ids: Iterable[str] | None = None) -> DataFrame:
    """One row per logged step: final status, rows written, start and end times."""
    if job_ids is not None:
        log = log.where(F.col("JOB_ID").isin(list(job_ids)))
    ended = F.col("STATUS") != STARTED
    out = log.groupBy("JOB_ID", "STEP").agg(
        F.max_by(F.when(ended, F.col("STATUS")), F.when(ended, F.col("LOGGED_AT"))).alias("STATUS"),
        F.max(F.when(ended, F.col("ROW_COUNT"))).alias("ROW_COUNT"),
        F.min(F.when(~ended, F.col("LOGGED_AT"))).alias("STARTED_AT"),
        F.max(F.when(ended, F.col("LOGGED_AT"))).alias("ENDED_AT"),
    )
    return out.select(
        "JOB_ID", "STEP", F.coalesce("STATUS", F.lit(STARTED)).alias("STATUS"), "ROW_COUNT", "STARTED_AT", "ENDED_AT"
    )
