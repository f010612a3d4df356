"""Parquet tables that loads add to, run by run, or replace as a whole."""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_mart.operators.sinks import path_exists, sink_append

APPEND, OVERWRITE = "append", "overwrite"
RUNS_SCHEMA = ("TABLE_NAME string, PATH string, JOB_ID string, MODE string, SEQ bigint, LOADED_AT timestamp, ROW_COUNT bigint, "
               "SOURCE string, WAITS boolean, COLUMNS string")


def _run_folder(job_id: str) -> str:
    """The partition folder of one run, with special characters escaped as Spark reads them."""
    return "JOB_ID=" + re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", job_id)


class RunTable:
    """A table whose rows lie in one content folder, partitioned by the run (`JOB_ID`) that wrote them.

    A run that overwrites starts a new content folder, so a plain read of `path()` gives the new
    rows only, readers of the old folder are not disturbed, and nothing is deleted. Every run
    is recorded after its rows; `read()` leaves out rows of runs that stopped before that.
    Runs may also wait: they count once `finished()` names them, so that several tables change
    together. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, area: str, name: str, clock: Callable[[], datetime],
                 finished: Callable[[], set[str]]):
        self.spark, self.name, self.clock, self.finished = spark, name, clock, finished
        self.base = f"{root}/{area}/{name}"
        self.record_path = f"{root}/meta/TABLE_RUNS"

    def _recorded(self) -> list[Row]:
        """All recorded runs of this table, oldest first: one small row for each load."""
        if not path_exists(self.spark, self.record_path):
            return []
        records = self.spark.read.schema(RUNS_SCHEMA).parquet(self.record_path).where(F.col("TABLE_NAME") == self.name)
        return sorted(records.collect(), key=lambda run: run.SEQ)

    def runs(self) -> list[Row]:
        """The runs that make up the current content."""
        found = self._recorded()
        if any(run.WAITS for run in found):
            done = self.finished()
            found = [run for run in found if not run.WAITS or run.JOB_ID in done]
        return [run for run in found if run.PATH == found[-1].PATH]

    def path(self) -> str:
        """The folder of the current content."""
        runs = self.runs()
        return runs[-1].PATH if runs else f"{self.base}/content-0"

    def write(self, df: DataFrame, job_id: str, mode: str = APPEND, partition_by: Sequence[str] = (), source: str | None = None,
              waits: bool = False) -> int:
        """Write one run's rows and record it; returns the rows written. `source` names what was loaded."""
        seq = time.time_ns()
        path = f"{self.base}/content-{seq}" if mode == OVERWRITE else self.path()
        stamped = df.withColumn("JOB_ID", F.lit(job_id))
        # As a partition column, JOB_ID would have Spark sort all rows by a value that they share.
        rows = sink_append(stamped.drop("JOB_ID"), f"{path}/{_run_folder(job_id)}", partition_by)
        record = [(self.name, path, job_id, mode, seq, self.clock(), rows, source, waits, stamped.schema.json())]
        self.spark.createDataFrame(record, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.record_path)
        return rows

    def read_run(self, job_id: str) -> DataFrame:
        """One run's rows, whether or not it counts yet; only its partition is read."""
        return self._rows_of([next(run for run in reversed(self._recorded()) if run.JOB_ID == job_id)])

    def _rows_of(self, runs: list[Row]) -> DataFrame:
        columns = StructType.fromJson(json.loads(runs[-1].COLUMNS))
        return self.spark.read.schema(columns).parquet(runs[-1].PATH).where(F.col("JOB_ID").isin([run.JOB_ID for run in runs]))

    def read(self) -> DataFrame | None:
        """The current content, or None before the first run."""
        runs = self.runs()
        return self._rows_of(runs) if runs else None
