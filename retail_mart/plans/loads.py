"""Audited feed loads: raw feed -> stage table -> dimension or fact, logged per step.

Each load runs under one job id. The stage step writes the cleaned rows,
stamped with `JOB_ID`, to a stage table: it adds them, or replaces the table
where the feed is a full delivery. The target step reads back only its own
run's stage rows (partition pruning on `JOB_ID`) and brings the dimension or
fact up to date. Both steps are logged in the process log with the rows they wrote.

Writing the stage and reading it back cuts the lineage between the steps, so a
lost executor in the target step recomputes from the stage table, not from the
raw files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart.operators import RunTable, VersionedTable, latest_per_key, non_null_keys, path_exists
from retail_mart.plans import mart, staging
from retail_mart.plans.audit import ProcessLog, new_job_id, step_summary, utc_now
from retail_mart.plans.sales import FACT_COLUMNS, SalesFact

#: Files that loads of landed files have finished with; a run that loads files counts once it is named here.
FILES_SCHEMA = "FEED string, FILE_NAME string, RUN int, STAGED_ROWS bigint, JOB_ID string"


@dataclass
class Warehouse:
    """Stage, mart and metadata tables under one root folder.

    With `waits`, stage rows and sales count only once their run's files are recorded with
    `record_files`, so a run that stops earlier leaves nothing behind that is read.
    """

    spark: SparkSession
    root: str
    clock: Callable[[], datetime] = field(default=utc_now)
    waits: bool = False

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.log = ProcessLog(self.spark, self.root, self.clock)

    def run_table(self, area: str, name: str) -> RunTable:
        """A table of the `stage` or `mart` area that loads add to or replace."""
        def finished() -> set[str]:
            return {row.JOB_ID for row in self.loaded_files().select("JOB_ID").distinct().collect()}

        return RunTable(self.spark, self.root, area, name, self.clock, finished)

    def stage_path(self, name: str) -> str:
        """The folder that holds a stage table's current content."""
        return self.run_table("stage", name).path()

    def read_stage(self, name: str, job_id: str) -> DataFrame:
        """One run's rows of a stage table (only that run's partition is read)."""
        return self.run_table("stage", name).read_run(job_id)

    def write_stage(self, df: DataFrame, name: str, job_id: str, mode: str, source: str | None = None) -> int:
        """Add one run's rows to a stage table (`append`) or make them its content (`overwrite`).

        `source` names what was loaded, for `has_loaded`.
        """
        return self.run_table("stage", name).write(df, job_id, mode, source=source, waits=self.waits)

    def has_loaded(self, name: str, source: str) -> bool:
        """Whether `source` is part of a stage table's content."""
        return any(run.SOURCE == source for run in self.run_table("stage", name).runs())

    def read_stage_table(self, name: str) -> DataFrame | None:
        """A stage table's current content without rows of runs that stopped, or None before its first load."""
        return self.run_table("stage", name).read()

    def loaded_files(self) -> DataFrame:
        """Every landed file that was loaded, with its feed, its run and its rows in the stage table."""
        path = f"{self.root}/meta/FILES_LOADED"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], FILES_SCHEMA)
        return self.spark.read.schema(FILES_SCHEMA).parquet(path)

    def record_files(self, files: DataFrame) -> None:
        """Finish a run by naming the files it loaded, in one file: all of them or none."""
        files.coalesce(1).write.mode("append").parquet(f"{self.root}/meta/FILES_LOADED")

    @property
    def sales(self) -> SalesFact:
        """The sales fact that all loads write."""
        return SalesFact(self.run_table("mart", config.FACT_EVENTS))

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.root, name)

    def read_table(self, name: str) -> DataFrame | None:
        """A mart table's current rows, or None before its first load."""
        if name == config.FACT_EVENTS:
            return self.sales.read() if self.sales.table.runs() else None
        return self.table(name).read()


def _stamp(df: DataFrame, job_id: str) -> DataFrame:
    """Stamp one run's id on every row (a literal, identical on every row)."""
    return df.withColumn("JOB_ID", F.lit(job_id))


MART_VERSION = ["SOURCE_TIME", "SOURCE_FILE", "LOADED_AT"]
MART_LINEAGE = ["SOURCE_TIME", "SOURCE_FILE", "LOADED_AT", "JOB_ID"]


def merge_latest_delivery(wh: Warehouse, current: DataFrame | None, incoming: DataFrame, keys: list[str],
                          job_id: str) -> DataFrame:
    """Upsert keeping, per key, the row of the latest delivery (then the latest load).

    Incoming rows carry SOURCE_TIME and SOURCE_FILE; they are stamped with the
    run's job id and load time. A reload of the same files changes nothing but
    the job id, and loading an older delivery after a newer one never replaces
    the newer rows.
    """
    stamped = _stamp(non_null_keys(incoming, keys), job_id).withColumn("LOADED_AT", F.lit(wh.clock()))
    rows = stamped if current is None else current.unionByName(stamped)
    return latest_per_key(rows, keys, MART_VERSION)


STORE_STAGE_COLUMNS = ["STORE_NBR", "CITY", "STATE", "TYPE", "CLUSTER", "FILE_NAME", "FILE_TIME"]


def load_stores_csv(wh: Warehouse, store_rows: DataFrame, job_id: str | None = None) -> DataFrame:
    """stores.csv -> replace the stores stage. Returns this run's stage rows."""
    job_id = job_id or new_job_id()
    with wh.log.step(job_id, "stage_tmp_stores") as step:
        staged = staging.stage_stores_csv(store_rows).select(
            *STORE_STAGE_COLUMNS[:5],
            F.lit(None).cast("string").alias("FILE_NAME"),
            F.lit(None).cast("timestamp").alias("FILE_TIME"),
        )
        step.rows = wh.write_stage(staged, config.TMP_STORES, job_id, "overwrite")
    return wh.read_stage(config.TMP_STORES, job_id).select(*STORE_STAGE_COLUMNS[:5])


def load_stores_json(wh: Warehouse, store_docs: DataFrame, job_id: str | None = None) -> DataFrame:
    """Store JSON files -> append to the stores stage -> upsert the store dimension."""
    job_id = job_id or new_job_id()
    with wh.log.step(job_id, "stage_tmp_stores") as step:
        staged = staging.stage_stores_json(staging.parse_store_docs(store_docs)).select(*STORE_STAGE_COLUMNS)
        step.rows = wh.write_stage(staged, config.TMP_STORES, job_id, "append")
    dim = wh.table(config.DIM_STORES)
    with wh.log.step(job_id, "target_dim_stores") as step:
        incoming = mart.store_dimension(wh.read_stage(config.TMP_STORES, job_id), with_source=True)
        step.rows = dim.commit(merge_latest_delivery(wh, dim.read(), incoming, ["STORE_KEY"], job_id), job_id,
                               wh.clock)
    return dim.read().drop(*MART_LINEAGE)


def load_items(wh: Warehouse, item_lines: DataFrame, job_id: str | None = None) -> DataFrame:
    """Item CSV lines -> append to the items stage -> upsert the item dimension."""
    job_id = job_id or new_job_id()
    with wh.log.step(job_id, "stage_tmp_items") as step:
        staged = staging.stage_items(staging.parse_item_lines(item_lines))
        step.rows = wh.write_stage(staged, config.TMP_ITEMS, job_id, "append")
    dim = wh.table(config.DIM_ITEMS)
    with wh.log.step(job_id, "target_dim_items") as step:
        incoming = mart.item_dimension(wh.read_stage(config.TMP_ITEMS, job_id), with_source=True)
        step.rows = dim.commit(merge_latest_delivery(wh, dim.read(), incoming, ["ITEM_KEY"], job_id), job_id,
                               wh.clock)
    return dim.read().drop(*MART_LINEAGE)


def load_holidays(wh: Warehouse, holiday_rows: DataFrame, job_id: str | None = None,
                  start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """Holiday list -> append the best row per date to the stage -> rebuild the date dimension."""
    job_id = job_id or new_job_id()
    with wh.log.step(job_id, "stage_tmp_holidays_events") as step:
        staged = staging.stage_holidays(holiday_rows)
        step.rows = wh.write_stage(staged, config.TMP_HOLIDAYS_EVENTS, job_id, "append")
    dim = wh.table(config.DIM_DATE)
    with wh.log.step(job_id, "target_dim_date") as step:
        holidays = wh.read_stage(config.TMP_HOLIDAYS_EVENTS, job_id)
        rebuilt = _stamp(mart.date_dimension(wh.spark, holidays, start, end), job_id)
        step.rows = dim.commit(rebuilt, job_id, wh.clock)
    return dim.read().drop("JOB_ID")


EVENT_STAGE_COLUMNS = ["ID", "DATE", "STORE_NBR", "ITEM_NBR", "ONPROMOTION"]


def load_events(wh: Warehouse, event_rows: DataFrame, job_id: str | None = None) -> DataFrame:
    """Forecast-horizon events -> append unchanged (typed) to the events stage."""
    job_id = job_id or new_job_id()
    with wh.log.step(job_id, "stage_tmp_events") as step:
        staged = staging.stage_events(event_rows).select(*EVENT_STAGE_COLUMNS, "FILE_NAME")
        step.rows = wh.write_stage(staged, config.TMP_EVENTS, job_id, "append")
    return wh.read_stage(config.TMP_EVENTS, job_id).select(*EVENT_STAGE_COLUMNS)


def dimension_or_empty(wh: Warehouse, name: str, key: str) -> DataFrame:
    """A dimension's current version, or no keys before its first load."""
    dim = wh.read_table(name)
    if dim is None:
        dim = wh.spark.createDataFrame([], f"{key} int")
    return dim


def load_transactions(wh: Warehouse, traffic_rows: DataFrame, job_id: str | None = None,
                      start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """Transactions files -> append to the stage -> upsert the fact on (DATE, STORE_NBR)."""
    job_id = job_id or new_job_id()
    with wh.log.step(job_id, "stage_tmp_transactions") as step:
        staged = staging.stage_transactions(traffic_rows)
        step.rows = wh.write_stage(staged, config.TMP_TRANSACTIONS, job_id, "append")
    fact = wh.table(config.FACT_TRANSACTIONS)
    with wh.log.step(job_id, "target_fact_transactions") as step:
        stores = dimension_or_empty(wh, config.DIM_STORES, "STORE_KEY")
        staged = wh.read_stage(config.TMP_TRANSACTIONS, job_id)
        incoming = mart.transactions_fact(staged, stores, start, end, with_source=True)
        merged = merge_latest_delivery(wh, fact.read(), incoming, ["DATE", "STORE_NBR"], job_id)
        step.rows = fact.commit(_with_store_keys(merged, stores), job_id, wh.clock)
    return fact.read().drop(*MART_LINEAGE)


def _with_store_keys(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Transactions with their store keys looked up again, as a store may arrive after its first counts."""
    keyed = mart.resolve_key(transactions.drop("STORE_KEY"), "STORE_NBR", stores, "STORE_KEY", "STORE_KEY")
    return keyed.select(*transactions.columns)


def refresh_transaction_keys(wh: Warehouse, job_id: str) -> None:
    """Give transactions the keys of stores that were loaded after them."""
    fact = wh.table(config.FACT_TRANSACTIONS)
    current = fact.read()
    if current is not None:
        with wh.log.step(job_id, "target_fact_transactions") as step:
            stores = dimension_or_empty(wh, config.DIM_STORES, "STORE_KEY")
            step.rows = fact.commit(_with_store_keys(current, stores), job_id, wh.clock)


TRAIN_STAGE_COLUMNS = ["FILE_NAME", "FILE_TIME", "ID", "DATE", "STORE_NBR", "ITEM_NBR", "UNIT_SALES", "ONPROMOTION"]


def load_train_events(wh: Warehouse, train_rows: DataFrame, job_id: str | None = None,
                      start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """Train files -> overwrite the sales stage -> replace the sales fact, with resolved keys."""
    job_id = job_id or new_job_id()
    with wh.log.step(job_id, "stage_tmp_events") as step:
        staged = staging.stage_train_events(train_rows).select(*TRAIN_STAGE_COLUMNS)
        step.rows = wh.write_stage(staged, config.TMP_ALL_EVENTS, job_id, "overwrite")
    with wh.log.step(job_id, "target_fact_events") as step:
        stores = dimension_or_empty(wh, config.DIM_STORES, "STORE_KEY")
        items = dimension_or_empty(wh, config.DIM_ITEMS, "ITEM_KEY")
        step.rows = wh.sales.write(wh.read_stage(config.TMP_ALL_EVENTS, job_id), stores, items, job_id, "overwrite", start=start, end=end)
    return wh.sales.read().select(*FACT_COLUMNS)


FEEDS_IN_ORDER = (
    ("load_stores_csv", config.STORE_ROWS, load_stores_csv),
    ("load_stores_json", config.STORE_DOCS, load_stores_json),
    ("load_items", config.ITEM_LINES, load_items),
    ("load_holidays", config.HOLIDAY_ROWS, load_holidays),
    ("load_events", config.EVENT_ROWS, load_events),
    ("load_transactions", config.TRAFFIC_ROWS, load_transactions),
    ("load_train_events", config.TRAIN_ROWS, load_train_events),
)


def run_all_loads(wh: Warehouse, read_feed: Callable[[str], DataFrame]) -> DataFrame:
    """Run every feed load once, dimensions before facts, each under a fresh job id.

    Returns the process log of this run, one row per step.
    """
    job_ids = []
    for _, feed, load in FEEDS_IN_ORDER:
        job_id = new_job_id()
        job_ids.append(job_id)
        load(wh, read_feed(feed), job_id)
    return step_summary(wh.log.read(), job_ids)
