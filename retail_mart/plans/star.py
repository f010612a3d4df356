"""The star schema derived on the fly from a folder of raw feed tables.

Reports need the same cleaned inputs: current sales rows, the three dimensions
and the transactions fact. `Star` builds each lazily from the raw feeds with
the stage and mart plans, so a report only pays for what it reads.
`materialize` writes them once for a series of reports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart.plans import mart, staging
from retail_mart.plans.loads import MART_LINEAGE, Warehouse
from retail_mart.sources import read_feed


class Star:
    """Lazily derived stage and mart frames over one feed folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    @cached_property
    def staged_stores(self) -> DataFrame:
        return staging.stage_stores_json(staging.parse_store_docs(self.feed(config.STORE_DOCS)))

    @cached_property
    def dim_stores(self) -> DataFrame:
        return mart.store_dimension(self.staged_stores)

    @cached_property
    def staged_items(self) -> DataFrame:
        return staging.stage_items(staging.parse_item_lines(self.feed(config.ITEM_LINES)))

    @cached_property
    def dim_items(self) -> DataFrame:
        return mart.item_dimension(self.staged_items)

    @cached_property
    def staged_holidays(self) -> DataFrame:
        return staging.stage_holidays(self.feed(config.HOLIDAY_ROWS))

    @cached_property
    def dim_date(self) -> DataFrame:
        return mart.date_dimension(self.spark, self.staged_holidays)

    @cached_property
    def current_train(self) -> DataFrame:
        return mart.current_train_rows(self.feed(config.TRAIN_ROWS))

    @cached_property
    def sales(self) -> DataFrame:
        return mart.sales_rows(self.current_train)

    @cached_property
    def current_events(self) -> DataFrame:
        return mart.current_event_rows(self.feed(config.EVENT_ROWS))

    @cached_property
    def fact_transactions(self) -> DataFrame:
        staged = staging.stage_transactions(self.feed(config.TRAFFIC_ROWS))
        return mart.transactions_fact(staged, self.dim_stores)

    @cached_property
    def fact_sales(self) -> DataFrame:
        staged = staging.stage_train_events(self.feed(config.TRAIN_ROWS))
        return mart.sales_fact(staged, self.dim_stores, self.dim_items)


class LoadedStar(Star):
    """The star schema as loads have written it, so that reports follow every load and need no raw feeds."""

    def __init__(self, wh: Warehouse):
        super().__init__(wh.spark, wh.root)
        self.wh = wh

    def feed(self, name: str) -> DataFrame:
        raise LookupError(f"{name} is a raw feed; a loaded star only has mart tables and their stages")

    def _loaded(self, name: str) -> DataFrame:
        table = self.wh.read_table(name)
        if table is None:
            raise LookupError(f"{name} has not been loaded yet")
        return table.drop(*MART_LINEAGE)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return self._loaded(config.DIM_STORES)

    @cached_property
    def dim_items(self) -> DataFrame:
        return self._loaded(config.DIM_ITEMS)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._loaded(config.DIM_DATE)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return self._loaded(config.FACT_TRANSACTIONS)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._loaded(config.FACT_EVENTS)

    @cached_property
    def current_train(self) -> DataFrame:
        return mart.current_fact_rows(self.wh.sales.read())


MATERIALIZED = ("dim_stores", "dim_items", "dim_date", "current_events", "fact_transactions")


def materialize(star: Star, root: str) -> Star:
    """Write the star's derived tables once under `root` and return a star that reads them.

    Reports over the returned star scan the written tables instead of
    re-deriving them from raw feeds; the current sales rows (the one full
    shuffle of the sales feed) are written partitioned by sale month
    (`SALE_MONTH`, yyyy-MM), so readers that filter on it touch only those months.
    """
    spark = star.spark
    root = root.rstrip("/")
    out = Star(spark, star.folder)
    current = star.current_train.withColumn("SALE_MONTH", F.date_format("DATE", "yyyy-MM"))
    current.write.mode("errorifexists").partitionBy("SALE_MONTH").parquet(f"{root}/current_train")
    out.__dict__["current_train"] = spark.read.parquet(f"{root}/current_train").drop("SALE_MONTH")
    for name in MATERIALIZED:
        getattr(star, name).write.mode("errorifexists").parquet(f"{root}/{name}")
        out.__dict__[name] = spark.read.parquet(f"{root}/{name}")
    return out
