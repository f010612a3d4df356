"""The sales fact: one table that full loads replace and that scheduled and per-file loads add to.

Sales may arrive before their store or item. Such rows are open: they keep key -1 until a load
that brings dimension rows looks them up again and writes them anew ("carries" them). Each
load therefore costs its own rows plus the open ones, never the whole fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart import functions as rf
from retail_mart.operators import RunTable
from retail_mart.plans import mart

FACT_COLUMNS = ["ID", "DATE", "STORE_NBR", "ITEM_NBR", "DATE_KEY", "STORE_KEY", "ITEM_KEY", "UNIT_SALES", "ONPROMOTION"]
SOURCE_COLUMNS = ["SOURCE_FILE", "SOURCE_TIME"]
EMPTY_SCHEMA = ("ID int, DATE date, STORE_NBR int, ITEM_NBR string, DATE_KEY int, STORE_KEY int, ITEM_KEY int, "
                "UNIT_SALES decimal(18,3), ONPROMOTION boolean, SOURCE_FILE string, SOURCE_TIME timestamp")
CARRY = "carry"


class SalesFact:
    """The sales fact over a run table, with its open rows."""

    def __init__(self, table: RunTable):
        self.table = table

    def read(self) -> DataFrame:
        """All sales with their source file and its time; rows carried on count as last written."""
        return self._rows(only_open=False)

    def added_since(self, seq: int) -> DataFrame:
        """Rows that runs after the one numbered `seq` wrote."""
        later = [run.JOB_ID for run in self.table.runs() if run.SEQ > seq]
        return self.table.read().where(F.col("JOB_ID").isin(later)).select(*FACT_COLUMNS, *SOURCE_COLUMNS)

    def _rows(self, only_open: bool) -> DataFrame:
        runs = self.table.runs()
        if not runs:
            return self.table.spark.createDataFrame([], EMPTY_SCHEMA)
        carried = max((run.SEQ for run in runs if run.MODE == CARRY), default=0)
        is_open = ~F.col("SETTLED") & F.col("JOB_ID").isin([run.JOB_ID for run in runs if run.SEQ >= carried])
        rows = self.table.read()
        return rows.where(is_open if only_open else F.col("SETTLED") | is_open).select(*FACT_COLUMNS, *SOURCE_COLUMNS)

    def write(self, staged: DataFrame | None, stores: DataFrame, items: DataFrame, job_id: str, mode: str, waits: bool = False,
              start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> int:
        """Write one run's staged sales with their keys; returns the rows written.

        `mode` is `overwrite` (these rows become the fact), `append`, or `carry`: append, and look
        up open rows of earlier runs again. Rows lie by sale month (`SALE_MONTH`, yyyy-MM).
        """
        facts = self.table.spark.createDataFrame([], EMPTY_SCHEMA)
        if staged is not None:
            facts = mart.sales_fact(staged, stores, items, start, end, keep=("FILE_NAME", "FILE_TIME")).withColumnsRenamed(
                {"FILE_NAME": "SOURCE_FILE", "FILE_TIME": "SOURCE_TIME"}).select(*FACT_COLUMNS, *SOURCE_COLUMNS)
        if mode == CARRY:
            opened = mart.resolve_key(self._rows(only_open=True).drop("STORE_KEY", "ITEM_KEY"), "STORE_NBR", stores, "STORE_KEY", "STORE_KEY")
            facts = facts.unionByName(mart.resolve_key(opened, rf.lenient_int("ITEM_NBR"), items, "ITEM_KEY", "ITEM_KEY"))
        waiting = (((F.col("STORE_KEY") == -1) & F.col("STORE_NBR").isNotNull())
                   | ((F.col("ITEM_KEY") == -1) & rf.lenient_int("ITEM_NBR").isNotNull()))
        rows = facts.withColumns({"SETTLED": ~waiting, "SALE_MONTH": F.date_format("DATE", "yyyy-MM")})
        # Gather each month in few files; adaptive execution still splits large months.
        return self.table.write(rows.hint("rebalance", F.col("SALE_MONTH")), job_id, mode, ["SETTLED", "SALE_MONTH"], waits=waits)
