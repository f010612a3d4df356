"""Export the mart to named tables of an external database through a connector.

The caller passes the connector format (for example `jdbc`) and its options
(URL, driver, credentials); each table is written with `dbtable` set to its
name. Options may differ per table through `options_for`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from retail_mart import config
from retail_mart.operators import sink_connector
from retail_mart.plans.loads import MART_LINEAGE, Warehouse

EXPORTED_TABLES = (config.DIM_STORES, config.DIM_ITEMS, config.FACT_TRANSACTIONS, config.FACT_EVENTS)

_SCHEMA = "TABLE_NAME string, ROWS_WRITTEN bigint"


def export_mart(wh: Warehouse, fmt: str, options_for: Callable[[str], Mapping[str, str]],
                tables: tuple[str, ...] = EXPORTED_TABLES, mode: str = "overwrite") -> DataFrame:
    """Write the current version of each mart table through the connector; report rows written.

    Each export replaces the target's rows, so repeating one changes nothing; databases
    are asked to empty the table rather than drop it, which keeps its definition. The
    load's own columns (job, source file, times, sale month) stay behind. Pass `append`
    to add to tables that others write too.
    """
    written = []
    for name in tables:
        table = wh.read_table(name)
        if table is None:
            continue
        rows = table.drop(*MART_LINEAGE, "SALE_MONTH")
        written.append((name, sink_connector(rows, fmt, {"truncate": "true", **options_for(name)}, name, mode)))
    return wh.spark.createDataFrame(written, _SCHEMA)


def same_options(options: Mapping[str, str]) -> Callable[[str], Mapping[str, str]]:
    """One set of connector options for every table (the usual case for a database)."""
    return lambda _name: options


FORMAT_KEY = "retail_mart.export.format"
OPTION_PREFIX = "retail_mart.export.option."


def connector_from_session(spark: SparkSession, fallback_root: str) -> tuple[str, Callable[[str], Mapping[str, str]]]:
    """The connector format and options named in the session settings.

    `retail_mart.export.format` names the format (for example `jdbc`) and every
    `retail_mart.export.option.<name>` setting becomes a connector option (for
    example `url`, `driver`, `user`). Without a format the tables are written
    through the Parquet file connector, one folder per table under
    `fallback_root`.
    """
    fmt = spark.conf.get(FORMAT_KEY, None)
    options = {k[len(OPTION_PREFIX):]: v for k, v in spark.conf.getAll.items() if k.startswith(OPTION_PREFIX)}
    if fmt:
        return fmt, same_options(options)
    return "parquet", lambda name: {**options, "path": f"{fallback_root}/{name}"}
