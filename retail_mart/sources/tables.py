"""Read the raw feed tables from a feed folder.

A feed folder holds one Parquet table per feed (`store_rows`, `store_docs`,
`item_lines`, `holiday_rows`, `traffic_rows`, `train_rows`, `event_rows`), each
the text of the delivered files with the file name and arrival time. The
`sources.files` readers produce the same layouts straight from CSV and JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed table of a feed folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
