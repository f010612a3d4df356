"""Domain constants of the grocery feeds: calendar span, forecast horizon, table names."""

from __future__ import annotations

# Sales history and forecast horizon covered by the feeds.
TRAIN_START = "2019-01-01"
TRAIN_END = "2024-06-30"
HORIZON_START = "2024-07-01"
HORIZON_END = "2024-07-16"

# The date dimension spans the history and the horizon.
CALENDAR_START = TRAIN_START
CALENDAR_END = HORIZON_END

# Locale labels in priority order for choosing one holiday row per date.
LOCALE_PRIORITY = ("National", "Regional", "Local")
WORK_DAY = "Work Day"

# Raw feed tables, one Parquet table per feed in a feed folder.
STORE_ROWS = "store_rows"
STORE_DOCS = "store_docs"
ITEM_LINES = "item_lines"
HOLIDAY_ROWS = "holiday_rows"
TRAFFIC_ROWS = "traffic_rows"
TRAIN_ROWS = "train_rows"
EVENT_ROWS = "event_rows"

# Stage, mart and metadata tables written by the loads.
TMP_STORES = "TMP_STORES"
TMP_ITEMS = "TMP_ITEMS"
TMP_HOLIDAYS_EVENTS = "TMP_HOLIDAYS_EVENTS"
TMP_TRANSACTIONS = "TMP_TRANSACTIONS"
TMP_EVENTS = "TMP_EVENTS"
TMP_ALL_EVENTS = "TMP_ALL_EVENTS"
DIM_STORES = "DIM_STORES"
DIM_ITEMS = "DIM_ITEMS"
DIM_DATE = "DIM_DATE"
FACT_EVENTS = "FACT_EVENTS"
FACT_TRANSACTIONS = "FACT_TRANSACTIONS"
PROCESS_LOG = "PROCESS_LOG"
TABLE_VERSIONS = "TABLE_VERSIONS"
QUARANTINE_TRAIN = "QUARANTINE_TRAIN_ROWS"
