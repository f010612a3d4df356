"""Fixed schemas of the raw feeds as their CSV and JSON files are laid out.

Schemas are applied on read; nothing is inferred. Raw layouts are all text so
that typing happens once, in `retail_mart.functions`, with rules that do not
depend on the reader or on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# stores.csv: store_nbr, city, state, type, cluster
STORES_CSV_TEXT = _text("store_nbr", "city", "state", "type", "cluster")
# stores JSON objects: the same five keys, matched case-sensitively
STORES_JSON = _text("store_nbr", "city", "state", "type", "cluster")
# items.csv
ITEMS_CSV_TEXT = _text("item_nbr", "family", "class", "perishable")
# holidays_events.csv
HOLIDAYS_CSV_TEXT = _text("date", "type", "locale", "locale_name", "description", "transferred")
# transactions.csv
TRANSACTIONS_CSV_TEXT = _text("date", "store_nbr", "transactions")
# events.csv (forecast horizon)
EVENTS_CSV_TEXT = _text("id", "date", "store_nbr", "item_nbr", "onpromotion")
# train.csv (sales history)
TRAIN_CSV_TEXT = _text("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion")
