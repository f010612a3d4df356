"""Operators: deduplication, upsert, change detection, sampling and sinks."""

from retail_mart.operators.changes import attribute_changes
from retail_mart.operators.dedup import latest_per_key, row_number_by_priority, spread, top1_per_key
from retail_mart.operators.run_tables import RunTable
from retail_mart.operators.sampling import bernoulli_sample
from retail_mart.operators.sinks import VersionedTable, path_exists, sink_append, sink_connector, sink_overwrite
from retail_mart.operators.upsert import non_null_keys, upsert

__all__ = [
    "RunTable",
    "VersionedTable",
    "attribute_changes",
    "bernoulli_sample",
    "latest_per_key",
    "non_null_keys",
    "path_exists",
    "row_number_by_priority",
    "sink_append",
    "sink_connector",
    "sink_overwrite",
    "spread",
    "top1_per_key",
    "upsert",
]
