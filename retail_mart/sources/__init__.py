"""Sources: feed tables, delivered CSV/JSON files, and parsers for text already in tables."""
from retail_mart.sources.parsing import csv_fields, parse_csv_lines, parse_json_documents
from retail_mart.sources.tables import read_feed

__all__ = [
    "csv_fields",
    "parse_csv_lines",
    "parse_json_documents",
    "read_feed",
]
