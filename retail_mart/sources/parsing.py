"""Parse delivered text that is already in a table: CSV lines and JSON documents.

Both parsers are built-in Spark expressions (regular-expression split and
`from_json`), so they run in whole-stage code and scale with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A comma that is outside double quotes: an even number of quotes follows it.
CSV_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields (array of text), honouring double quotes."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, CSV_FIELD_SEPARATOR, -1)


def unquote_field(field: Column) -> Column:
    """Remove enclosing double quotes and turn a doubled quote into one; empty becomes NULL."""
    quoted = field.rlike(r'^".*"$')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def parse_csv_lines(lines: DataFrame, line_col: str, names: list[str]) -> DataFrame:
    """Parse CSV text lines into the named text columns.

    Adds `_fields` (the field count). Records whose field count differs from
    `len(names)` keep NULL values and can be filtered on `_fields`.
    """
    fields = csv_fields(line_col)
    parsed = lines.withColumn("_parts", fields).withColumn("_fields", F.size("_parts"))
    n = len(names)
    for i, name in enumerate(names):
        value = unquote_field(F.get(F.col("_parts"), i))
        parsed = parsed.withColumn(name, F.when(F.col("_fields") == n, value))
    return parsed.drop("_parts")


def parse_json_documents(docs: DataFrame, doc_col: str, schema: T.StructType) -> DataFrame:
    """One row per JSON object of each document, fields bound by exact key.

    A document that is an array gives one row per element, an object one row,
    several objects in a row give their first only, and a document that is not
    complete JSON gives one row of NULLs. Values of string fields keep their
    JSON text when they are numbers, booleans, arrays or objects.
    """
    parsed = F.from_json(F.col(doc_col), T.ArrayType(schema))
    null_row = F.array(F.lit(None).cast(schema))
    rows = F.when(parsed.isNull(), null_row).otherwise(parsed)
    exploded = docs.withColumn("_obj", F.explode(rows))
    return exploded.select(
        *[c for c in docs.columns if c != doc_col],
        *[F.col("_obj").getField(f.name).alias(f.name) for f in schema.fields],
    )
