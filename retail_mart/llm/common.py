"""Small helpers that the operators share."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.session import new_run_folder, shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document that has an id, a null text as an empty one."""
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` under the shared folder and read it back, so that a lost executor never recomputes what led to it."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_uri(path: str) -> str:
    """`path` as a URI that pyarrow's file systems accept (`file:/x` becomes `file:///x`)."""
    if path.startswith("/"):
        return f"file://{path}"
    return re.sub(r"^(\w+):/(?!/)", r"\1:///", path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def in_chunks(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of about `max_bytes`, so that work per chunk pays off and memory stays bounded."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            held.append(part)
            size += part.nbytes
            if size >= max_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def cut(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the checkpoint folder that all executors share.

    A join with a table of sums made from its other side can only split a hot key if that
    table was cut; else the sum's own shuffle holds the key together.
    """
    shared_folder(df.sparkSession)  # sets a folder where a local session has none
    return df.checkpoint()


def usual_length(vectors: DataFrame, embedding: str) -> int:
    """The number of components that most vectors have; ties go to the larger one, and a table without vectors has 0."""
    lengths = vectors.where(F.col(embedding).isNotNull()).groupBy(F.size(embedding).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else 0


def direction(embedding: str, length: int) -> Column:
    """The vector as doubles if a cosine is defined for it, else null.

    It isn't for null and zero vectors, those that hold null or non-finite components, and
    those that don't have `length` components.
    """
    value = F.col(embedding).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(value) == length) & finite & F.exists(value, lambda x: x != 0), value)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors that have a direction, as rows of length one in double precision."""
    rows = np.array(column.to_pylist(), dtype=np.float64)
    rows = rows.reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def packed_rows(rows: np.ndarray) -> pa.Array:
    """Matrix rows as binary values, which Spark moves faster than arrays."""
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows, np.float64)], pa.binary())


def unpacked_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The matrix that `packed_rows` made."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def mixed(ids: np.ndarray) -> np.ndarray:
    """Numbers without the pattern that ids may have."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)).astype(np.int64)
