"""Removal of repeated runs of lines, found by a suffix array over line ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart.llm.common import cut, table, texts_of

#: A repeated run counts from this many lines on ...
RUN_LINES = 4
#: ... and a single repeated line from this many bytes on.
LONG_LINE = 50


def ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """`suffixes` with `rank`, the number of rows whose `keys` sort before their own, and `size`, that of rows with equal keys.

    Keys are counted, sorted by range, and counted up within and across partitions, so no
    task sees more than its share; rows with equal keys form an interval of the suffix array.
    """
    groups = cut(suffixes.groupBy(*keys).agg(F.count("*").alias("size")).repartitionByRange(*keys)
                 .sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id()))
    before, shift = 0, {}
    for part, rows in groups.groupBy("part").agg(F.sum("size")).orderBy("part").collect():  # one row for each partition
        shift[part], before = before, before + rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if batch.num_rows:
                sizes, part = batch["size"].to_numpy(), batch["part"][0].as_py()
                at = shift[part] if at is None else at
                ends = sizes.cumsum() + at
                at = int(ends[-1])
                yield pa.record_batch([*(batch[k] for k in keys), pa.array(ends - sizes), batch["size"]], [*keys, "rank", "size"])

    schema = ", ".join(f"{k} long" for k in keys) + ", rank long, size long"
    return suffixes.join(groups.mapInArrow(run, schema), list(keys))


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """Lines (doc_id, line from 0, blank lines not counted) that belong to a later copy of a repeated run.

    A run of at least `run_lines` lines, or one line of at least `long_line` bytes, is
    repeated if it also starts earlier, by doc_id and then line. Blank lines, which are empty
    or hold only spaces, are passed over: they neither match nor end a run.

    Suffixes of the line-id sequences are sorted by their first line, then by twice as many
    lines each round, until the sorted prefix is as long as the shortest run that counts.
    Rows of equal rank are then the intervals whose common prefix is at least that long, and
    in each all but the first row start a later copy. A suffix alone in its interval is done.
    """
    line = F.col("line")
    lines = texts_of(docs).select("doc_id", F.posexplode(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")).alias("at", "line"))
    lines = lines.select("doc_id", "at", F.xxhash64(line).alias("id"), F.xxhash64(F.lit(1), line).alias("check"), F.octet_length(line).alias("bytes"))
    common = cut(lines.groupBy("id", "check").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1"))
    lines = cut(lines.join(common.drop("n"), ["id", "check"])
                .select("doc_id", "at", "id", "bytes", (F.struct("doc_id", "at") != F.col("first")).alias("later")))
    found = lines.where((F.col("bytes") >= long_line) & F.col("later")).select("doc_id", "at")
    if run_lines > 1:
        once = lines.select("doc_id", "at", "id").repartition("doc_id").distinct()  # a repeated row of a document adds nothing
        starts = cut(_run_starts(once, run_lines))
        found = found.union(starts.select("doc_id", F.explode(F.sequence("at", F.col("at") + run_lines - 1)).alias("at")))
    return found.distinct().select("doc_id", F.col("at").alias("line"))


def _run_starts(lines: DataFrame, run_lines: int) -> DataFrame:
    """Places (doc_id, at) where a run of `run_lines` lines starts that also starts earlier."""
    order = Window.partitionBy("doc_id").orderBy("at")
    last = F.max("at").over(Window.partitionBy("doc_id", "island"))
    lines = (lines.withColumn("island", F.col("at") - F.row_number().over(order))
             .withColumn("left", last - F.col("at") + 1).drop("island"))  # repeated lines in a row from here on
    suffixes, length = ranked(lines, "id").select("doc_id", "at", "left", "rank"), 1
    while length < run_lines:
        step = min(length, run_lines - length)  # two overlapping prefixes make up the last one
        after = suffixes.select("doc_id", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
        pairs = suffixes.where(F.col("left") >= length + step).join(after, ["doc_id", "at"])
        suffixes, length = cut(ranked(pairs.withColumnRenamed("rank", "own"), "own", "next")
                               .where("size > 1").select("doc_id", "at", "left", "rank")), length + step
    first = cut(suffixes.groupBy("rank").agg(F.min(F.struct("doc_id", "at")).alias("first")))
    return suffixes.join(first, "rank").where(F.struct("doc_id", "at") != F.col("first")).select("doc_id", "at")


def without_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """Every document without the lines that `repeated_lines` finds.

    Rows out: (doc_id, n_lines, n_removed, text). Blank lines stay. A null text counts as
    empty; a document that only repeats earlier ones keeps its row without those lines.
    """
    gone = repeated_lines(docs, run_lines, long_line).groupBy("doc_id").agg(F.collect_list("line").alias("gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist()):
                lines = text.split("\n")
                if gone:
                    filled = [at for at, line in enumerate(lines) if line.strip(" ")]
                    drop = {filled[at] for at in gone}
                    text = "\n".join(line for at, line in enumerate(lines) if at not in drop)
                rows.append((len(lines), len(gone or ()), text))
            if rows:
                counts, removed, texts = zip(*rows)
                yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                      ["doc_id", "n_lines", "n_removed", "text"])

    return texts_of(docs).join(gone, "doc_id", "left").mapInArrow(run, "doc_id long, n_lines long, n_removed long, text string")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated runs of lines."""
    return without_repeated_lines(table(spark, folder, "documents"))
