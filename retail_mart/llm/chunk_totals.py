"""Totals over a corpus for keys that chunks of text ask about, and back to the chunks.

Work on tokens runs within chunks of a few MB, as whole arrays. What a chunk must know about
the rest of the corpus it asks for by key: each distinct key travels once a chunk with the
chunk's own sums, meets the same key of other chunks in a bucket, and the totals go back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart.session import new_run_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What a chunk wants to know: sorted distinct keys (uint64) and its own sums for them (int64, one row a sum).
Question = tuple[np.ndarray, np.ndarray]
#: Makes one row of answers for some keys from their totals (one row a sum).
Answer = Callable[[np.ndarray], np.ndarray]
#: A chunk's work: yields questions, is sent the answers in the same layout, and returns its result.
Work = Generator[Question, np.ndarray, pa.RecordBatch]


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte place by byte place."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that `packed` made."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def in_order(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes (uint64) sorted, and the place that each came from; equal ones stay in their order.

    Numbers sort many times faster than places do, so each place takes the last bits of its
    hash. Different hashes that only those bits told apart are put right afterwards.
    """
    bits = np.uint64(len(hashes).bit_length())
    marked = hashes >> bits
    marked <<= bits
    marked |= np.arange(len(hashes), dtype=np.uint64)
    marked.sort()
    marked &= (np.uint64(1) << bits) - np.uint64(1)
    order = marked.view(np.int64)
    found = hashes[order]
    if (found[1:] < found[:-1]).any():
        again = np.argsort(found, kind="stable")
        order, found = order[again], found[again]
    return found, order


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes, the first place of each, and where each given hash stands among them."""
    found, order = in_order(hashes)
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    starts = np.flatnonzero(new)
    place = np.empty(len(found), np.int64)
    place[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(found)))
    return found[starts], order[starts], place


def by_chunk(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written under the shared folder in buckets of its `chunk`, so that joins on it need no exchange.

    Nothing reads the exchanges behind it again, so Spark drops their files as soon as it is written.
    """
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES)
    name = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.bucketBy(buckets, "chunk").option("path", new_run_folder(spark, purpose)).saveAsTable(name)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    table = spark.table(name)  # knows its files from now on, so the catalog entry can go; the files stay
    spark.sql(f"drop table {name}")
    return table


def _asked(question: Question, chunk: int, buckets: int) -> pa.RecordBatch:
    """A chunk's question as one row for each bucket; buckets are ranges of keys."""
    keys, sums = question
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    names, starts = np.unique(bucket, return_index=True)
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
    return pa.record_batch({
        "bucket": pa.array(names.astype(np.int64)), "chunk": pa.array([chunk] * len(names), pa.int64()),
        "keys": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
        "sums": pa.array([packed(sums[:, a:b]) for a, b in spans], pa.binary())})


def _totals(rows: pa.Table, answer: Answer | None) -> pa.Table:
    """For one bucket: the answer for each chunk's keys, and on one row how many keys have a first total above zero.

    The last row of each answer marks the one entry among all chunks that speaks for its key.
    """
    keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in rows["keys"].to_pylist()]
    sums = np.concatenate([unpacked(s).reshape(-1, len(k)) for s, k in zip(rows["sums"].to_pylist(), keys)], axis=1)
    ends = np.cumsum(list(map(len, keys))).tolist()
    found, order = in_order(np.concatenate(keys))
    first = np.r_[True, found[1:] != found[:-1]]
    whole = np.add.reduceat(sums[:, order], np.flatnonzero(first), axis=1)
    known = int(np.count_nonzero(whole[0]))
    place, speaks = np.empty(len(found), np.int64), np.empty(len(found), np.int64)
    place[order], speaks[order] = np.cumsum(first) - 1, first
    replies = np.vstack([(answer(whole) if answer else whole)[:, place], speaks])
    return pa.table({
        "chunk": rows["chunk"], "bucket": rows["bucket"], "known": pa.array([known, *[0] * (len(keys) - 1)], pa.int64()),
        "totals": pa.array([packed(replies[:, a:b]) for a, b in zip([0, *ends], ends)], pa.binary())})


def _received(replies: list[dict]) -> np.ndarray:
    """One question's answer in the order of its keys."""
    parts = [unpacked(r["totals"]).reshape(2, -1) for r in sorted(replies or (), key=lambda r: r["bucket"])]
    return np.concatenate(parts, axis=1) if parts else np.zeros((2, 0), np.int64)


class ChunkTotals:
    """Runs the same work on every chunk, one question at a time.

    `chunks` must come from `by_chunk`. Each `ask` replays the work with the totals known so
    far up to its next question; `finish` gives the results. The row's `answered` tells the work
    how many of its questions have an answer, so that it can leave out their sums. Only questions and totals are
    shuffled, never chunks. `buckets` should grow with the corpus: a task holds one bucket.
    """

    def __init__(self, chunks: DataFrame, buckets: int) -> None:
        self.joined, self.buckets, self.steps = chunks, buckets, 0

    def _replay(self, work: Callable[[dict], Work], take: Callable, schema: str) -> DataFrame:
        steps = self.steps

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch[name][i].as_py() for name in batch.schema.names} | {"answered": steps}
                    own = work(row)
                    try:
                        question = next(own)
                        for step in range(steps):
                            question = own.send(_received(row[f"replies{step}"]))
                        result = take(question, row["chunk"])
                    except StopIteration as done:
                        result = done.value
                    yield result

        return self.joined.mapInArrow(run, schema)

    def ask(self, work: Callable[[dict], Work], answer: Answer | None = None) -> int:
        """Answer the next question of every chunk; returns how many keys have a first total above zero.

        A chunk is sent two rows: the total, or what `answer` makes of several, and a mark on
        the entry that speaks for its key, so that something can be added up once for each key.
        """
        buckets = self.buckets
        asked = self._replay(work, lambda question, chunk: _asked(question, chunk, buckets), "bucket long, chunk long, keys binary, sums binary")
        totals = asked.groupBy("bucket").applyInArrow(lambda rows: _totals(rows, answer), "chunk long, bucket long, known long, totals binary")
        replies = by_chunk(totals.groupBy("chunk").agg(
            F.sum("known").alias("known"), F.collect_list(F.struct("bucket", "totals")).alias(f"replies{self.steps}")), "chunk-replies")
        self.joined = self.joined.join(replies.drop("known").hint("shuffle_hash"), "chunk", "left")
        self.steps += 1
        return replies.agg(F.sum("known")).first()[0] or 0

    def finish(self, work: Callable[[dict], Work], schema: str) -> DataFrame:
        """The results of all chunks, once every question is answered."""
        return self._replay(work, lambda question, chunk: None, schema)
