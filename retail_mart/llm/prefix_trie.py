"""Prefix trie over conversations: turns that several of them share are stored and counted once.

Totals of subtrees are worked out by time-forward processing: nodes come deepest level first
and send their totals to their parents through a priority queue that spills, first within
shards of whole subtrees, then over what lies above the shards.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from pickle import dump, load

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.llm.common import cut

#: Messages that a queue holds in memory.
QUEUE_ROWS = 200_000
#: A shard holds at most so many times the root of the number of turns, so shards and what lies above them grow alike.
SHARD_FACTOR = 4
ID_BLOCK = 4096
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
KEYS = ["key1", "key2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
OUT_SCHEMA = "key1 long, key2 long, parent1 long, parent2 long, is_root boolean, " + ", ".join(f"{c} long" for c in NODE_COLUMNS)


class SpillingQueue:
    """A priority queue whose larger half goes to a scratch file of this task whenever it is full."""

    def __init__(self, limit: int = QUEUE_ROWS) -> None:
        self.limit = limit
        self.held: list[tuple] = []
        self.runs: list[tuple] = []  # a heap of (next item, number, file)
        self.count = 0

    def push(self, item: tuple) -> None:
        """Add an item."""
        heappush(self.held, item)
        if len(self.held) > self.limit:
            self.held.sort()
            run = tempfile.TemporaryFile()
            for spilled in self.held[self.limit // 2:]:
                dump(spilled, run)
            del self.held[self.limit // 2:]
            heapify(self.held)
            run.seek(0)
            self._queue_run(run)

    def _queue_run(self, run) -> None:
        try:
            heappush(self.runs, (load(run), self.count, run))
            self.count += 1
        except EOFError:
            run.close()

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Take out the items that begin with `key`, which nothing in the queue precedes."""
        size = len(key)
        while self.held and self.held[0][:size] == key:
            yield heappop(self.held)
        while self.runs and self.runs[0][0][:size] == key:
            item, _, run = heappop(self.runs)
            self._queue_run(run)
            yield item


def _with_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each subtree's totals to its node; nodes come by descending depth, then by key.

    A node already has totals of subtrees that were worked out elsewhere. A shard's root
    sends nothing, as its parent is elsewhere.
    """
    queue = SpillingQueue()
    for batch in batches:
        columns = batch.to_pydict()
        totals: list[tuple] = []
        for depth, key1, key2, parent1, parent2, is_root, children, leaves, saved in zip(*(columns[c] for c in (
                "depth", *KEYS, "parent1", "parent2", "is_root", *TOTALS))):
            for message in queue.pop_all((-depth, key1, key2)):
                children += 1
                leaves += message[3]
                saved += message[4]
            leaves = leaves or 1
            totals.append((children, leaves, saved))
            if not is_root:
                queue.push((1 - depth, parent1, parent2, leaves, saved))
        for name, values in zip(TOTALS, zip(*totals)):
            columns[name] = values
        yield pa.record_batch([pa.array(columns[f.name], f.type) for f in batch.schema], schema=batch.schema)


def time_forward(nodes: DataFrame) -> DataFrame:
    """`nodes` with the totals of their subtrees; each partition must hold whole subtrees."""
    return nodes.sortWithinPartitions(F.desc("depth"), *KEYS).mapInArrow(_with_totals, OUT_SCHEMA)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their `depth`: 1 for a conversation's first turn, nulls first, and so on; equal numbers go by role and text."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select("conv_id", "role", "text", F.row_number().over(order).alias("depth"))


def _paths(turns: DataFrame) -> DataFrame:
    """For each turn, the key of the conversation so far and of what came before it.

    A key is the exclusive or of 128-bit hashes of (depth, role, text), so a running window
    gives it without holding a conversation.
    """
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    own = numbered_turns(turns).select(
        "conv_id", "depth", F.length("text").cast("long").alias("chars"), F.xxhash64("depth", "role", "text").alias("own1"),
        F.xxhash64("text", F.lit("second"), "role", "depth").alias("own2"))
    keyed = own.withColumns({"key1": F.bit_xor("own1").over(so_far), "key2": F.bit_xor("own2").over(so_far), "size": F.count("*").over(whole)})
    return keyed.select("conv_id", F.col("depth").cast("long").alias("depth"), "chars", "size", *KEYS,
                        F.col("key1").bitwiseXOR(F.col("own1")).alias("parent1"), F.col("key2").bitwiseXOR(F.col("own2")).alias("parent2"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its sorted blocks of ids."""
    key, digest, out = None, sha256(), []
    for batch in batches:
        for *own, ids in zip(*(batch[c].to_pylist() for c in (*KEYS, "ids"))):
            if own != key:
                if key:
                    out.append((*key, digest.hexdigest()))
                key, digest = own, sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=[*KEYS, "ends_sha256"])
            out = []
    if key:
        yield pa.record_batch([pa.array([v]) for v in (*key, digest.hexdigest())], names=[*KEYS, "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids that end at each node.

    Ids are first joined in blocks, so that a node where very many conversations end is sorted by many tasks.
    """
    blocks = (ends.withColumn("block", F.expr(f"conv_id div {ID_BLOCK}")).groupBy(*KEYS, "block")
              .agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))
    return blocks.repartition(*KEYS).sortWithinPartitions(*KEYS, "block").select(*KEYS, "ids").mapInArrow(
        _digests, "key1 long, key2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie: one for each distinct beginning of conversations, and the empty root.

    `turns` holds (conv_id, turn, role, text); `conversations` (conv_id) may name more
    conversations, those without turns included. Null roles and texts count as empty, rows
    without conv_id are left out, and no conversation gives no node. Rows out: conv_id, the
    smallest conversation that begins so; depth in turns; parent_conv_id; n_convs that begin so;
    n_children; n_leaves and saved_tokens of its subtree; ends_sha256 of the conversations that
    end there. A node's turn is stored once instead of n_convs times, which saves (n_convs - 1)
    times its length in characters. `node_turns` gives roles and texts.

    Shards are subtrees under which few turns lie, so a common first turn is split. Above them
    one task streams what is left: about the root of the number of turns times the usual depth,
    and all but the end of a conversation that is longer than a shard.
    """
    paths = cut(_paths(turns))
    ids = paths.where("depth = 1").select("conv_id", "size")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("size"))
        ids = ids.union(named).groupBy("conv_id").agg(F.max("size").alias("size"))
    least, count, total = ids.agg(F.min("conv_id"), F.count("*"), F.sum("size")).first()
    limit = SHARD_FACTOR * math.isqrt(total or 0)

    nodes = cut(paths.groupBy(*KEYS).agg(F.min("conv_id").alias("node_conv"), F.count("*").alias("n_convs"), F.sum(F.col("size") - F.col("depth") + 1).alias("below")))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    small = F.col("below") <= limit
    placed = (paths.join(nodes, KEYS).withColumns({
        "shard": F.first(F.when(small, F.col("key1")), ignorenulls=True).over(so_far),
        "parent_conv_id": F.coalesce(F.lag("node_conv").over(so_far), F.lit(least)),
        "is_root": small & F.coalesce(F.lag("below").over(so_far) > limit, F.lit(True))}).where("conv_id = node_conv"))
    zero = F.lit(0).cast("long")
    placed = cut(placed.select(
        *KEYS, "parent1", "parent2", "is_root", "conv_id", "depth", "parent_conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"), "shard"))

    sharded = cut(time_forward(placed.where("shard is not null").repartition("shard").drop("shard")))
    sent = (sharded.where("is_root").groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2"))
            .agg(F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s")))
    root = turns.sparkSession.createDataFrame([(0, 0, 0, 0, True, least, 0, None, count, 0, 0, 0)] if count else [], OUT_SCHEMA)
    above = placed.where("shard is null").drop("shard").union(root).join(sent, KEYS, "left").na.fill(0, ["c", "l", "s"]).withColumns({
        "n_children": F.col("c"), "n_leaves": F.col("l"), "saved_tokens": F.col("saved_tokens") + F.col("s")}).drop("c", "l", "s")
    whole = sharded.union(time_forward(above.coalesce(1)))

    ends = paths.where("depth = size").select("conv_id", *KEYS).union(ids.where("size = 0").select("conv_id", zero, zero))
    return whole.join(end_digests(ends), KEYS, "left").select(*NODE_COLUMNS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def node_turns(turns: DataFrame, nodes: DataFrame) -> DataFrame:
    """`nodes` with the role and text of each one's last turn; the root has none."""
    return nodes.join(numbered_turns(turns), ["conv_id", "depth"], "left")
