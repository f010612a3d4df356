"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.common import cut, table, text_bytes, texts_of
from retail_mart.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that one BK-tree takes in; a larger bucket is spread over several trees.
TREE_SIZE = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the hashes of its word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle has one shingle of all of them; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits long) of every document; `bits` holds the fingerprint as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch["text"])], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))})

    return texts_of(docs).mapInArrow(run, "doc_id long, bits long")


class BKTree:
    """Numbers under Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        """Hang `value` where its distances lead."""
        new, node = len(self.values), 0
        self.values.append(value)
        self.children.append({})
        while node != new:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)

    def within(self, value: int, radius: int) -> list[int]:
        """Places of all numbers at most `radius` from `value`; other edges can't lead to one."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            if children:
                open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (as places in `values`) that join all numbers within `radius` of each other, directly or by steps."""
    tree, root, links = BKTree(), list(range(len(values))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            a, b = top(i), top(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, j))
        tree.add(value)
    return links


def _bucket_keys(max_bits: int) -> list:
    """Keys of which two fingerprints share at least one if at most `max_bits` bits differ.

    The 64 bits are cut into max_bits + 2 segments; at least two segments stay equal, so
    each pair of segments makes a key.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    segment = [F.shiftrightunsigned("bits", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1))
               for a, b in zip(cuts, cuts[1:])]
    return [F.xxhash64(F.lit(k), segment[i], segment[j]) for k, (i, j) in enumerate(combinations(range(len(segment)), 2))]


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect the nodes (bits, node) whose fingerprints differ in at most `max_bits` bits.

    Nodes meet in buckets by shared bit segments, and each bucket has its BK-tree. The
    rows of a bucket above `tree_size` go to several shards; every two shards share a
    tree, so no tree outgrows a task and no link is lost.
    """
    keyed = nodes.select("bits", "node", F.explode(F.array(*_bucket_keys(max_bits))).alias("key"))
    sizes = cut(keyed.groupBy("key").count().where("count > 1"))
    shards = F.ceil(F.col("count") / tree_size)
    mine = F.pmod(F.xxhash64("bits"), shards)
    spread = F.transform(F.sequence(F.lit(0).cast("long"), shards - 1),
                         lambda other: F.least(mine, other) * shards + F.greatest(mine, other))
    dealt = (keyed.join(sizes, "key").select("bits", "node", F.col("key"), F.explode(spread).alias("shard"))
             .repartition("key", "shard").sortWithinPartitions("key", "shard", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the bucket that the next batch may go on with
        for batch in batches:
            new = np.stack([batch[c].to_numpy() for c in ("key", "shard", "bits", "node")])
            rows = new if held is None else np.concatenate([held, new], axis=1)
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            held = rows[:, starts[-1]:]
            yield bucket_links(rows, starts)
        if held is not None:
            yield bucket_links(held, np.array([0, held.shape[1]]))

    def bucket_links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        bits, ids = rows[2].view(np.uint64).tolist(), rows[3]
        found = [(a + i, a + j) for a, b in zip(starts.tolist(), starts[1:].tolist()) if b - a > 1
                 for i, j in tree_links(bits[a:b], max_bits)]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.record_batch({"a": pa.array(ids[ends[:, 0]]), "b": pa.array(ids[ends[:, 1]])})

    return dealt.select("key", "shard", "bits", "node").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most `max_bits` bits, directly or by steps.

    Rows out: (doc_id, fingerprint as 16 hexadecimal digits, component_id), the last
    being the smallest doc_id of the group. A null text counts as empty; all texts
    without words have fingerprint 0 and so form one group. Equal fingerprints are
    merged before any comparison, so exact copies add no work.
    """
    prints = cut(fingerprints(docs, shingle_words))
    nodes = cut(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = connected_components(fingerprint_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, folder, "documents"))
