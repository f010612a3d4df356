"""Removal of repeated byte strings through longest-previous-factor tests in suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.bpe import ragged
from retail_mart.llm.chunk_totals import by_chunk
from retail_mart.llm.common import cut, in_chunks, table, text_bytes, texts_of

#: Length of the strings that are looked for, in bytes.
MIN_BYTES = 50
#: Bytes that name the place where suffixes are grouped; every string of MIN_BYTES holds such a place.
ANCHOR_BYTES = 24
CHUNK_BYTES = 4 << 20
#: Text for each bucket of suffixes, which one task sorts.
BUCKET_BYTES = 8 << 20
#: Different text around one anchor, above which its suffixes are spread over all buckets.
CROWDED_BYTES = 512 << 10
BLOCK = 1 << 20
#: Where eight-byte words start that together cover a string of MIN_BYTES.
WORD_STARTS = [*range(0, MIN_BYTES - 8, 8), MIN_BYTES - 8]
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def words_at(data: bytes) -> np.ndarray:
    """The eight bytes that start at each place, as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, 0, (1,))


def mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of several numbers at each place."""
    value = np.zeros(len(parts[0]), np.uint64)
    for i, part in enumerate(parts):
        value ^= part
        value *= MIX[i % 3]
        value ^= value >> np.uint64(31)
    value *= MIX[0]
    value ^= value >> np.uint64(32)
    return value


def places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """As many places as `counts` says from each start on."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def anchor_values(data: bytes) -> np.ndarray:
    """For each string of MIN_BYTES, the least hash of the ANCHOR_BYTES-long strings in it.

    Equal strings have equal values, and neighbours mostly share theirs.
    """
    count = len(data) - ANCHOR_BYTES + 1
    words = words_at(data)
    least = mixed([words[k:k + count] for k in range(0, ANCHOR_BYTES, 8)])
    width, wanted = 1, MIN_BYTES - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


class Chunk:
    """Some documents' bytes, one after another, cut into runs of suffixes that share an anchor."""

    def __init__(self, row: dict) -> None:
        self.data = zstandard.decompress(row["data"]) if row["data"] else b""
        self.docs = np.frombuffer(row["docs"], np.int64)
        self.ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
        self.starts = np.r_[0, self.ends[:-1]]
        size = len(self.data)
        starts, values = [], []
        for at in range(0, size - MIN_BYTES + 1, BLOCK):  # bounded memory, however long a text is
            value = anchor_values(self.data[at:at + BLOCK + MIN_BYTES - 1])
            breaks = np.r_[True, value[1:] != value[:-1]]
            inner = np.concatenate([self.starts, self.ends - MIN_BYTES + 1]) - at
            breaks[inner[(inner >= 0) & (inner < len(value))]] = True
            first = np.flatnonzero(breaks)
            starts.append(first + at)
            values.append(value[first])
        start = np.concatenate(starts) if starts else np.array([], np.int64)
        value = np.concatenate(values) if values else np.array([], np.uint64)
        count = np.diff(np.r_[start, max(0, size - MIN_BYTES + 1)])
        doc = np.searchsorted(self.ends, start, side="right")
        whole = start + MIN_BYTES <= self.ends[doc] if len(start) else np.array([], bool)
        #: Of each run: first suffix, number of suffixes, anchor value and document.
        self.start, self.count, self.value, self.doc = start[whole], count[whole], value[whole], doc[whole]

    def anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct anchors as (bucket << 32 | rest), sorted, and for each run the place of its own."""
        key = (self.value % np.uint64(buckets)) << np.uint64(32) | (self.value // np.uint64(buckets)) & np.uint64(0xFFFFFFFF)
        return np.unique(key, return_inverse=True)

    def text_around(self, own: np.ndarray, anchors: int) -> np.ndarray:
        """How many bytes of different runs share each anchor; runs of one length with the same ends count as equal."""
        length = self.count + MIN_BYTES - 1
        words = words_at(self.data)
        ends = [own.astype(np.uint64), length.astype(np.uint64), words[self.start], words[self.start + length - 8]]
        _, first = np.unique(mixed(ends), return_index=True)
        return np.bincount(own[first], length[first], anchors)

    def shared(self, buckets: int, replies: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs whose anchor also lies in another document, here or elsewhere, in the order of their buckets.

        Returns the first suffix, number of suffixes, document and bucket of each. Around a
        crowded anchor every suffix is a run of its own, and all its bytes choose its bucket:
        only equal strings must meet, not all that hold a common phrase.
        """
        anchors, own = self.anchors(buckets)
        elsewhere, crowded = unpacked(np.repeat(anchors >> np.uint64(32), 2), replies).reshape(-1, 2).T.copy()
        first = np.full(len(anchors), -1)
        first[own[::-1]] = self.doc[::-1]
        elsewhere[own[self.doc != first[own]]] = True
        whole = np.flatnonzero(elsewhere[own] & ~crowded[own])
        split = np.flatnonzero(elsewhere[own] & crowded[own])
        alone = places(self.start[split], self.count[split])
        words = words_at(self.data)
        bucket = np.r_[anchors[own[whole]] >> np.uint64(32), mixed([words[alone + k] for k in WORD_STARTS]) % np.uint64(buckets)].astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return (np.r_[self.start[whole], alone][order], np.r_[self.count[whole], np.ones(len(alone), np.int64)][order],
                np.r_[self.doc[whole], np.repeat(self.doc[split], self.count[split])][order], bucket[order])

    def pieces(self, start: np.ndarray, count: np.ndarray, doc: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The distinct texts of these runs, each run's place among them, and the smallest doc_id with each."""
        known: dict[bytes, int] = {}
        data = self.data
        place = np.fromiter((known.setdefault(data[a:b], len(known)) for a, b in zip(
            start.tolist(), (start + count + MIN_BYTES - 1).tolist())), np.int64, len(start))
        least = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(least, place, self.docs[doc])
        return list(known), place, least


def unpacked(buckets: np.ndarray, replies: dict[int, bytes]) -> np.ndarray:
    """Flags for items that are sorted by bucket, from each bucket's packed flags."""
    names, sizes = np.unique(buckets, return_counts=True)
    flags = [np.unpackbits(np.frombuffer(replies[b], np.uint8), count=n) for b, n in zip(names.tolist(), sizes.tolist())]
    return np.concatenate(flags).astype(bool) if flags else np.array([], bool)


def repeated_anchors(rows: pa.Table, crowded_bytes: int) -> pa.Table:
    """For one bucket: which anchors of each chunk other chunks have too, and which are crowded, as packed pairs of flags."""
    values = [np.frombuffer(v, np.uint32) for v in rows["values"].to_pylist()]
    around = np.concatenate([np.frombuffer(zstandard.decompress(x), np.uint32) for x in rows["around"].to_pylist()])
    joined = np.concatenate(values)
    order = np.argsort(joined, kind="stable")
    group = np.cumsum(np.r_[True, joined[order][1:] != joined[order][:-1]]) - 1
    found = np.empty((len(joined), 2), bool)
    found[order] = np.column_stack([np.bincount(group) > 1, np.bincount(group, around[order]) > crowded_bytes])[group]
    ends = np.cumsum(list(map(len, values))).tolist()
    flags = [np.packbits(found[a:b]).tobytes() for a, b in zip([0, *ends], ends)]
    return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "step": pa.array([0] * len(flags), pa.int32()), "flags": pa.array(flags, pa.binary())})


def agreeing_suffixes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that start at these places by their bytes, as far as MIN_BYTES.

    Returns those that agree so far with another one, in order, and where each set of them
    starts. Each pass sorts by the rank so far and the next few bytes, in one number, and only
    suffixes that still agree with a neighbour go on to the next.
    """
    left, key, done = np.arange(len(at)), words[at].byteswap(), 8
    while True:
        order = np.argsort(key)
        left, key = left[order], key[order]
        first = np.r_[True, key[1:] != key[:-1]]
        agree = ~(first & np.r_[first[1:], True])
        left, first = left[agree], first[agree]
        if done == MIN_BYTES or not len(left):
            return left, np.flatnonzero(first)
        rank = np.cumsum(first).astype(np.uint64)
        size = (64 - int(rank[-1]).bit_length()) // 8
        done = min(MIN_BYTES, done + size)
        following = words[at[left] + done - 8].byteswap() & np.uint64((1 << 8 * size) - 1)
        key = rank << np.uint64(8 * size) | following


def previous_factors(rows: pa.Table) -> pa.Table:
    """For one bucket: which suffixes match MIN_BYTES bytes of a smaller document, as packed flags.

    Suffixes are sorted by their bytes, as far as MIN_BYTES; those that agree so far count as
    sorted by document. A match with an earlier document is longest at the previous or the next
    suffix that has a smaller document. As ties go by document, only the previous one can lie
    among the suffixes that agree, and it does unless the suffix belongs to the first document
    there. So the longest previous factor reaches MIN_BYTES exactly for the suffixes of later
    documents, and the smallest document of each set of agreeing suffixes tells them.
    """
    sizes = [np.frombuffer(x, np.int64) for x in rows["sizes"].to_pylist()]
    size = np.concatenate(sizes)
    data = b"".join(zstandard.decompress(x) for x in rows["data"].to_pylist())
    count = size - MIN_BYTES + 1
    total = np.cumsum(count)
    owner = np.repeat(np.frombuffer(b"".join(rows["docs"].to_pylist()), np.int64), count)
    suffixes, starts = agreeing_suffixes(words_at(data), places(np.cumsum(size) - size, count))
    repeated = np.zeros(len(owner), bool)
    if len(suffixes):
        owners = owner[suffixes]
        repeated[suffixes] = owners > np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.r_[starts, len(owners)]))
    ends = total[np.cumsum(list(map(len, sizes))) - 1].tolist()
    flags = [np.packbits(repeated[a:b]).tobytes() for a, b in zip([0, *ends], ends)]
    return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "step": pa.array([1] * len(flags), pa.int32()), "flags": pa.array(flags, pa.binary())})


def covered_bytes(chunk: Chunk, buckets: int, replies: dict[int, bytes], factors: dict[int, bytes]) -> np.ndarray:
    """Which bytes of a chunk lie in a string that a smaller document also has."""
    hit = np.zeros(len(chunk.data) + 1, bool)
    start, count, doc, bucket = chunk.shared(buckets, replies)
    if len(start):
        pieces, place, least = chunk.pieces(start, count, doc)
        size, home = np.zeros((2, len(pieces)), np.int64)
        size[place], home[place] = count, bucket
        flags = unpacked(np.repeat(home, size), factors)
        flags, taken = ragged(flags, size, place)
        flags |= np.repeat(chunk.docs[doc] > least[place], taken)
        hit[places(start, taken)[flags]] = True
    last = np.maximum.accumulate(np.where(hit, np.arange(len(hit)), -MIN_BYTES))
    return (np.arange(len(hit)) - last < MIN_BYTES)[:-1]


def whole_characters(data: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """`covered` without characters of which a byte stays."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(covered, first), np.diff(np.r_[first, len(data)])) if len(first) else covered


def without_repeated_strings(docs: DataFrame, keep_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a string of MIN_BYTES bytes that also starts in a document with a smaller doc_id.

    Rows out: (doc_id, n_bytes, n_removed, n_spans, kept binary); spans are maximal removed
    runs. Strings are judged on the input, never across documents. A null text counts as
    empty. With `keep_characters`, a character stays unless all its bytes are covered.

    Every such string contains an anchor that depends on its bytes alone, so equal strings
    meet in the same bucket. First, chunks of text learn which of their anchors occur
    elsewhere; only the text around those goes to buckets, each distinct piece of a chunk
    once, and comes back as flags. A passage shared by very many documents therefore costs
    one piece a chunk, and text around a common phrase that is too short to go is spread over
    all buckets. The chunks are written bucketed, so they are never shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for part in in_chunks(batches, CHUNK_BYTES):
            texts = text_bytes(part["text"])
            yield pa.record_batch({
                "chunk": [name], "docs": [part["doc_id"].to_numpy().astype(np.int64).tobytes()], "size": [sum(map(len, texts))],
                "sizes": [np.array(list(map(len, texts)), np.int64).tobytes()], "data": [zstandard.compress(b"".join(texts), 1)]})
            name += 1

    chunks = by_chunk(texts_of(docs).mapInArrow(pack, "chunk long, docs binary, size long, sizes binary, data binary"), "text-chunks")
    buckets = max(1, -(-(chunks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))
    crowded = CROWDED_BYTES

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            chunk = Chunk(row)
            found, own = chunk.anchors(buckets)
            around = chunk.text_around(own, len(found)).astype(np.uint32)
            names, starts = np.unique(found >> np.uint64(32), return_index=True)
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(found)]))
            yield pa.record_batch({
                "bucket": pa.array(names.astype(np.int64)), "chunk": pa.array([row["chunk"]] * len(names), pa.int64()),
                "values": pa.array([found[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
                "around": pa.array([zstandard.compress(around[a:b].tobytes(), 1) for a, b in spans], pa.binary())})

    schema = "chunk long, bucket long, step int, flags binary"
    replies = cut(chunks.mapInArrow(anchors, "bucket long, chunk long, values binary, around binary")
                  .groupBy("bucket").applyInArrow(lambda rows: repeated_anchors(rows, crowded), schema))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            chunk = Chunk(row)
            start, count, doc, bucket = chunk.shared(buckets, flags_of(row, 0))
            if not len(start):
                continue
            texts, place, least = chunk.pieces(start, count, doc)
            home = np.zeros(len(texts), np.int64)
            home[place] = bucket
            names, starts = np.unique(home, return_index=True)
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(texts)]))
            yield pa.record_batch({
                "bucket": pa.array(names), "chunk": pa.array([row["chunk"]] * len(names), pa.int64()),
                "docs": pa.array([least[a:b].tobytes() for a, b in spans], pa.binary()),
                "sizes": pa.array([np.array(list(map(len, texts[a:b])), np.int64).tobytes() for a, b in spans], pa.binary()),
                "data": pa.array([zstandard.compress(b"".join(texts[a:b]), 1) for a, b in spans], pa.binary())})

    factors = cut(with_replies(chunks, replies).mapInArrow(pieces, "bucket long, chunk long, docs binary, sizes binary, data binary")
                  .groupBy("bucket").applyInArrow(previous_factors, schema))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            chunk = Chunk(row)
            covered = covered_bytes(chunk, buckets, flags_of(row, 0), flags_of(row, 1))
            data = np.frombuffer(chunk.data, np.uint8)
            if keep_characters:
                covered = whole_characters(data, covered)
            out = []
            for doc, a, b in zip(chunk.docs.tolist(), chunk.starts.tolist(), chunk.ends.tolist()):
                gone = covered[a:b]
                removed = int(np.count_nonzero(gone))
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if removed else 0
                out.append((doc, b - a, removed, spans, data[a:b][~gone].tobytes() if removed else chunk.data[a:b]))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_replies(chunks, replies.union(factors)).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() for name in batch.schema.names}


def flags_of(row: dict, step: int) -> dict[int, bytes]:
    """A chunk's packed flags of one step by bucket."""
    return {r["bucket"]: r["flags"] for r in row["replies"] or () if r["step"] == step}


def with_replies(chunks: DataFrame, replies: DataFrame) -> DataFrame:
    """Each chunk with all flags that buckets sent back to it."""
    grouped = replies.groupBy("chunk").agg(F.collect_list(F.struct("step", "bucket", "flags")).alias("replies"))
    return chunks.join(grouped.hint("shuffle_hash"), "chunk", "left")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document and a digest of what stays."""
    return (without_repeated_strings(table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
