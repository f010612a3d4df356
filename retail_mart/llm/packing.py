"""Packing of tokenised documents into training windows of several lengths."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from retail_mart.llm.bpe import SPLIT, Vocabulary, vocabulary_source
from retail_mart.llm.common import in_chunks, table, text_bytes, texts_of

#: Context sizes in tokens, longest first; each half of the one before.
CONTEXTS = (2048, 1024, 512, 256)
SEPARATOR_ID = 1
CHUNK_BYTES = 32 << 20
#: Tokens of one training step's sequences, whatever their context size.
STEP_TOKENS = 64 * 2048


class Tier:
    """Pieces waiting for a window of one context size, found by length."""

    def __init__(self) -> None:
        self.pieces: list[tuple[int, int, int]] = []  # length, document, start

    def add(self, piece: tuple[int, int, int]) -> None:
        insort(self.pieces, piece)

    def take(self, longest: int) -> tuple[int, int, int] | None:
        """The longest piece of at most `longest` tokens."""
        at = bisect_right(self.pieces, (longest + 1,)) - 1
        return self.pieces.pop(at) if at >= 0 else None


def pack(sizes: list[int], contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Windows as (context size, pieces), a piece being (document, start, length).

    Documents above the longest context fill windows of their own; what is left of them and
    every shorter document goes to the smallest context that holds it. Tiers are packed
    longest first: a window's gap takes the longest waiting pieces that fit, from its own
    tier down, and then the start of one more piece. So all windows are full. At the end of
    the input too few tokens may be left; they go to windows of smaller powers of two.
    """
    tiers = {context: Tier() for context in contexts}
    order = sorted(contexts)

    def route(document: int, start: int, length: int) -> None:
        if length:
            tiers[next(c for c in order if c >= length)].pieces.append((length, document, start))

    for document, size in enumerate(sizes):
        full = size - size % contexts[0]
        for start in range(0, full, contexts[0]):
            yield contexts[0], [(document, start, contexts[0])]
        route(document, full, size - full)
    for tier in tiers.values():
        tier.pieces.sort()

    for at, context in enumerate(contexts):
        lower = [tiers[c] for c in contexts[at:]]
        while lower[0].pieces:
            window, gap = [], context
            while gap:
                piece = next((p for tier in lower if (p := tier.take(gap))), None)
                if piece is None:  # nothing fits whole: cut the shortest piece there is
                    tier = next((t for t in reversed(lower) if t.pieces), None)
                    if tier is None:
                        break
                    length, document, start = tier.pieces.pop(0)
                    window.append((document, start, gap))
                    rest = length - gap
                    tiers[next(c for c in order if c >= rest)].add((rest, document, start + gap))
                    gap = 0
                else:
                    length, document, start = piece
                    window.append((document, start, length))
                    gap -= length
            if gap:
                yield from _powers_of_two(window)
            else:
                yield context, window


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """The last pieces, cut into windows whose sizes are the powers of two in their total."""
    total = sum(length for *_, length in pieces)
    pieces = pieces[::-1]
    for power in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        window, gap = [], power
        while gap:
            document, start, length = pieces.pop()
            taken = min(gap, length)
            window.append((document, start, taken))
            if taken < length:
                pieces.append((document, start + taken, length - taken))
            gap -= taken
        yield power, window


def packed_documents(docs: DataFrame, tokenizer_folder: str | None = None, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """Tokenise all documents, end each with the separator id and pack them without padding.

    Rows out, one for each piece: doc_id, start (its document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset
    in the sequence, context (the sequence's size), and step, which groups sequences of one
    context size into steps of equal tokens. A null or empty text is its separator alone.
    Each task packs its own documents chunk by chunk, so no text is shuffled.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary_source(tokenizer_folder))  # one vocabulary file
    end = np.array([SEPARATOR_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(source.value)
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT, special_tokens=vocabulary.special, mergeable_ranks={
            token: i for i, token in enumerate(vocabulary.token) if token and i not in vocabulary.special.values()})
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        filled: dict[int, int] = {}  # tokens so far in windows of each size
        steps: dict[tuple[int, int], int] = {}  # id of each size's steps
        for chunk in in_chunks(batches, CHUNK_BYTES):
            ids = [encoding.encode_to_numpy(text.decode(), allowed_special="all").astype("<u4").tobytes() + end for text in text_bytes(chunk["text"])]
            doc_ids, rows = chunk["doc_id"].to_pylist(), []
            for context, window in pack([len(x) // 4 for x in ids], contexts):
                step = steps.setdefault((context, filled.get(context, 0) // STEP_TOKENS), (sequence >> 36 << 36) + len(steps))
                filled[context] = filled.get(context, 0) + context
                offset = 0
                for document, start, length in window:
                    own = ids[document]
                    rows.append((doc_ids[document], start, length, zlib.crc32(memoryview(own)[4 * start:4 * (start + length)]),
                                 len(own) // 4, sequence, offset, context, step))
                    offset += length
                sequence += 1
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], NAMES)

    return texts_of(docs).mapInArrow(run, ", ".join(f"{name} long" for name in NAMES))


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step"]


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens."""
    return packed_documents(table(spark, folder, "documents"))
