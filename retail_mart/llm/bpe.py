"""Byte-level BPE encoding and decoding through an index of where each pair occurs."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from retail_mart.llm.common import in_chunks, table, texts_of

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level BPE splits a text before it merges anything.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 16 << 20


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer file's text."""

    def __init__(self, source: str) -> None:
        content = json.loads(source)
        byte_of = byte_characters()
        raw = {token: bytes(map(byte_of.__getitem__, token)) for token in content["model"]["vocab"] if all(c in byte_of for c in token)}
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, value in raw.items():
            self.token[ids[token]] = value
        for token, value in self.special.items():
            self.token[value] = token.encode()
        self.size = np.array([len(t) for t in self.token])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(self.token), np.uint8)
        self.byte_id = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.byte_id[byte] = ids[character]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the list of merges, -1 for pairs that never merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], -1)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids."""
        tokens = np.frombuffer(ids, "<u4")
        return ragged(self.bytes, self.size, tokens, self.start)[0].tobytes().decode("utf-8", "replace")


class PairIndex:
    """Positions of every mergeable pair in a list of words, merged in ascending rank.

    Applying a merge only touches the pairs beside it; those enter the lists of their own
    ranks, which come later, since a pair's parts must exist before it does.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]) -> None:
        self.vocabulary = vocabulary
        text = np.frombuffer(b"".join(words), np.uint8)
        self.ends = np.cumsum([len(w) for w in words])
        self.symbol = vocabulary.byte_id[text]
        self.next = np.arange(1, len(text) + 1)
        self.next[self.ends - 1] = -1
        self.previous = np.arange(-1, len(text) - 1)
        self.previous[np.r_[0, self.ends[:-1]]] = -1
        self.places: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self.note(np.flatnonzero(self.next >= 0))

    def note(self, at: np.ndarray) -> None:
        """Enter the pairs that start at these positions under their ranks."""
        rank = self.vocabulary.rank(self.symbol[at], self.symbol[self.next[at]])
        at, rank = at[rank >= 0], rank[rank >= 0]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        for value, start, end in zip(rank[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
            if value not in self.places:
                self.places[value] = []
                heapq.heappush(self.ranks, value)
            self.places[value].append(at[start:end])

    def merge(self, rank: int) -> None:
        """Merge one pair wherever it still stands."""
        left, right = self.vocabulary.left[rank], self.vocabulary.right[rank]
        at = np.sort(np.concatenate(self.places.pop(rank)))
        at = at[np.r_[True, at[1:] != at[:-1]]]
        after = self.next[at]
        at = at[(self.symbol[at] == left) & (after >= 0) & (self.symbol[after] == right)]
        if left == right and len(at) > 1:  # of overlapping pairs, the first, third and so on of a run
            starts = np.r_[True, self.next[at[:-1]] != at[1:]]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
        if not len(at):
            return
        gone = self.next[at]
        after = self.next[gone]
        self.symbol[at], self.symbol[gone] = self.vocabulary.merged[rank], -1
        self.next[at] = after
        inner = after >= 0
        self.previous[after[inner]] = at[inner]
        before = self.previous[at]
        self.note(np.concatenate([before[before >= 0], at[inner]]))

    def encode(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each has."""
        while self.ranks:
            self.merge(heapq.heappop(self.ranks))
        alive = self.symbol >= 0
        return self.symbol[alive].astype("<u4"), np.diff(np.cumsum(alive)[self.ends - 1], prepend=0)


def ragged(values: np.ndarray, sizes: np.ndarray, index: np.ndarray, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `values` (of these sizes, one after another) that `index` names, and their sizes."""
    taken = sizes[index]
    ends = np.cumsum(taken)
    shift = (np.cumsum(sizes) - sizes if starts is None else starts)[index] - ends + taken
    return values[np.repeat(shift, taken) + np.arange(taken.sum())], taken


class TextEncoder:
    """Ids of whole texts; each distinct part between spaces is split and encoded once.

    Splitting never joins characters across a space that follows a visible character, so
    such parts are independent. A text with other spacing, or with special strings, is
    split as a whole.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT).findall
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        lists = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        starts = np.r_[0, ends[:-1]]
        coded = lists.flatten().dictionary_encode()
        index = coded.indices.to_numpy().astype(np.int64)
        parts = coded.dictionary.to_pylist()
        special = [s for s in self.vocabulary.special if pc.any(pc.match_substring(texts, s)).as_py()]
        whole = self._joined(parts, index, starts, ends, special)

        words: dict[str, int] = {}
        own = [self._words(texts[i].as_py() if whole[i] else parts[index[start]]) for i, start in enumerate(starts.tolist())]
        split = [[" " + p] if p.isalpha() else self.split(" " + p) for p in parts] + own
        members = np.array([words.setdefault(w, len(words)) for part in split for w in part], np.int64)
        index[starts] = len(parts) + np.arange(len(texts))
        kept = np.repeat(~whole, ends - starts)
        kept[starts] = True
        counts = np.array(list(map(len, split)))
        last = np.cumsum(counts)
        if not words:
            return [b""] * len(texts)
        ids, taken = ragged(*self._encode_words(list(words)), members)
        upto = np.r_[0, np.cumsum(taken)]
        ids, taken = ragged(ids, upto[last] - upto[last - counts], index[kept])
        upto = np.r_[0, np.cumsum(taken)][np.r_[0, np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))]] * 4
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip(upto.tolist(), upto[1:].tolist())]

    def _joined(self, parts: list[str], index: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                special: list[str]) -> np.ndarray:
        """Which texts must be split as a whole."""
        loose = np.array([not p or p[-1].isspace() for p in parts])[index]
        loose[ends - 1] = False
        loose[starts] &= np.array([p != "" for p in parts])[index[starts]]
        for token in special:
            loose |= np.array([token in p for p in parts])[index]
        return np.logical_or.reduceat(loose, starts)

    def _words(self, text: str) -> list[str]:
        return [w for i, part in enumerate(self.at_special(text)) for w in ([part] if i % 2 else self.split(part))]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each has."""
        special = self.vocabulary.special
        ids, sizes = PairIndex(self.vocabulary, [b"\0" if w in special else w.encode() for w in words]).encode()
        for at, word in enumerate(words):
            if word in special:
                ids[sizes[:at].sum()] = special[word]
        return ids, sizes


def vocabulary_source(folder: str | None, name: str = VOCABULARY_FILE) -> str:
    """A tokenizer file's text; `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again and give digests of both.

    Rows out: (doc_id, n_tokens, ids_sha256 of the little-endian 32-bit ids,
    decoded_sha256 of the decoded text). A null text counts as empty, which has no
    ids. Special strings inside a text become their special ids.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary_source(tokenizer_folder))  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(Vocabulary(source.value))
        for chunk in in_chunks(batches, CHUNK_BYTES):
            ids = encoder.encode(chunk["text"].combine_chunks())
            yield pa.record_batch({
                "doc_id": chunk["doc_id"].combine_chunks(),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(encoder.vocabulary.decode(x).encode()).hexdigest() for x in ids], pa.string())})

    return texts_of(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and round trip of every document."""
    return encoded_documents(table(spark, folder, "documents"))
