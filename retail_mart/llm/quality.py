"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.common import in_chunks, table, texts_of

#: Labelled documents that the field is fitted on, at most, and the most lines of each, drawn from
#: all over a longer one. Every line of every document is scored.
FIT_DOCS = 6000
FIT_LINES = 200
THRESHOLD = 0.7
CHUNK_BYTES = 8 << 20
FEATURES = 7

#: What each byte counts as: capital, digit, sentence mark, other symbol.
CLASSES = [bytes(range(65, 91)), b"0123456789", b".,;:?'\"-", b"!#$%&()*+/<=>@[\\]^_`{|}~"]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, lines of each text, and the weight of each line (its bytes and one more).

    A line has shares of capitals, digits, sentence marks, other symbols and words that repeat
    the one before, the latter two also at a steeper scale; then the same of the line before
    and the line after, zero at a text's ends; then a constant.
    """
    lists = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = lists.flatten()
    sizes = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(lines.cast(pa.binary()).to_pylist()), np.uint8)
    own = np.zeros((len(lines), FEATURES))
    for k, members in enumerate(CLASSES):
        flag = np.zeros(256, bool)
        flag[list(members)] = True
        own[:, k] = sums(flag[data], sizes) / np.maximum(sizes, 1)
    words = pc.split_pattern(lines, " ")
    per_line = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    code = words.flatten().dictionary_encode().indices.to_numpy()
    again = np.r_[False, code[1:] == code[:-1]]
    again[np.cumsum(per_line) - per_line] = False
    own[:, 4] = sums(again, per_line) / per_line
    own[:, 5:] = np.minimum(1, 8 * own[:, 3:5])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), counts, sizes + 1


def sums(flags: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many flags are set in each run."""
    upto = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def forward_backward(score: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of labels from the line before (zero at a first line).

    `score` is a line's log-odds by itself, `moves` the log-weights of going from one label to
    the next. Texts advance together, line by line.
    """
    order = np.argsort(-counts, kind="stable")
    first, long = (np.cumsum(counts) - counts)[order], counts[order]
    active = [int(np.searchsorted(-long, -t, side="left")) for t in range(int(long[0]) if len(long) else 0)]
    own = np.stack([np.ones_like(score), np.exp(np.clip(score, -30, 30))], axis=1)
    own /= own.sum(axis=1, keepdims=True)
    ahead, back, step = own.copy(), np.ones_like(own), np.exp(moves)
    for t, n in enumerate(active):
        at = first[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        value = (own[at] * back[at]) @ step.T
        back[at - 1] = value / value.sum(axis=1, keepdims=True)
    good = ahead * back
    pairs = np.roll(ahead, 1, axis=0)[:, :, None] * step * (own * back)[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    pairs[first] = 0
    return good[:, 1] / good.sum(axis=1), pairs


class LineField:
    """The fitted field: a weight for each feature and the weights of label changes."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1, decay: float = 1e-4) -> LineField:
        """Maximise the likelihood that all lines of a document have its label; every document counts alike."""
        weights, moves = np.zeros(rows.shape[1]), np.zeros((2, 2))
        label, share = np.repeat(labels, counts), np.repeat(1 / counts, counts)[:, None] / len(counts)
        same = np.zeros((len(rows), 2, 2))
        same[np.arange(len(rows)), label, label] = 1
        same[np.cumsum(counts) - counts] = 0
        values = np.r_[weights, moves.ravel()]
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for i in range(1, rounds + 1):
            good, pairs = forward_backward(rows @ values[:-4], counts, values[-4:].reshape(2, 2))
            slope = np.r_[((label - good)[:, None] * share * rows).sum(axis=0), ((same - pairs).reshape(-1, 4) * share).sum(axis=0)] - decay * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
            values = values + rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
        return cls(values[:-4], values[-4:].reshape(2, 2))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text: the mean probability of its lines to be good, weighted by their length."""
        rows, counts, weight = line_features(texts)
        good, _ = forward_backward(rows @ self.weights, counts, self.moves)
        first = np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 0, 1)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("long").cast("string").cast("binary")) % 4 == 2


def drawn_lines(count: int) -> np.ndarray:
    """Places of the lines to fit on in a text of `count` lines: all, or a fixed random draw, which no regular layout can bias."""
    return np.arange(count) if count <= FIT_LINES else np.sort(np.random.default_rng(0).choice(count, FIT_LINES, replace=False))


def fit_field(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> LineField | None:
    """Fit on at most `fit_docs` of the given documents that have a label and are not held out; None if there are none."""
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .join(given, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, CHUNK_BYTES):
            rows, counts, _ = line_features(chunk["text"].combine_chunks())
            first = np.cumsum(counts) - counts
            values = [rows[a + drawn_lines(n)].tobytes() for a, n in zip(first.tolist(), counts.tolist())]
            yield pa.record_batch({"doc_id": chunk["doc_id"].combine_chunks(), "quality": chunk["quality"].combine_chunks(),
                                   "features": pa.array(values, pa.binary())})

    found = texts_of(docs).join(chosen, "doc_id").select("doc_id", "text", "quality").mapInArrow(run, "doc_id long, quality int, features binary").collect()
    if not found:
        return None
    found.sort(key=lambda row: row.doc_id)  # the same field whatever order tasks end in
    rows = [np.frombuffer(row.features).reshape(-1, 3 * FEATURES + 1) for row in found]
    return LineField.fit(np.concatenate(rows), np.array(list(map(len, rows))), np.array([row.quality for row in found]))


def scored_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, fit_docs: int = FIT_DOCS) -> DataFrame:
    """Score every whole text by its lines.

    Rows out: (doc_id, held_out, score from 0 to 1, predicted 1 if the score is at least
    `threshold`). Only labels of documents that are not held out are learnt from. A null
    text counts as empty, which is one empty line. Without any labels all scores are 1.
    """
    field = fit_field(docs, labels, fit_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, CHUNK_BYTES):
            score = field.scores(chunk["text"].combine_chunks()) if field else np.ones(len(chunk))
            yield pa.record_batch({"doc_id": chunk["doc_id"].combine_chunks(), "score": pa.array(score)})

    scored = texts_of(docs).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return scored_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
