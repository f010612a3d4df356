"""Language model scores from a probabilistic suffix tree over words.

The tree's nodes are contexts: runs of words that came often before. A context stays if the
words that follow it differ enough from those that follow the same context without its first
word. A word is scored at the longest context kept that ends just before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.chunk_totals import ChunkTotals, Question, Work, by_chunk, distinct, in_order
from retail_mart.llm.common import in_chunks, table, text_bytes

CHUNK_BYTES = 4 << 20
#: Tokens for each bucket of keys, which one task adds up.
BUCKET_TOKENS = 1 << 20
#: Pairs of words are the most keys of all. They are asked for by ranges of their hashes, one after the other,
#: so that only one range at a time takes room on disk.
PAIR_RANGES = 2
#: Longest context in words.
MAX_CONTEXT = 2
#: A context must have been seen so often in the texts learned from.
MIN_SEEN = 8
#: It stays if it makes those texts likelier by so many nats in all.
MIN_GAIN = 2.0
#: Fractions are added up as whole numbers of this part, so that their order doesn't matter.
PART = 1 << 12
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts in lower case (A-Z only), each text closed by an empty word.

    Returns the tokens' places in the list of distinct words, the hashes of those words, and the number of tokens of each text.
    """
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    in_word = np.r_[False, ~IS_SPACE[data], False]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word[1:-1]])]).dictionary_encode()
    _, places, letters = words.dictionary.buffers()
    places, letters = np.frombuffer(places, np.int32).tolist(), letters.to_pybytes() if letters else b""
    hashes = np.array([xxhash.xxh3_64_intdigest(letters[a:b]) for a, b in [(0, 0), *zip(places, places[1:len(words.dictionary) + 1])]], np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(ends, starts, side="right")
    sizes = np.bincount(text, minlength=len(texts)) + 1
    codes = np.zeros(len(starts) + len(texts), np.int32)
    codes[np.arange(len(starts)) + text] = words.indices.to_numpy() + 1
    return codes, hashes, sizes


def joined_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of each context with a word after it."""
    value = context ^ context >> np.uint64(29)
    value *= np.uint64(0x9E3779B97F4A7C15)
    value += word
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xC2B2AE3D27D4EB4F)
    value ^= value >> np.uint64(29)
    return value


def kept_contexts(totals: np.ndarray, min_gain: float) -> np.ndarray:
    """For each context, how many different words followed it, or zero if it isn't kept.

    The test is by the likelihood that it adds, the divergence from the shorter context times
    its sightings, with words that followed once pooled. Totals: different words, those that
    followed once, sightings, and the gain of the others before division by all sightings.
    """
    different, once, followed, gain = totals
    gain = gain / PART + once * np.log(np.maximum(different, 1) / np.maximum(followed, 1)) - (followed - once) * np.log(np.maximum(followed, 1))
    return np.where(gain >= min_gain, different, 0)[None]


def range_starts(length: int) -> np.ndarray:
    """Where the second and later ranges of hashes start that runs after contexts of this length are asked for by."""
    ranges = PAIR_RANGES if length == 1 else 1
    return np.array([(part << 64) // ranges for part in range(1, ranges)], np.uint64)


def scored_chunk(row: dict, learned_tokens: int, known_words: int, max_context: int, min_seen: int) -> Work:
    """Scores of one chunk's texts, asking for the counts of words, of longer runs and of contexts.

    After a kept context s, a word w has the probability (max(c(sw) - 1, 0) + d(s) p) / c(s): c counts
    in the texts learned from, d(s) different words followed s, and p is the word's probability in the
    shorter context. Runs seen once thus count as unseen, so those with a part seen once aren't asked for.

    The first `answered` questions of the row already have their answers, and are put without sums.
    """
    answered = iter(range(row.get("answered", 0)))

    def question(keys: np.ndarray, sums: Callable[[], np.ndarray]) -> Question:
        return keys, sums() if next(answered, None) is None else None

    learn = np.frombuffer(row["learn"], bool)
    sizes = np.frombuffer(row["sizes"], np.int64)
    codes = np.ascontiguousarray(np.frombuffer(zstandard.decompress(row["codes"]), np.uint8).reshape(4, -1).T).view(np.int32).ravel()
    words = np.frombuffer(row["words"], np.uint64)
    starts = np.cumsum(sizes) - sizes
    learned = np.repeat(learn, sizes)

    names, order = in_order(words)
    totals, _ = yield question(names, lambda: np.bincount(codes[learned], minlength=len(words))[order][None])
    seen, label = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    seen[order], label[order] = totals, np.arange(len(words))
    label = label[codes]  # each token's run as a place in the sorted distinct runs
    run, count = words[codes], seen[codes]
    base = (seen + 0.5) / (learned_tokens + 0.5 * (known_words + 1))
    chance = base[codes]

    for length in range(1, max_context + 1):
        follows = np.r_[False, count[:-1] >= max(min_seen, 1)]
        follows[starts] = False
        at = np.flatnonzero(follows)
        longer = joined_hash(run[at - 1], words[codes[at]])
        both = learned[at].astype(np.int64)
        ask = np.flatnonzero(count[at] >= min(2, min_seen))
        keys, first, place = distinct(longer[ask])
        run[at] = longer
        del longer
        cuts = [0, *np.searchsorted(keys, range_starts(length)).tolist(), len(keys)]
        answers = []
        for a, b in zip(cuts, cuts[1:]):
            answers.append((yield question(keys[a:b], lambda: np.bincount(place, both[ask], len(keys)).astype(np.int64)[None, a:b])))
        totals, speaks = np.concatenate(answers, axis=1)
        both[ask] = totals[place]
        used, context = np.zeros(len(names), bool), label[at - 1]
        used[context] = True
        contexts, context = names[used], np.cumsum(used, dtype=np.int32)[context] - 1
        names, label[at[ask]] = keys, place
        del place

        def followers() -> np.ndarray:
            alone = learned[at]
            alone[ask] = False
            own = np.r_[ask[first[(speaks > 0) & (totals > 0)]], np.flatnonzero(alone)]  # each run once in the whole corpus
            times, spot = both[own], context[own]
            gain, again = np.zeros(len(own)), np.flatnonzero(times > 1)
            gain[again] = times[again] * (np.log(times[again] - 1) - np.log(chance[at[own[again]]]))
            return np.rint([np.bincount(spot, weights, len(contexts)) for weights in (None, times == 1, times, gain * PART)]).astype(np.int64)

        different, _ = yield question(contexts, followers)
        kept = np.flatnonzero(different[context])
        spot = at[kept]
        chances = chance[spot]
        chances *= different[context[kept]]
        chances += np.maximum(both[kept] - 1, 0)
        chances /= count[spot - 1]
        chance[spot] = chances
        count[:] = 0  # where no longer run ends, so that what else is left there isn't used
        count[at] = both
        del follows, at, both, ask, keys, first, context, kept, spot, chances  # room for the next length

    add = lambda values: np.add.reduceat(values, starts)
    return pa.record_batch([
        pa.array(np.frombuffer(row["docs"], np.int64)), pa.array(learn), pa.array(sizes), pa.array(add((seen > 0).astype(np.int64)[codes])),
        pa.array(np.full(len(sizes), learned_tokens)), pa.array(add(np.log10(base)[codes])), pa.array(add(np.log10(chance)))],
        [field.split()[0] for field in SCORES_SCHEMA.split(", ")])


def language_model_scores(docs: DataFrame, learn: Column, max_context: int = MAX_CONTEXT, min_seen: int = MIN_SEEN,
                          min_gain: float = MIN_GAIN) -> DataFrame:
    """Log10 probability of every text under a suffix tree learned from the rows where `learn` holds.

    Rows out (SCORES_SCHEMA): besides the score, the tokens of each text (words and one end),
    those known from learning, all tokens learned from, and the score without any context. A
    null text counts as empty and has an end only; a null `learn` counts as false; rows without
    doc_id are left out; rows that repeat a doc_id are scored, and learned from, each on its own.

    The tree is never gathered anywhere: it lies in buckets of keys that grow in number with the
    corpus, and chunks of text ask for the parts they need. Words are told apart by 64-bit hashes.
    """
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for part in in_chunks(batches, CHUNK_BYTES):
            codes, words, sizes = tokens(text_bytes(part["text"]))
            learned = part["learn"].to_numpy()
            yield pa.record_batch({
                "chunk": [name], "docs": [part["doc_id"].to_numpy().astype(np.int64).tobytes()], "learn": [learned.astype(bool).tobytes()],
                "sizes": [sizes.astype(np.int64).tobytes()], "words": [words.tobytes()], "n_tokens": [len(codes)], "n_learned": [int(sizes[learned.astype(bool)].sum())],
                "codes": [zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)]})
            name += 1

    chunks = by_chunk(rows.mapInArrow(
        pack, "chunk long, docs binary, learn binary, sizes binary, words binary, n_tokens long, n_learned long, codes binary"), "token-chunks")
    total, learned = (n or 0 for n in chunks.agg(F.sum("n_tokens"), F.sum("n_learned")).first())
    exchange = ChunkTotals(chunks, max(1, -(-total // BUCKET_TOKENS)))
    known = exchange.ask(lambda row: scored_chunk(row, learned, 0, max_context, min_seen))
    work = lambda row: scored_chunk(row, learned, known, max_context, min_seen)
    for length in range(1, max_context + 1):
        for _ in range(len(range_starts(length)) + 1):
            exchange.ask(work)
        exchange.ask(work, lambda totals: kept_contexts(totals, min_gain))
    return exchange.finish(work, SCORES_SCHEMA)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a tree learned from four fifths of them, by a checksum of doc_id; the others are held out."""
    scores = language_model_scores(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
