"""Language model scores against a tree built in memory, and on held-out texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pytest
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_mart.llm import suffix_tree_model as model
from retail_mart.llm.chunk_totals import distinct


def learn() -> Column:
    """The documents to learn from."""
    return F.col("doc_id") % 5 != 1


def words(text: str) -> list[str]:
    """Lower-case words and the end, by the rule's wording."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [""]


def expected_scores(texts: dict[int, str], depth: int, min_seen: int, min_gain: float) -> dict[int, tuple]:
    """Scores by plain dictionaries of all runs of words."""
    split = {doc: words(text) for doc, text in texts.items()}
    learned = [tokens for doc, tokens in split.items() if doc % 5 != 1]
    runs = Counter(tuple(t[i:i + n]) for t in learned for n in range(1, depth + 2) for i in range(len(t) - n + 1))
    total = sum(map(len, learned))
    vocabulary = sum(len(r) == 1 for r in runs)
    after = defaultdict(list)
    for run, count in runs.items():
        if len(run) > 1:
            after[run[:-1]].append((run[-1], count))
    kept = {}

    def base(word: str) -> float:
        return (runs[word,] + 0.5) / (total + 0.5 * (vocabulary + 1))

    def chance(context: tuple, word: str) -> float:
        if not context:
            return base(word)
        shorter = chance(context[1:], word)
        if not kept.get(context):
            return shorter
        return (max(runs[(*context, word)] - 1, 0) + len(after[context]) * shorter) / runs[context]

    for context in sorted(after, key=len):
        seen = runs[context]
        if seen >= min_seen:
            kept[context] = min_gain <= sum(
                count * (log((count - 1) / seen) - log(chance(context[1:], word))) if count > 1 else log(len(after[context]) / seen)
                for word, count in after[context])
    assert any(kept.values()) and not all(kept.values())
    return {doc: (len(t), sum(runs[w,] > 0 for w in t), total, sum(log10(base(w)) for w in t),
                  sum(log10(chance(tuple(t[max(0, i - depth):i]), w)) for i, w in enumerate(t))) for doc, t in split.items()}


@pytest.mark.parametrize("chunk_bytes", [2000, 8 << 20])
def test_scores_equal_brute_force(spark, documents, texts, monkeypatch, chunk_bytes):
    monkeypatch.setattr(model, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(model, "BUCKET_TOKENS", 5000)
    found = {r.doc_id: r for r in model.language_model_scores(documents, learn(), 3, 5, 0.5).collect()}
    expected = expected_scores(texts, 3, 5, 0.5)
    assert found.keys() == expected.keys()
    for doc, row in found.items():
        assert row.learned == (doc % 5 != 1)
        assert (row.n_tokens, row.n_known, row.train_tokens) == expected[doc][:3]
        assert (row.base_score, row.score) == pytest.approx(expected[doc][3:], rel=1e-6)


def test_contexts_help_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    gain = model.language_model_scores(docs, learn()).where("not learned").agg(F.sum("score") / F.sum("base_score")).first()[0]
    assert gain < 0.97


def test_nothing_to_learn_from(spark, documents, nothing):
    assert model.language_model_scores(nothing, learn()).count() == 0
    rows = model.language_model_scores(documents, F.lit(None).cast("boolean")).collect()
    assert all(r.train_tokens == r.n_known == r.score == 0 for r in rows)


def test_word_pairs_are_asked_for_in_separate_ranges():
    """No question about pairs holds them all, as their exchange would then need the most room of all."""
    codes, hashes, sizes = model.tokens([f"w{i % 7} w{i % 11} w{i % 13}".encode() for i in range(400)])  # made-up words
    row = {"learn": np.ones(len(sizes), bool).tobytes(), "sizes": sizes.astype(np.int64).tobytes(), "words": hashes.tobytes(),
           "docs": np.arange(len(sizes)).tobytes(), "codes": zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes())}
    work = model.scored_chunk(row, len(codes), len(hashes), 1, 2)
    keys, sums = next(work)
    pairs = []
    for _ in range(model.PAIR_RANGES):
        keys, sums = work.send(np.vstack([sums, np.ones_like(sums)]))
        pairs.append(keys)
    assert all(len(part) for part in pairs) and all(a[-1] < b[0] for a, b in zip(pairs, pairs[1:]))
    learned = {(a, b) for text in np.split(hashes[codes], np.cumsum(sizes)[:-1]) for a, b in zip(text, text[1:])}
    assert sum(map(len, pairs)) == len(learned)


@pytest.mark.parametrize("hashes", [[], [7], [9, 8, 9, 1 << 63, 3, 8, (1 << 63) + 1, 3, 0, (1 << 64) - 1], [i * i % 97 << 40 for i in range(500)]])
def test_distinct_hashes_are_told_apart_by_all_their_bits(hashes):
    hashes = np.array(hashes, np.uint64)
    for found, expected in zip(distinct(hashes), np.unique(hashes, return_index=True, return_inverse=True), strict=True):
        assert found.tolist() == expected.tolist()


def test_answered_questions_are_not_worked_out_again():
    """Every question replays those before it, so sums that nobody needs would cost the most time of all."""
    codes, hashes, sizes = model.tokens([f"w{i % 7} w{i % 11} w{i % 13}".encode() for i in range(400)])  # made-up words
    row = {"learn": np.ones(len(sizes), bool).tobytes(), "sizes": sizes.astype(np.int64).tobytes(), "words": hashes.tobytes(),
           "docs": np.arange(len(sizes)).tobytes(), "codes": zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes())}
    whole, later = (model.scored_chunk(row | {"answered": n}, len(codes), len(hashes), 1, 2) for n in (0, model.PAIR_RANGES + 1))
    keys, sums = next(whole)
    same_keys, same_sums = next(later)
    for _ in range(model.PAIR_RANGES + 1):
        assert same_sums is None and keys.tolist() == same_keys.tolist()
        answer = np.vstack([sums, np.ones_like(sums)])
        (keys, sums), (same_keys, same_sums) = whole.send(answer), later.send(answer)
    assert keys.tolist() == same_keys.tolist() and sums.tolist() == same_sums.tolist()
