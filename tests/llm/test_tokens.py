"""Token counts, encoding and packing against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from retail_mart.llm import bpe, packing, token_counts


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, np.ndarray]:
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    return {doc: np.array(library.encode(text, add_special_tokens=False).ids, "<u4") for doc, text in texts.items()}


def test_token_counts_match_the_library(documents, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(documents).collect()}
    count = {doc: len(library.encode(text)) for doc, text in texts.items()}
    assert found == {doc: (len(text.encode()), count[doc], count[doc] > 4096) for doc, text in texts.items()}


def test_token_counts_need_no_shuffle_and_no_frequent_table(documents, texts, monkeypatch, capsys):
    expected = {tuple(r) for r in token_counts.token_counts(documents).collect()}
    monkeypatch.setattr(token_counts, "SAMPLE_TEXTS", 1)
    counts = token_counts.token_counts(documents)
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert {tuple(r) for r in counts.collect()} == expected


def test_encoding_matches_the_library_and_decodes(documents, texts, ids):
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.encoded_documents(documents).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert found == {doc: (len(ids[doc]), digest(ids[doc].tobytes()), digest(text.encode())) for doc, text in texts.items()}


def test_steps_hold_equal_tokens_of_one_context_size(documents, monkeypatch):
    monkeypatch.setattr(packing, "STEP_TOKENS", 4096)
    steps, last = {}, {}
    for r in packing.packed_documents(documents).collect():
        steps.setdefault(r.step, Counter())[r.context] += r.length
    assert all(len(sizes) == 1 for sizes in steps.values())
    for step, sizes in steps.items():
        key = step >> 36, *sizes
        last[key] = max(step, last.get(key, step))
    full = [sum(sizes.values()) for step, sizes in steps.items() if step not in last.values()]
    assert full and set(full) == {4096}


def test_packing_places_every_id_once_without_padding(documents, ids):
    rows = packing.packed_documents(documents).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole = np.append(ids[r.doc_id], packing.SEPARATOR_ID).astype("<u4")
        assert r.doc_tokens == len(whole) and r.ids_crc32 == zlib.crc32(whole[r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    for doc, own in pieces.items():
        assert _gapless(own) == len(ids[doc]) + 1
    for own in sequences.values():
        size = _gapless([p[:2] for p in own])
        assert size == own[0][2] <= 2048 and size & (size - 1) == 0
    assert set(pieces) == set(ids)


def _gapless(runs: list[tuple[int, int]]) -> int:
    """Total length of runs (start, length) that follow each other from 0."""
    end = 0
    for start, length in sorted(runs):
        assert start == end and length > 0
        end += length
    return end


def test_empty_tables_give_empty_results(nothing):
    assert token_counts.token_counts(nothing).count() == 0
    assert bpe.encoded_documents(nothing).count() == 0
    assert packing.packed_documents(nothing).count() == 0
