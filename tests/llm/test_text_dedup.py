"""Line, string and SimHash deduplication against brute force over invented texts."""

from __future__ import annotations

import re

import pytest
import xxhash

from retail_mart.llm import lines, simhash, substrings


def test_repeated_lines_match_brute_force(documents, texts):
    found = {r.doc_id: r for r in lines.without_repeated_lines(documents, 3, 50).collect()}
    seen, runs = set(), set()
    for doc in sorted(texts):
        own = texts[doc].split("\n")
        drop = set()
        for i, line in enumerate(own):
            if line.strip(" ") and len(line.encode()) >= 50:
                if line in seen:
                    drop.add(i)
                seen.add(line)
        filled = [i for i, line in enumerate(own) if line.strip(" ")]
        for places in zip(filled, filled[1:], filled[2:]):
            run = tuple(own[i] for i in places)
            if run in runs:
                drop.update(places)
            runs.add(run)
        assert (found[doc].n_lines, found[doc].n_removed) == (len(own), len(drop))
        assert found[doc].text == "\n".join(x for i, x in enumerate(own) if i not in drop)
    assert len(found) == len(texts)


def test_blank_lines_do_not_end_a_repeated_run(spark):
    verse = [f"short line {i}" for i in range(6)]
    rows = [(1, "\n".join(verse)), (2, "own\n\n" + "\n\n".join(verse) + "\n \nend"), (3, "\n\n".join(verse[:3]) + "\n\nother")]
    found = {r.doc_id: r for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {doc: row.n_removed for doc, row in found.items()} == {1: 0, 2: 6, 3: 0}
    assert [line for line in found[2].text.split("\n") if line.strip()] == ["own", "end"]
    assert found[2].text.count("\n") == rows[1][1].count("\n") - 6
    assert (found[1].text, found[3].text) == (rows[0][1], rows[2][1])


@pytest.mark.parametrize("chunk_bytes, crowded_bytes", [(substrings.CHUNK_BYTES, substrings.CROWDED_BYTES), (3000, substrings.CROWDED_BYTES), (3000, 200)])
def test_repeated_strings_match_brute_force(documents, texts, monkeypatch, chunk_bytes, crowded_bytes):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(substrings, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(substrings, "CROWDED_BYTES", crowded_bytes)
    found = {r.doc_id: r for r in substrings.without_repeated_strings(documents).collect()}
    seen: set[bytes] = set()
    for doc in sorted(texts):
        data = texts[doc].encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, string in enumerate(strings):
            if string in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(strings)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        row = found[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
    assert len(found) == len(texts)


def test_cut_texts_keep_whole_characters(documents):
    for row in substrings.without_repeated_strings(documents, keep_characters=True).collect():
        bytes(row.kept).decode()


def slow_fingerprint(text: str, size: int = 3) -> int:
    """The definition, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(documents, texts):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents).collect()}
    plain = {doc: text.replace(" ", "x") for doc, text in texts.items()}  # str.split also ends words at no-break spaces
    prints = {doc: slow_fingerprint(text) for doc, text in texts.items() if text == plain[doc]}
    assert all(int(found[doc].fingerprint, 16) == value for doc, value in prints.items())
    group = {doc: doc for doc in found}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                if (int(found[a].fingerprint, 16) ^ int(found[b].fingerprint, 16)).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    assert {doc: row.component_id for doc, row in found.items()} == group
    assert len(set(group.values())) < len(group)


def test_trees_of_bounded_size_lose_no_link(spark):
    from retail_mart.llm.components import connected_components

    values = [(1 << i) - 1 for i in range(0, 60, 2)]  # a chain: each differs from the next in two bits
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "bits long, node long")
    for size in (2, 1000):
        linked = connected_components(simhash.fingerprint_links(nodes, 3, size)).collect()
        assert {r.node: r.component for r in linked} == {i: 0 for i in range(1, len(values))}


def test_empty_tables_give_empty_results(nothing):
    assert lines.without_repeated_lines(nothing).count() == 0
    assert substrings.without_repeated_strings(nothing).count() == 0
    assert simhash.near_duplicate_groups(nothing).count() == 0
