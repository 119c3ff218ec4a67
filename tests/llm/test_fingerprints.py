"""Fingerprints of texts and the search for similar ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import fingerprints as fp


def test_likeness_follows_the_shared_part_of_a_text():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    text = rng.sample(words, 400)
    other = rng.sample(words, 400)
    texts = [" ".join(text[:keep] + other[keep:]) for keep in (400, 390, 300, 200, 0)]
    prints = fp.fingerprints(pa.array(texts))
    near = fp.likeness(prints[0], prints)
    assert near[0] == 1 and all(a > b for a, b in zip(near, near[1:]))
    assert abs(near[3] - 0.5) < 0.25 and near[4] < 0.3


def test_equal_texts_have_equal_fingerprints(spark, odd_docs):
    rows = {(r.doc_id, r.left, r.right) for r in fp.text_fingerprints(odd_docs).collect()}
    prints = {doc: (left, right) for doc, left, right in rows if doc not in (None, 3)}
    assert len(rows) == odd_docs.count()
    assert prints[0] == prints[1] == prints[2] == (0, 0)  # without words
    assert prints[4] == prints[10]  # the same words
    assert prints[4] not in (prints[5], prints[9])


def test_blocks_of_any_combination_find_all_pairs_within_the_radius():
    rng = np.random.default_rng(3)
    for radius in (0, 1, 3, 6):
        masks, combined = fp._tables(radius)
        assert np.bitwise_count(masks).sum() == fp.BITS
        for _ in range(200):
            bits = np.zeros(fp.BITS, np.uint8)
            bits[rng.choice(fp.BITS, radius, replace=False)] = 1
            differ = np.packbits(bits).view(np.uint64)
            equal = (differ & masks == 0).all(axis=1)
            assert any(equal[list(blocks)].all() for blocks in combined)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_similar_fingerprints_are_counted_like_by_comparing_all(spark, monkeypatch, radius):
    monkeypatch.setattr(fp, "BLOCK", 7)  # so that a bucket needs several blocks
    rng = np.random.default_rng(radius)
    centres = rng.integers(-2**63, 2**63, (12, 2), dtype=np.int64)
    prints = centres[rng.integers(0, len(centres), 300)]
    for _ in range(4):  # flip up to four bits of each
        prints[np.arange(300), rng.integers(0, 2, 300)] ^= np.left_shift(1, rng.integers(0, 63, 300)) * rng.integers(0, 2, 300)
    prints = np.concatenate([prints, np.repeat(prints[:1], 40, axis=0)])
    rows = [(i, int(a), int(b), "x") for i, (a, b) in enumerate(prints)] + [(999, None, None, "x")]
    found = fp.with_similar(spark.createDataFrame(rows, "doc_id long, left long, right long, salt string").drop("salt"), radius)
    near = {r.doc_id: r.n_similar for r in found.collect()}
    differ = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)).sum(axis=2)
    assert near == {i: n - 1 for i, n in enumerate((differ <= radius).sum(axis=1).tolist())} | {999: 0}


def test_edited_texts_take_the_start_of_the_next_document(spark, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_ROWS", 3)  # so that neighbours lie in different partitions
    texts = ["one two three four", None, "", "ünï \U0001f600 cödé x", "a b c d e f g h i j k l m n o p", "z"] * 3
    docs = spark.createDataFrame([(7 * i - 40, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    rows = sorted(fp.edited_fingerprints(docs.repartition(4)).collect())
    texts = [t or "" for t in texts]
    edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:] + texts[:1])]
    assert [r.n_chars for r in rows] == [len(t) for t in texts]
    assert [r.edited_sha256 for r in rows] == [fp.sha256(t.encode()).hexdigest() for t in edited]
    prints = fp._hex(fp.fingerprints(pa.array(texts)))
    assert [r.fingerprint for r in rows] == prints
    assert [r.edited_fingerprint for r in rows] == fp._hex(fp.fingerprints(pa.array(edited)))
    assert all((r.near_next == 1) == (a == b) for r, a, b in zip(rows, prints, prints[1:] + prints[:1]))


def test_odd_rows_keep_their_place(odd_docs, no_docs):
    rows = fp.edited_fingerprints(odd_docs).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted([*range(11), 3])
    assert len(rows) == 13 and all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in rows)
    assert fp.edited_fingerprints(no_docs).collect() == []
    assert fp.with_similar(fp.text_fingerprints(no_docs)).collect() == []
