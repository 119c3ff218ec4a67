"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import near_dedup
from tessera.llm.components import connected_components
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.words import word_hashes, text_bytes


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def _components(rows, n, percent=80):
    sets, root = {}, {}
    for doc, text in rows:
        sets.setdefault(doc, []).append(_shingles(text, n))
        root[doc] = doc
    find = lambda d: d if root[d] == d else find(root[d])
    for a in sets:
        for b in sets:
            if a < b and any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in root}


def test_near_duplicates_equal_brute_force(spark):
    # Made-up families: copies of copies with replaced words, so that links form chains.
    pick = random.Random(3)
    rows, texts = [], []
    for k in range(220):
        if texts and pick.random() < 0.7:
            words = pick.choice(texts[-60:]).split(" ")
            for _ in range(pick.randint(0, 5)):
                words[pick.randrange(len(words))] = f"n{pick.randrange(10**6)}"
        else:
            words = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([1, 2, 6, 60, 120]))]
        texts.append(" ".join(words))
        rows.append((k * 7, texts[-1]))
    for n in (2, 5):
        got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n).collect()}
        want = _components(rows, n)
        assert {d: r.component_id for d, r in got.items()} == want
        assert all(r.kept == (r.doc_id == want[r.doc_id]) and r.n_shingles == len(_shingles(dict(rows)[r.doc_id], n))
                   for r in got.values())


def test_no_link_is_lost_in_a_crowded_bucket(spark, monkeypatch):
    # Made-up copies of one text with two new words each: most pairs overlap by 74%, some by more than 80%.
    pick = random.Random(5)
    base = [f"w{k}" for k in range(54)]
    rows = []
    for k in range(260):
        words = list(base)
        for place in pick.sample(range(54), 2):
            words[place] = f"n{pick.randrange(10**6)}"
        rows.append((k, " ".join(words)))
    docs, want = spark.createDataFrame(rows, "doc_id long, text string"), _components(rows, 2)
    assert len(set(want.values())) > 1
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 2).collect()} == want
    # The same without the search for new centres and in many small blocks.
    monkeypatch.setattr(near_dedup, "BLOCK", 2000)
    places = docs.select(F.lit(1).alias("bucket"), F.col("doc_id").alias("lead"),
                         F.when(F.col("doc_id") < 90, 0).otherwise(F.col("doc_id")).alias("component"))
    sets = {d: _shingles(t, 2) for d, t in rows}
    near = {(a, b) for a in sets for b in sets if a < b and b >= 90 and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = near_dedup._remaining_links(places, docs, 2, 80).collect()
    assert {(min(r), max(r)) for r in found} == near


def test_any_text_of_a_repeated_id_links_it(spark):
    # Made-up texts: of each repeated id, one text has a near or an equal copy and the others have none.
    text = lambda k, *new: " ".join([f"w{k}x{i}" for i in range(60)] + [f"n{k}x{i}" for i in new])
    rows = [(1, text(1)), (2, text(2)), (2, text(1, 1)), (2, ""), (3, text(2)), (4, text(3)), (5, text(3)), (5, text(4)), (6, text(4, 1))]
    want = _components(rows, 2)
    assert want == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
    for order in (rows, rows[::-1]):
        got = near_duplicates(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), 2).where("n_shingles > 0").collect()
        assert len(got) == 8 and all(r.component_id == want[r.doc_id] for r in got)
    # Each text is judged by its own words, whichever comes first.
    docs = spark.createDataFrame([(1, text(1)), (2, text(2)), (2, text(1, 1)), (2, "")], "doc_id long, text string")
    pairs = spark.createDataFrame([(2, 1)], "a long, b long")
    for order in (docs.orderBy("text"), docs.orderBy(F.desc("text"))):
        assert {tuple(r) for r in near_dedup._confirmed(pairs, order.coalesce(1), 2, 80).collect()} == {(2, 1)}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    lead = {r.doc_id: r.component_id for r in rows}
    assert lead[4] == lead[10] == 3 and lead[1] == 1 and lead[None] is None
    assert all(r.kept for r in rows if r.doc_id is None)
    assert near_duplicates(no_docs).collect() == []


def test_exact_duplicates(odd_docs, no_docs):
    rows = exact_duplicates(odd_docs).collect()
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    texts = [(r.doc_id, normal(r.text)) for r in odd_docs.collect()]
    sizes, keep = Counter(t for _, t in texts), {}
    for doc, text in texts:
        keep[text] = min(doc, keep.get(text, doc)) if doc is not None else keep.get(text)
    want = Counter((d, keep[t], sizes[t], keep[t] is None or d == keep[t], sha256(t.encode()).hexdigest()) for d, t in texts)
    assert Counter(map(tuple, rows)) == want
    assert exact_duplicates(no_docs).collect() == []


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200 + i) for i in range(40)] + [(7, 7), (300, 299)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, **{200 + i: 100 for i in range(40)}, 299: 299, 300: 299}


def test_word_hashes_do_not_depend_on_neighbours():
    texts = ["One two", None, "x" * 2_500_000 + " two", " two  ONE\n", "x" * 2_500_000]
    hashes, bounds = word_hashes(*text_bytes(pa.array(texts)))
    words = [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert words[0] == words[3][::-1] and words[1] == [] and words[2] == [words[4][0], words[0][1]]
    assert len(np.unique(hashes)) == 3
