"""Divergence between sources, compared with a plain computation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows: list[tuple], top: int) -> set[tuple]:
    """The same table by looping over all groups and terms."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))

    def shares(group: Counter, kept: list[str]) -> dict[str, int]:
        total = sum(group[t] for t in kept) + len(kept)
        return {t: 1 + 10**9 * (group[t] + 1) // total for t in kept}

    found = set()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 3]
        sources = {s: shares(c, kept) for (at, s), c in counts.items() if at == lang}
        whole = shares(sum((c for (at, _), c in counts.items() if at == lang), Counter()), kept)
        for source, p in sources.items():
            def ranked(part: str, values: dict[str, int]) -> list[tuple]:
                order = sorted(values, key=lambda item: (-values[item], item.encode()))
                return [(lang, source, part, item, values[item], i) for i, item in enumerate(order, 1)]

            found.update(ranked("pair", {other: sum((p[t] - q[t]) ** 2 // q[t] for t in kept)
                                         for other, q in sources.items() if other != source}))
            found.update(ranked("term", {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept
                                         if counts[lang, source][t] and p[t] > whole[t]})[:top])
    return found


@pytest.mark.parametrize("block, levels", [(64, 1024), (3, 8)])
def test_equals_a_plain_computation(spark, monkeypatch, block, levels):
    monkeypatch.setattr(divergence, "SOURCES", block)
    monkeypatch.setattr(divergence, "_LEVELS", levels)
    monkeypatch.setattr(divergence, "_HELD", 50)
    rng = random.Random(block)
    words = [f"{a}{b}" for a in ("Alpha", "beta", "GAMMA", "été", "ÉTÉ", "\U0001f600") for b in "abcdefgh"]
    rows = []
    for i in range(400):
        source = rng.choice([None, "", "s1", "s2", "s3", "s4", "s5", "s6", "s7"])
        text = rng.choice(" ,.0\n_").join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.randrange(30)))
        rows.append((rng.choice(["en", "de", None]), source, text))
    rows += [("en", "no terms", "1 2 3"), ("en", "null text", None), ("lonely", "a", "x"), ("lonely", "b", "y"), ("single", "a", "x " * 50_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(5)
    found = [tuple(r) for r in divergence.source_divergence(docs, top=9).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 9)


def test_no_documents(no_docs):
    docs = no_docs.selectExpr("text", "digest as lang", "digest as source")
    assert divergence.source_divergence(docs).collect() == []
