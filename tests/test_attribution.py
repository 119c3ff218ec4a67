"""Works attributed with their own passages left out, compared with a fresh fit per work."""

from __future__ import annotations

import math
import random
from collections import Counter

from tessera.plans import books

SCHEMA = "passage_id long, corpus string, author string, work string, content string, content_stemmed string"


def test_attribution_equals_a_fresh_fit_per_work(spark):
    # Made-up passages: authors prefer different words; Solo has a single work, Mute no known words.
    pick = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    rows = []
    for k in range(260):
        author = pick.choice(["Ann", "Ann", "Bo", "Cy", "Solo"])
        work = "only" if author == "Solo" else f"work {pick.randrange(3)}"
        weights = [1 + 3 * (i % 4 == len(author) % 4) for i in range(40)]
        rows.append((k, "c", author, work, " ".join(pick.choices(words, weights, k=pick.randrange(12))), None))
    rows += [(300, "c", "Mute", "silence", None, None), (301, "c", "Mute", "silence", "unheard", None), (302, "c", "Mute", "noise", "", None)]
    rows += [rows[0]] * 3 + [rows[9]]
    size, smoothing = 30, 0.2
    found = {tuple(r) for r in books.attribute_works(spark.createDataFrame(rows, SCHEMA).repartition(3), smoothing, size).collect()}

    bags = [(r[2], r[3], Counter((r[4] or "").split())) for r in rows]
    held = Counter(t for _, _, bag in bags for t in bag)
    total = Counter(t for _, _, bag in bags for t in bag.elements())
    vocab = sorted((t for t in total if held[t] >= 2), key=lambda t: (-total[t], t))[:size]
    order = Counter(a for a, _, _ in bags)
    labels = sorted(order, key=lambda a: (-order[a], a))
    want = set()
    for author, work in {(a, w) for a, w, _ in bags}:
        rest = [(a, bag) for a, w, bag in bags if (a, w) != (author, work)]
        fits = {}
        for a in labels:
            n = Counter()
            for _, bag in (r for r in rest if r[0] == a):
                n.update(bag)
            tokens = sum(n[t] for t in vocab)
            prior = math.log((sum(x == a for x, _ in rest) + smoothing) / (len(rest) + smoothing * len(labels)))
            fits[a] = prior, {t: math.log((n[t] + smoothing) / (tokens + smoothing * len(vocab))) for t in vocab}
        votes = Counter()
        for bag in (bag for a, w, bag in bags if (a, w) == (author, work)):
            score = {a: round(prior + sum(c * logs[t] for t, c in bag.items() if t in logs), 9) for a, (prior, logs) in fits.items()}
            votes[max(labels, key=lambda a: (score[a], -labels.index(a)))] += 1
        best = max(labels, key=lambda a: (votes[a], -labels.index(a)))
        want.add((author, work, best, sum(votes.values()), votes[best], votes[author]))
    assert found == want


def test_term_counts_are_never_broadcast(spark):
    # Made-up passages of a few words, whose term counts look small.
    rows = [(k, "c", "Ann", "w", "oak elm", None) for k in range(50)]
    docs, _, counts = books.bag_of_words(spark.createDataFrame(rows, SCHEMA))
    for joined in (counts.join(docs, "passage_id"), docs.join(counts.groupBy("passage_id").count(), "passage_id", "left")):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
