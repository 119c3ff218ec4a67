"""Approximate, sampled and order-free reports checked against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tessera.plans import books, films

from comparison import duck


def test_distinct_raters_within_bounds(spark, sf001):
    got = {r.movie_id: r.n_raters_est for r in films.approx_distinct_rater_counts(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(
        "SELECT movie_id, count(DISTINCT user_id) FROM film_ratings GROUP BY movie_id").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - c) / c for k, c in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_genre_quartiles_are_ratings_with_small_rank_error(spark, sf001):
    got = {r.genre: r for r in films.approx_genre_rating_quantiles(spark, sf001).collect()}
    rows = duck(sf001).sql(f"""
        SELECT g.genre, list(r.rating ORDER BY r.rating) FROM ({films.GENRE_ROWS_SQL}) g
        JOIN film_ratings r ON r.movie_id = g.movie_id WHERE r.rating IS NOT NULL GROUP BY g.genre""").fetchall()
    assert set(got) == {g for g, _ in rows}
    for genre, values in rows:
        n = len(values)
        for q, v in [(0.25, got[genre].q25), (0.5, got[genre].q50), (0.75, got[genre].q75)]:
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        assert got[genre].q25 <= got[genre].q50 <= got[genre].q75


def test_top_tags_exact_counts(spark, sf001):
    got = {r.tag: r.n_est for r in films.approx_top_tags(spark, sf001).collect()}
    rows = duck(sf001).sql("""
        SELECT lower(regexp_replace(tag, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS t, count(*)
        FROM film_tags WHERE tag IS NOT NULL GROUP BY t HAVING t <> '' ORDER BY 2 DESC""").fetchall()
    exact = dict(rows)
    assert len(got) == min(20, len(exact))
    assert all(exact[t] == n for t, n in got.items())
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert all(exact[t] >= twentieth for t in got)


def test_rating_sample_size_and_reproducibility(spark, sf001, sf0001):
    a = films.rating_sample_500(spark, sf001)
    n = a.count()
    assert 410 <= n <= 590
    assert Counter(r[0] for r in a.collect()) == Counter(r[0] for r in films.rating_sample_500(spark, sf001).collect())
    lags = Counter(r[0] for r in duck(sf001).sql(f"""
        SELECT release_to_rating_year FROM ({films.RELEASE_LAGS_SQL.replace('count(*) AS n_ratings', '1 AS one')
                                            .replace('GROUP BY 1 ORDER BY 1 NULLS FIRST', '')})""").fetchall())
    sampled = Counter(r[0] for r in a.collect())
    assert all(sampled[k] <= lags[k] for k in sampled)


def test_viewer_tag_text_holds_each_groups_tags(spark, sf001):
    got = {r.email: Counter(r.tags.split(" ")) if r.tags else Counter() for r in
           films.viewer_tag_text_report(spark, sf001).collect()}
    rows = duck(sf001).sql("""
        SELECT v.email, list(t.tag) FILTER (WHERE t.tag IS NOT NULL)
        FROM viewers v JOIN film_tags t ON t.user_id = v.user_id GROUP BY v.email""").fetchall()
    for email, tags in rows:
        want = Counter(" ".join(tags or []).split(" ")) if tags else Counter()
        assert got[email] == want


def test_gaussian_bayes_matches_brute_force(spark, sf001):
    passages = spark.read.parquet(f"{sf001}/book_passages.parquet")
    got = {(r.author, r.term): r for r in books.gaussian_parameters(passages).collect()}
    docs = books.distinct_passages(passages).collect()
    vocab = [r.term for r in books.passage_vocabulary(spark, sf001).orderBy("term_index").limit(30).collect()]
    for author in {d.author for d in docs}:
        rows = [(Counter(d.tokens), d.copies) for d in docs if d.author == author]
        weights = np.array([c for _, c in rows], dtype=float)
        for term in vocab:
            counts = np.array([cnt[term] for cnt, _ in rows], dtype=float)
            mean = (counts * weights).sum() / weights.sum()
            var = ((counts - mean) ** 2 * weights).sum() / weights.sum()
            assert got[(author, term)].mean == pytest.approx(mean)
            assert got[(author, term)].variance == pytest.approx(var, abs=1e-9)
