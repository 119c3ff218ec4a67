"""Pairs of sets with common members, compared with all intersections."""

from __future__ import annotations

import random

import pytest

from tessera.operators import overlap


@pytest.mark.parametrize("block", [256, 4])
def test_pairs_equal_all_intersections(spark, monkeypatch, block):
    monkeypatch.setattr(overlap, "BLOCK", block)
    pick = random.Random(block)
    sets = {i: {pick.randrange(30) for _ in range(pick.randrange(12))} | ({-1} if i % 2 else set()) for i in range(60)}
    rows = [(i, m) for i, members in sets.items() for m in members] + [(None, 1), (1, None)]
    found = {tuple(r) for r in overlap.overlapping_sets(spark.createDataFrame(rows, "a long, b long"), "a", "b", least=3).collect()}
    assert found == {(a, b, len(x & y), len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items()
                     if a != b and len(x & y) >= 3}


def test_a_member_of_many_sets_is_spread(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK", 100)
    rows = spark.range(1500).selectExpr("id as item", "7L as member")
    found = overlap.overlapping_sets(rows, "item", "member")
    assert found.count() == 1500 * 1499 and found.where("similarity <> 1 or n_both <> 1").isEmpty()
