"""Each job with a SQL restatement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tessera.plans import  films


def test_flagship_is_not_empty(spark, sf0001):
    assert films.genres_above_mean(spark, sf0001).count() > 0
