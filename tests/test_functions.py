"""Column functions on literal edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.epoch import epoch_to_utc, text_seconds
from tessera.operators.text import tokens

TITLES = [
    # title, strict (name, year), lenient (title, year)
    ("A (1995)", ("A", "1995"), ("A", "1995")),
    ("B (1995) ", ("", ""), ("B", "1995")),
    ("C", ("", ""), ("C", "")),
    ("D (1990) (2001)", ("D (1990)", "2001"), ("D", "1990")),
    ("(2009) E", ("", ""), ("(2009) E", "2009")),
    ("Łódź, \"Ünïcode\" - story (2011)", ("Łódź, \"Ünïcode\" - story", "2011"), ("Łódź, \"Ünïcode\" - story", "2011")),
    ("Two  spaces\t(1999)", ("Two  spaces", "1999"), ("Two  spaces", "1999")),
    ("Short year (99)", ("", ""), ("Short year (99)", "")),
]


@pytest.mark.parametrize("text,seconds", [
    ("1500000000", 1500000000), ("1500000000.0", 1500000000), (" 1500000000.9 ", 1500000000),
    ("", None), ("n/a", None), (None, None), ("12abc", None), ("1.5e9", None), ("\t42\n", 42)])
def test_epoch_text(spark, text, seconds):
    got = spark.createDataFrame([(text,)], "t string").select(text_seconds(F.col("t"))).first()[0]
    assert got == seconds


def test_epoch_rendering_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.date_format(epoch_to_utc(F.lit(0)), "yyyy-MM-dd HH:mm:ss")).first()[0]
        assert row == "1970-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_tokens(spark):
    # made-up passages with typographic marks, guillemets and a no-break space
    rows = [("Hello, World!  It's—fine…“ok” „yes”",), (None,), ("",), ("?!.",), ("«Żółć» a b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(tokens(F.col("c"))).collect()]
    assert got[0] == ["hello", "world", "it", "s", "fine", "“ok", "yes"]
    assert got[1] == [] and got[2] == [] and got[3] == []
    assert got[4] == ["«żółć»", "a b"]
