"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)
# Decimal seconds: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_SECONDS_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# White space removed around text values: space, tab, LF, VT, FF, CR.
SURROUNDING_SPACE_PATTERN = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds to a zone-free timestamp holding the UTC wall-clock time; NULL outside
    the years 1 to 9999."""
    return F.timestamp_add("SECOND", F.when(seconds.between(*_YEARS_1_TO_9999), seconds), F.expr(_EPOCH_NTZ))


def date_to_epoch(day: Column) -> Column:
    """A date to the epoch seconds of its midnight in UTC."""
    return F.unix_date(day).cast("bigint") * F.lit(86400)


def strip_space(text: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(text, SURROUNDING_SPACE_PATTERN, "")


def text_seconds(text: Column) -> Column:
    """Epoch seconds written as decimal text, fraction cut off; NULL when unreadable.

    '1500000000.0' reads as 1500000000; empty text, 'n/a' and other words read as NULL.
    """
    t = strip_space(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(t.rlike(DECIMAL_SECONDS_PATTERN), value)
