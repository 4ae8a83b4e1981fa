"""Scalar expressions over repository rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star thresholds of the popularity tiers, highest first.
TIER_THRESHOLDS = [
    ("very-popular", 10000),
    ("popular", 1000),
    ("growing", 100),
]
LOWEST_TIER = "niche"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def popularity_tier(stars="stars") -> Column:
    """Tier of a star count; NULL stars fall through to the lowest tier."""
    s = _col(stars)
    expr = None
    for label, floor in TIER_THRESHOLDS:
        expr = F.when(s >= floor, F.lit(label)) if expr is None else expr.when(s >= floor, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_TIER))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def timestamp_lit(value) -> Column:
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def days_between(start, end) -> Column:
    """Calendar-day boundaries crossed from start's date to end's date, as bigint."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def repo_age_days(created_at="created_at", as_of="2024-07-01") -> Column:
    """Days from the calendar date of created_at to as_of; negative for a later creation."""
    return F.datediff(date_lit(as_of), F.to_date(_col(created_at))).cast("long")


def utc_day(ts="snapshot_at") -> Column:
    """The UTC calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_col(ts))


def clean_text(c) -> Column:
    """Trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def topic_set(topics="topics") -> Column:
    """A repo's topic set from its comma-joined text.

    Entries are trimmed and lower-cased, empty ones dropped and repeats kept
    once; the array is sorted so equal sets compare equal.
    """
    parts = F.transform(F.split(F.coalesce(_col(topics), F.lit("")), ","), clean_text)
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: x != F.lit(""))))


def join_topics(arr) -> Column:
    """Topic array as comma-joined text in input order; missing or empty gives ''."""
    return F.coalesce(F.array_join(_col(arr), ","), F.lit(""))


def hours_between(start, end) -> Column:
    """(end - start) in seconds / 3600 as a double, exact to the microsecond."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return micros.cast("double") / F.lit(3600e6)
