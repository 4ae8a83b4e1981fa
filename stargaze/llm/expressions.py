"""Small helpers for building native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is worked out once per row however often `body` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def kept_count(text: Column, characters: str) -> Column:
    """How many characters of a text belong to the given regular-expression class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
