"""Counting the words of texts, letters only, with one pass over their bytes.

A term is a run of ASCII letters and of characters outside ASCII; only A to Z
are lower-cased. One byte table lowers letters and blanks everything that parts
terms, so that the rest is a split and a count per document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each byte becomes: letters in lower case, bytes of non-ASCII characters as they are, all else a space.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Counts of single documents that a task adds up at a time, and bytes of a text that are split at a time.
HELD_COUNTS = 1 << 20
STEP_BYTES = 1 << 20


def terms_of(text: bytes) -> Counter[bytes]:
    """How often each term occurs in one text; long texts are split piece by piece."""
    clean, counts, start = text.translate(_TABLE), Counter(), 0
    while start < len(clean):
        end = clean.find(b" ", start + STEP_BYTES)
        end = len(clean) if end < 0 else end
        counts.update(clean[start:end].split())
        start = end
    return counts


def count_terms(texts: DataFrame, text: str = "text", groups: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each term, and documents that have it, per group of string columns.

    Null texts and groups count as ''. Every group also has one row with a null
    term and no occurrences, so groups without terms are seen. Other columns
    are ignored, repeated rows count again, an empty table has no rows.
    """
    keys = [f"group{i}" for i in range(len(groups))]
    declared = ", ".join([f"{key} string" for key in keys] + ["term string, occurrences bigint, documents bigint"])

    def summed(found: list[Counter[bytes]], rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """The counts of some documents per group and term; each document also has the null term, 0 times."""
        of_row = pa.array(np.repeat(np.arange(len(found)), [len(counts) + 1 for counts in found]))
        terms = pa.array([term for counts in found for term in (None, *counts)], pa.binary()).cast(pa.string())
        times = pa.array([n for counts in found for n in (0, *counts.values())], pa.int64())
        used = pc.cast(pc.greater(times, 0), pa.int64())
        table = pa.table([*(column.take(of_row) for column in rows.columns), terms, times, used], [*keys, "term", "n", "used"])
        totals = table.group_by([*keys, "term"], use_threads=False).aggregate([("n", "sum"), ("used", "sum")])
        yield from totals.rename_columns([*keys, "term", "occurrences", "documents"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_group, found, first, size = pa.Table.from_batches([batch]).drop_columns("text"), [], 0, 0
            for at, value in enumerate(batch.column(0)):
                found.append(terms_of(value.as_buffer().to_pybytes()))
                size += len(found[-1])
                if size >= HELD_COUNTS or at == len(batch) - 1:
                    yield from summed(found, of_group.slice(first, len(found)))
                    found, first, size = [], at + 1, 0

    read = texts.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                        *[F.coalesce(F.col(group), F.lit("")).alias(key) for group, key in zip(groups, keys)])
    return (read.mapInArrow(count, declared).groupBy(*keys, "term")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
            .withColumnsRenamed(dict(zip(keys, groups))))
