"""Which fields landed search items have from day to day, to notice a changed source before an extract breaks."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}
_COUNTED = "day date, path string, items bigint, nulls bigint, types array<string>"


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def field_types(item: dict) -> dict[str, set[str]]:
    """Every path in an item, at any depth, with the JSON types of its values."""
    found = defaultdict(set)
    open_values = list(item.items())
    while open_values:
        path, value = open_values.pop()
        found[path].add(_TYPES[type(value)])
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def _items(body: str | None) -> list[dict]:
    """The objects in a response's list of items; none if it can't be read."""
    try:
        response = json.loads(body or "", parse_int=float, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return []
    items = response.get("items") if isinstance(response, dict) else None
    return [item for item in items if isinstance(item, dict)] if isinstance(items, list) else []


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per day and path of a batch: items that have it, items where it is null, its types; path null counts all items."""
    for batch in batches:
        items, nulls, types = defaultdict(int), defaultdict(int), defaultdict(set)
        for day, body in zip(batch["day"], batch["body"]):
            for item in _items(body):
                items[day, None] += 1
                for path, seen in field_types(item).items():
                    # A name may hold half a surrogate pair, which no UTF-8 text can.
                    key = day, path.encode(errors="replace").decode()
                    items[key] += 1
                    nulls[key] += "null" in seen
                    types[key] |= seen - {"null"}
        if items:
            yield pd.DataFrame({"day": [day for day, _ in items], "path": [path for _, path in items], "items": list(items.values()),
                                "nulls": [nulls[key] for key in items], "types": [sorted(types[key]) for key in items]})


def payload_field_profile(search: DataFrame) -> DataFrame:
    """Per landing day and field of search items: items landed, items with the field, with it null, and its types.

    Every field found on any day has a row for each day with items, so that one
    that vanished shows. Names and depth are free, so the bodies are read by a
    small Python function, which sends only counts on; of a name that an object
    repeats, the last value counts. Bodies that are no JSON, and list entries
    that are no objects, count nowhere.

    The list of days is collected: it is bounded by the calendar.
    """
    bodies = search.where((F.col("status") == 200) & F.col("body").isNotNull()).select(F.to_date("landed_at").alias("day"), "body")
    counted = (bodies.mapInPandas(_count_fields, _COUNTED).groupBy("day", "path")
               .agg(F.sum("items").alias("items"), F.sum("nulls").alias("nulls"),
                    F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))), ",").alias("types"))
               .checkpoint())
    landed = counted.where(F.col("path").isNull()).select("day", "items")
    days = [row.day for row in landed.select("day").collect()]
    fields = counted.where(F.col("path").isNotNull()).withColumnRenamed("items", "present")
    every_day = fields.select("path").distinct().withColumn("day", F.explode(F.lit(days).cast("array<date>")))
    return (every_day.join(landed, "day").join(fields, ["day", "path"], "left").na.fill(0, ["present", "nulls"]).na.fill("", ["types"])
            .select("day", "path", "items", "present", "nulls", "types"))
