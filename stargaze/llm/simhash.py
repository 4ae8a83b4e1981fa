"""Near-duplicate grouping by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.llm.lineage import checkpointed
from stargaze.llm.text import WHITE_SPACE
from stargaze.operators.graph import connected_components

_LOWER_TABLE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_VOTE_STEP = 1 << 16


def _fingerprint(text: str | None, shingle: int) -> int:
    import xxhash

    words = (text or "").encode().translate(_LOWER_TABLE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle, len(words)) - 1:].tolist()
    total, votes = len(last), np.zeros(64, np.int64)
    spans = list(zip(starts[:total].tolist(), last))
    for i in range(0, total, _VOTE_STEP):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[i:i + _VOTE_STEP]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text column over runs of `shingle` words.

    A to Z are lower-cased and words are joined by one space. Every run counts,
    repeated runs as often as they occur; a text with fewer words is one run.
    A bit is set if more than half of the runs' XXH64 values (seed 42) have it.
    Null and wordless texts get 0.
    """
    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_py(), shingle) for x in column], pa.int64())
    return simhash(F.col(text))


def _segments(count: int) -> list[list[int]]:
    return [[int(b) for b in part] for part in np.array_split(np.arange(64), count)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (src, dst) of different values of column `fingerprint` within `max_distance` bits.

    Pigeonring filter: cut the 64 bits into `max_distance` + 1 segments on a
    ring. If two values differ in at most `max_distance` bits, some segment
    starts a chain whose first segment is equal, whose first two differ in at
    most one bit, and so on. So one side is indexed by each pair of
    neighbouring segments and the other looks it up with no bit or any one bit
    of the second segment flipped: a fixed number of rows per value, on keys
    long enough that few unrelated values meet. The longer chain and the whole
    distance are checked on the pairs found. `prints` holds each value once.
    """
    ring = _segments(max_distance + 1)
    index, lookups = [], []
    for i, segment in enumerate(ring):
        following = ring[(i + 1) % len(ring)] if len(ring) > 1 else []
        mask = _signed(sum(1 << b for b in {*segment, *following}))
        index.append((i, mask))
        lookups += [(i, mask, flip) for flip in (0, *(_signed(1 << b) for b in following))]
    row = lambda *values: F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(("chain", "mask", "flip"), values)])
    value = F.col("fingerprint")
    indexed = (prints.select(value.alias("dst"), F.explode(F.array(*[row(*x) for x in index])).alias("k"))
               .select("dst", F.col("k.chain").alias("chain"), F.col("dst").bitwiseAND(F.col("k.mask")).alias("key")))
    sought = (prints.select(value.alias("src"), F.explode(F.array(*[row(*x) for x in lookups])).alias("k"))
              .select("src", F.col("k.chain").alias("chain"),
                      F.col("src").bitwiseXOR(F.col("k.flip")).bitwiseAND(F.col("k.mask")).alias("key")))
    return (sought.join(indexed, ["chain", "key"])
            .where((F.col("src") < F.col("dst"))
                   & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance))
            .select("src", "dst"))


def near_duplicate_groups(docs: DataFrame, max_distance: int = 2, id_col: str = "doc_id") -> DataFrame:
    """For each distinct value of column `fingerprint` in `docs`, its group of near duplicates.

    Values within `max_distance` bits are linked and groups are what the links
    connect. Returns (fingerprint, component_id, keeper): component_id is the
    smallest id in the group (null if all its ids are null), and keeper marks
    the one value of the group that the document with this id has.
    """
    prints = checkpointed(docs.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    links = close_fingerprints(prints, max_distance)
    groups = connected_components(prints, links, "fingerprint")
    labelled = prints.join(groups, prints.fingerprint == groups.node).select("fingerprint", "first_id", "label")
    first = (labelled.groupBy("label")
             .agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first")))
    return (labelled.join(first, "label")
            .select("fingerprint", F.col("first.first_id").alias("component_id"),
                    (F.col("fingerprint") == F.col("first.fingerprint")).alias("keeper")))


def components(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and near-duplicate group, one row per input row."""
    marked = docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")).checkpoint(eager=True)
    groups = near_duplicate_groups(marked, max_distance).drop("keeper")
    return (marked.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    Rows without an id come after all others; of rows equal in id and
    fingerprint one stays. Other columns are carried along unread.
    """
    columns = docs.columns
    marked = docs.withColumn("__fingerprint", fingerprint("text", shingle))
    prints = marked.select("doc_id", F.col("__fingerprint").alias("fingerprint")).checkpoint(eager=True)
    keep = (near_duplicate_groups(prints, max_distance).where("keeper")
            .select(F.col("fingerprint").alias("__fp"), F.col("component_id").alias("__id")))
    kept = marked.join(keep, (F.col("__fingerprint") == F.col("__fp")) & F.col("doc_id").eqNullSafe(F.col("__id")),
                       "left_semi")
    return kept.dropDuplicates(["__fingerprint", "doc_id"]).select(*columns)
