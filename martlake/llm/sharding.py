"""Deals documents into shards of nearly equal bytes, with copies of a text side by side.

Records are ordered by a hash of their text, so that copies are neighbours. A
sample of records, weighted by size, gives boundaries that cut this order into
many small ranges, whose exact sizes are then summed. The ranges fill the
shards in order. A text with so many copies that they fill a range alone is
placed first, where a shard has room for all of them; if none has, its range is
subdivided by document. Only ranges reach Spark's driver, and their number
depends on that of the shards, not on the data.
"""

from __future__ import annotations

import bisect
import itertools
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.storage import stored

#: Ranges for each shard. Shards differ by about the size of one range.
RANGES_PER_SHARD = 256
#: Draws of the sample for each range.
DRAWS_PER_RANGE = 8
#: Records of a shard that one task numbers.
NUMBERED_RECORDS = 100_000
#: A key's leading ten bits look up the few boundaries that it is compared with.
PREFIX_BITS = 10


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows, held in the plan itself."""
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def range_boundaries(records: DataFrame, total: int, ranges: int) -> list[int]:
    """First keys of about ``ranges`` ranges of nearly equal size, from a sample weighted by size.

    A record is drawn as often as its size holds the sampling step, the rest
    being left to a number that depends on the record alone: a repeated task
    draws the same sample. A key that is drawn as often as a range gets a range
    of its own.
    """
    step = max(total, 1) / (ranges * DRAWS_PER_RANGE)
    chance = F.xxhash64("id", "key", F.lit("draw")) / F.lit(2.0**64) + 0.5
    drawn = records.select("key", F.floor(F.col("size") / step + chance).alias("draws")).where("draws > 0")
    firsts, before = set(), 0
    for key, draws in sorted(drawn.groupBy("key").agg(F.sum("draws")).collect()):
        if before // DRAWS_PER_RANGE != (before + draws) // DRAWS_PER_RANGE:
            firsts.add(key)
        if draws >= DRAWS_PER_RANGE:
            firsts.add(min(key + 1, 2**63 - 1))
        before += draws
    return sorted(firsts)


def with_range(rows: DataFrame, firsts: list[int]) -> DataFrame:
    """Append ``range``: how many of the boundaries lie at or below the row's key."""
    half, width = 1 << (PREFIX_BITS - 1), 1 << (64 - PREFIX_BITS)
    edges = [bisect.bisect_left(firsts, prefix * width) for prefix in range(-half, half)] + [len(firsts)]
    lookup = [{"prefix": i - half, "below": a, "firsts": firsts[a:b]} for i, (a, b) in enumerate(itertools.pairwise(edges))]
    table = _small_table(rows.sparkSession, lookup, "prefix long, below long, firsts array<long>")
    found = rows.withColumn("prefix", F.shiftright("key", 64 - PREFIX_BITS)).join(F.broadcast(table), "prefix")
    place = F.col("below") + F.size(F.filter("firsts", lambda first: first <= F.col("key")))
    return found.withColumn("range", place).drop("prefix", "below", "firsts")


def place_copies(copies: dict[int, int], share: float, shards: int) -> tuple[dict[int, int], list[float]]:
    """Give each range of copies, largest first, to the emptiest shard with room for it; also returns what room is left.

    Ranges that fit nowhere are left out.
    """
    room, placed = [share] * shards, {}
    for place, size in sorted(copies.items(), key=lambda item: (-item[1], item[0])):
        best = max(range(shards), key=room.__getitem__)
        if size <= room[best]:
            placed[place] = best
            room[best] -= size
    return placed, room


def fill_in_order(sizes: list[int], room: list[float]) -> list[int]:
    """Shard of each part, when parts fill the shards' room one after another; a part goes where its middle lies."""
    ends, middle = list(itertools.accumulate(room)), 0.0
    out = []
    for size in sizes:
        out.append(min(bisect.bisect_right(ends, middle + size / 2), len(room) - 1))
        middle += size
    return out


def shard_layout(records: DataFrame, firsts: list[int], shards: int) -> list[dict]:
    """For every range its shards: one, or, for a subdivided range, one for each part of its documents."""
    ranged = with_range(records, firsts)
    summed = ranged.groupBy("range").agg(F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("copies")).collect()
    sizes = {r["range"]: r["size"] for r in summed}
    share = sum(sizes.values()) / shards
    copies = {r["range"]: r["size"] for r in summed if r["copies"] and r["size"] * RANGES_PER_SHARD > share}
    placed, room = place_copies(copies, share, shards)
    parts = {r: -(-size * RANGES_PER_SHARD // max(int(share), 1)) for r, size in copies.items() if r not in placed}
    units = {(r, 0): size for r, size in sizes.items() if r not in placed and r not in parts}
    if parts:
        table = _small_table(records.sparkSession, [{"range": r, "parts": n} for r, n in parts.items()], "range long, parts long")
        split = ranged.join(F.broadcast(table), "range").groupBy("range", document_part().alias("part")).agg(F.sum("size").alias("size"))
        units |= {(r, p): 0 for r, n in parts.items() for p in range(n)} | {(r["range"], r["part"]): r["size"] for r in split.collect()}
    order = sorted(units)
    layout = {r: [shard] for r, shard in placed.items()}
    for (place, _), shard in zip(order, fill_in_order([units[u] for u in order], room), strict=True):
        layout.setdefault(place, []).append(shard)
    return [{"range": r, "parts": len(s), "shards": s} for r, s in layout.items()]


def document_part() -> Column:
    """Part of a subdivided range that a document falls into."""
    return F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts"))


def shard_documents(df: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", size: Column | None = None) -> DataFrame:
    """Append ``shard``, from 0, and ``slot``, the row's number within its shard, from 0 without gaps.

    The shards' sums of ``size``, by default the text's UTF-8 bytes and 8 for
    the id, are nearly equal. Copies of a text share a shard unless no shard
    has room for all of them. A null text has no bytes and counts as one text.
    Rows that repeat exactly are each dealt; rows that share an id and a text
    stay together. Columns named shard or slot are replaced. An empty table
    gives no rows.
    """
    if size is None:
        size = F.coalesce(F.octet_length(text), F.lit(0)) + 8
    row = {"id": F.col(doc_id), "key": F.xxhash64(text), "size": size.cast("long")}
    records = stored(df.select(*(c.alias(n) for n, c in row.items())), "shard-records")
    total, count = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    firsts = range_boundaries(records, total, shards * RANGES_PER_SHARD)
    layout = _small_table(df.sparkSession, shard_layout(records, firsts, shards), "range long, parts long, shards array<int>")
    blocks = count // (shards * NUMBERED_RECORDS) + 1

    def dealt(rows: DataFrame) -> DataFrame:
        found = with_range(rows, firsts).join(F.broadcast(layout), "range")  # a few thousand ranges
        return found.withColumns({"shard": F.get("shards", document_part().cast("int")), "block": F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks))})

    sizes = dealt(records).groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    starts = sizes.select("shard", "block", before.alias("start"))
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    whole = dealt(df.select(F.struct(*kept).alias("row"), *(c.alias(n) for n, c in row.items()))).select("row", "id", "key", "shard", "block")
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "key"))
    numbered = whole.withColumn("place", place).join(starts, ["shard", "block"])
    return numbered.select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
