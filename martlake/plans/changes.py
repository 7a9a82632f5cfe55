"""What changed in published tables between two refreshes, for systems that follow without a full copy."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Decimal places to which doubles are compared.
DOUBLE_PLACES = 6
#: Bits of one bitmap, and of all bitmaps that mark changed rows: 32 MB.
BITMAP_BITS, MOST_BITS = 32_768, 1 << 28
FEED_SCHEMA = "table_name string, added long, removed long, unchanged long"


def row_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Every distinct row that two tables of the same columns hold differently often, with how often it was ``added`` and ``removed``.

    Nulls equal nulls. Doubles are rounded first, so sums that differ by the
    order of adding don't count as changes. Only digests of all rows are
    shuffled. They tell which rows may have changed, and those are then
    compared by their values.
    """
    columns = older.columns
    values = [F.round(c, DOUBLE_PLACES).alias(c) if f.dataType == T.DoubleType() else F.col(c) for c, f in zip(columns, older.schema, strict=True)]
    both = older.select(*values, F.lit(1).alias("made_older"), F.lit(0).alias("made_newer")).union(newer.select(*values, F.lit(0), F.lit(1)))
    counted = _maybe_changed(both, columns, newer.count()).groupBy(*columns).agg(F.sum("made_newer").alias("made_newer"), F.sum("made_older").alias("made_older"))
    more = F.col("made_newer") - F.col("made_older")
    return counted.where(more != 0).select(*columns, F.greatest(more, F.lit(0)).alias("added"), F.greatest(-more, F.lit(0)).alias("removed"))


def _maybe_changed(both: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """Rows whose digest shares a bit with one that the older and the newer table, of about ``rows`` rows, hold differently often.

    The bits are a few for each row, so that few other rows come along, and at most MOST_BITS.
    """
    nulls = F.array(*(F.col(c).isNull() for c in columns))  # a digest passes over nulls
    marked = both.withColumn("made_digest", F.xxhash64(nulls, *columns))
    groups = min(4 * rows, MOST_BITS) // BITMAP_BITS + 1
    slot = F.pmod("made_digest", F.lit(groups * BITMAP_BITS))
    group, place = F.floor(slot / BITMAP_BITS).alias("made_group"), slot % BITMAP_BITS
    counted = marked.groupBy("made_digest", F.xxhash64(F.lit("again"), nulls, *columns).alias("made_again")).agg((F.sum("made_newer") - F.sum("made_older")).alias("more"))
    bitmaps = counted.where("more <> 0").groupBy(group).agg(F.bitmap_construct_agg(place).alias("made_bits"))
    byte = F.conv(F.hex(F.substring("made_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = marked.withColumn("made_group", group).join(F.broadcast(bitmaps), "made_group")
    return met.where(F.getbit(byte, (place % 8).cast("int")) == 1)


def apply_changes(older: DataFrame, changes: DataFrame) -> DataFrame:
    """The newer table, from the older one and the stored changes between them."""
    removed = changes.select(*older.columns, F.explode(F.expr("array_repeat(0, int(removed))"))).drop("col")
    added = changes.select(*older.columns, F.explode(F.expr("array_repeat(0, int(added))"))).drop("col")
    return older.exceptAll(removed).unionAll(added)


def change_feed(spark: SparkSession, older: Mapping[str, DataFrame], newer: Mapping[str, DataFrame], folder: str, parallelism: int = 4) -> DataFrame:
    """Store the changed rows of every table as ``<folder>/<table>`` and return how many there are of each kind.

    A stored row has all its columns, and ``added`` and ``removed`` say how many
    copies of it came or went. ``folder`` must be new.
    """
    def store(table: str) -> tuple:
        path = f"{folder}/{table}"
        row_changes(older[table], newer[table]).write.mode("errorifexists").parquet(path)
        changes = spark.read.parquet(path)
        added, removed = changes.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("added", "removed"))).first()
        return table, added, removed, newer[table].count() - added

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame(list(pool.map(store, newer)), FEED_SCHEMA)
