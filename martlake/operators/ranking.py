"""Global ranking without gathering the table, or one hot value, in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, col: str, out: str = "rank", buckets: int = 1024, accuracy: int = 10_000) -> DataFrame:
    """``rank()`` over the whole table by ``col`` descending, NULLs last: 1 plus the rows with a larger value.

    Values are cut into ranges at approximate quantiles (a bounded list of cut
    points). Rows are first counted per distinct value, so a value held by a
    third of all rows is one row from here on; distinct values are ranked
    within their range, and each range's offset is the number of rows in the
    ranges above it, computed over one row per range. The ranks then join
    back to the rows on the value.
    """
    value = F.col(col).cast("double")
    cuts_row = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(value, [i / buckets for i in range(1, buckets)], accuracy).alias("cuts")
    ).first()
    splits = [float("-inf"), *sorted(set(cuts_row["cuts"] or [0.0])), float("inf")]  # a table without values has no cuts
    counts = df.groupBy(F.col(col).alias("_val")).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_v", F.col("_val").cast("double"))
    counts = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(counts)
    # NULL values sort last, in a range of their own below every other.
    counts = counts.withColumn("_b", F.when(F.col("_val").isNull(), F.lit(-1.0)).otherwise(F.col("_b")))
    sizes = counts.groupBy("_b").agg(F.sum("_n").alias("_size"))
    above_range = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_size").over(above_range), F.lit(0)).alias("_offset"))
    above_value = Window.partitionBy("_b").orderBy(F.col("_val").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.join(F.broadcast(offsets), "_b").select(
        "_val", (F.col("_offset") + F.coalesce(F.sum("_n").over(above_value), F.lit(0)) + 1).cast("int").alias(out)
    )
    return df.join(ranks, df[col].eqNullSafe(ranks["_val"]), "left").drop("_val")
