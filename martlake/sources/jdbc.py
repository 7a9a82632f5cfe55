"""Copy tables to and from a relational database with Spark's JDBC source.

Writes insert in batches from every task in parallel; reads split the table
into ranges of a numeric or date column, one query per partition. The
database must be reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.csv_files import multiset_match


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Replace ``table`` with the rows of ``df`` using batched inserts (a rerun replaces, never appends)."""
    out = df.repartition(num_partitions) if num_partitions else df
    (out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .option("truncate", "true").options(**(properties or {})).mode("overwrite").save())


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries over ``partition_column``.

    The column's bounds are read first with one small aggregate query.
    """
    props = properties or {}
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .load().first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", num_partitions).load())


def roundtrip_counts(written: DataFrame, read: DataFrame) -> DataFrame:
    """Rows written, rows read back, and the size of their largest multiset match (one row)."""
    rows_read = read.agg(F.count(F.lit(1))).scalar()
    matching = multiset_match(written, read.select(*written.columns)).scalar()
    return written.agg(F.count(F.lit(1)).alias("rows_written")).select(
        "rows_written", rows_read.alias("rows_read"), matching.alias("rows_matching")
    )
