"""Read landed raw tables stored as Parquet files named after the table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martlake.sources.schemas import MESSAGE_SCHEMA, MESSAGES_TABLE, RAW_TABLES, raw_schema


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw table from ``<data_dir>/<table>.parquet`` with its fixed all-text schema."""
    return spark.read.schema(raw_schema(table)).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


class LazyTables(Mapping):
    """Raw tables read on first use, so a job lists and analyses only the files it needs."""

    def __init__(self, spark: SparkSession, data_dir: str, tables=RAW_TABLES):
        self._spark, self._dir, self._tables = spark, data_dir, tuple(tables)
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(table)
        if table not in self._read:
            self._read[table] = read_raw_table(self._spark, self._dir, table)
        return self._read[table]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_raw_tables(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> Mapping[str, DataFrame]:
    return LazyTables(spark, data_dir, tables)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-event topic exported as a table of messages."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{MESSAGES_TABLE}.parquet")


def stream_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same messages read as a stream from the folder holding the export."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", f"{MESSAGES_TABLE}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir.rstrip("/"))
