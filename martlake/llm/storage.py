"""Tables that a job writes once and reads several times, in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from martlake.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work,
    and a table that several steps read is computed once.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
