"""Canonical forms of place names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_place(name: str | None) -> str | None:
    """A name up to its first slash, without accents, in lower case and with single spaces; None if nothing is left."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name.partition("/")[0]) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"[ \t\r\n]+", " ", "".join(letters).lower()).strip(" ") or None


def plain_places(names: DataFrame, column: str) -> DataFrame:
    """``(column, plain)`` for each distinct name in a column, so that each spelling is worked out once, not each row."""
    @F.pandas_udf("string")
    def plain(spellings: pd.Series) -> pd.Series:
        return spellings.map(plain_place)

    once: Column = plain(column)
    return names.select(column).where(F.col(column).isNotNull()).distinct().select(column, once.alias("plain"))
