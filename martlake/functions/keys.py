"""Deterministic surrogate keys and the text forms that feed them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part before hashing.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', NULL parts written as a sentinel.

    The key depends only on the values, so it is stable across reloads and
    identical on every executor.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(parts[0] if len(parts) == 1 else F.concat_ws("-", *parts))


def double_text(c) -> Column:
    """Shortest plain decimal text of a double: no exponent and no trailing '.0'.

    Spark prints doubles like Java (``-23.0``, ``1.0E-4``); the plain form
    ``-23`` / ``0.0001`` is what the geolocation key hashes.
    """
    x = _col(c)
    java_text = x.cast("string")
    # Exponent forms appear below 1e-3 and from 1e7; go through an exact decimal there.
    plain = F.regexp_replace(
        F.regexp_replace(java_text.cast("decimal(38,20)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    trimmed = F.regexp_replace(java_text, r"\.0$", "")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        F.instr(java_text, "E") > 0, plain
    ).otherwise(trimmed)
