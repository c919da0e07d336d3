"""Repeatable hash draws: a row is drawn from its key alone, never from partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_draw(key: Column, fraction: float, salt: str) -> Column:
    """True when the first 8 hex digits of md5('<salt>:<key>'), read unsigned, are below fraction * 2^32."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.coalesce(bucket < F.lit(fraction * 2**32), F.lit(False))
