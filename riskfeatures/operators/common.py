"""Table shapes shared by several operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeatures.functions.timeutil import utc_midnight


def since(ts: Column, start: str) -> Column:
    """UTC day of ``ts`` on or after ``start``, written on the timestamp itself so it reaches the Parquet scan."""
    return ts >= utc_midnight(start)


def before(ts: Column, end: str) -> Column:
    return ts < utc_midnight(end)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping the left side's key columns.

    Used to attach per-group results back to their group, where a NULL user is a group of
    its own and must find its own row.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def never_broadcast(df: DataFrame) -> DataFrame:
    """Side of a join that grows with the users, to be shuffled whatever its estimated size.

    Spark estimates a table by its compressed files, which look small enough to broadcast
    while the rows already take hundreds of MB in the driver and in every executor.
    """
    return df.hint("merge")


def null_side(user: Column, side: Column) -> Column:
    """Grouping key that keeps each source's NULL-user rows apart when sources are merged.

    Equality joins never match NULL keys, so merging sources by union and grouping must
    not put the NULL user of one source together with the NULL user of another.
    """
    return F.when(user.isNull(), side)
