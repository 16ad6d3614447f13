"""Top-1 per group.

``row_number() == 1`` is planned by Spark as a WindowGroupLimit, which keeps only the
best row of each group inside every map task before the shuffle; a group that is hot
(many deliveries of one message) is therefore cut down before it is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COL = "_rank_in_group"


def content_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A hash of every column: a deterministic last tie-breaker between rows.

    Spark's hashes skip NULLs, so each column goes in with its NULL flag.
    """
    return F.xxhash64(*[part for c in df.columns if c not in exclude for part in (F.col(c), F.col(c).isNull())])


def top1(df: DataFrame, keys: list[Column | str], order: list[Column]) -> DataFrame:
    """One row per group of ``keys`` (NULLs group together): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(RANK_COL, F.row_number().over(w)).where(F.col(RANK_COL) == 1).drop(RANK_COL)
