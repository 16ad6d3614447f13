"""Lookup joins of a large table against a dimension.

A dimension is broadcast only when it is proven small enough for the driver's memory.  Beyond
that bound the join is a shuffle join in which hot keys are salted: a key carrying more
than ``hot_rows`` rows of the large side is split over several tasks, and the matching
dimension rows are copied to each of them.  The hot-key list itself has at most
``rows / hot_rows`` entries, a proven bound, so it is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALT_R = "_salt_r"
SALTS = "_salts"


BROADCAST_BYTES = 64 * 1024 * 1024      # largest dimension that is broadcast, as it is in memory
ROW_BYTES, VALUE_BYTES = 64, 16         # taken for each row in memory, and for each of its values
SMALL_FILE_BYTES = 256 * 1024           # stored tables up to this size are small in memory too


def memory_bytes(stored: DataFrame, stored_bytes: int) -> int:
    """Size in memory of a stored table, for the broadcast decision.

    The driver holds the rows of a broadcast unpacked, which takes many times their compressed size.
    Rows are counted from the file footers, and only where the stored size leaves the decision open.
    """
    if not SMALL_FILE_BYTES < stored_bytes <= BROADCAST_BYTES:
        return stored_bytes
    return max(stored_bytes, stored.count() * (ROW_BYTES + VALUE_BYTES * len(stored.columns)))


def with_size_bound(df: DataFrame, stored_bytes: int | None) -> DataFrame:
    """Remember the size of the table ``df`` reads (see ``memory_bytes``), so the broadcast decision
    needs no Spark job."""
    if stored_bytes is not None:
        df._ledgerloom_stored_bytes = stored_bytes
    return df


def size_bound(df: DataFrame) -> int | None:
    return getattr(df, "_ledgerloom_stored_bytes", None)


def bounded_like(derived: DataFrame, *sources: DataFrame) -> DataFrame:
    """Carry the sources' size bound to ``derived``, which is no larger than all of them
    together (it is built from them by filters, projections, unions or reductions)."""
    bounds = [size_bound(s) for s in sources]
    return with_size_bound(derived, sum(bounds) if bounds and None not in bounds else None)


def fits_broadcast(df: DataFrame, rows: int, stored_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` is proven small: its recorded size is within ``stored_bytes``, or (without
    a record) a bounded count finds at most ``rows`` rows, and no more than fit into ``stored_bytes``
    by their number of columns.  It reads no more than one row beyond that."""
    recorded = size_bound(df)
    if recorded is not None:
        return recorded <= stored_bytes
    rows = min(rows, stored_bytes // (ROW_BYTES + VALUE_BYTES * len(df.columns)))
    return df.limit(rows + 1).count() <= rows


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _equal(left_keys: list[str], right_keys: list[str]) -> list[Column]:
    return [F.col(lk) == F.col(rk) for lk, rk in zip(left_keys, right_keys)]


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """Key values carrying more than ``hot_rows`` rows, with the number of salts each needs."""
    return (
        df.groupBy(*keys).count()
        .where(F.col("count") > hot_rows)
        .select(*keys, F.ceil(F.col("count") / F.lit(hot_rows)).cast("int").alias(SALTS))
    )


def salted_left_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                     extra: Column | None, hot_rows: int, spread: Column, counted: DataFrame | None = None) -> DataFrame:
    """Left join by a shuffle in which hot keys of ``left`` are split over several tasks.

    ``spread`` is a per-row value of ``left`` (a hash of identifying columns) that picks
    the salt of a row within its hot key.  Keys are counted in ``counted``, if given: rows with the
    same keys as ``left`` that take less work to compute.
    """
    hot = hot_keys(left if counted is None else counted, left_keys, hot_rows)
    hot_l = hot.select(*[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(left_keys)], SALTS)
    match_l = _all([F.col(k).eqNullSafe(F.col(f"_hot_{i}")) for i, k in enumerate(left_keys)])
    left_s = (
        left.join(F.broadcast(hot_l), match_l, "left")
        .withColumn(SALT, F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(F.pmod(spread, F.col(SALTS))))
        .drop(SALTS, *[f"_hot_{i}" for i in range(len(left_keys))])
    )
    hot_r = hot.select(*[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(left_keys)], SALTS)
    match_r = _all([F.col(k).eqNullSafe(F.col(f"_hot_{i}")) for i, k in enumerate(right_keys)])
    right_s = (
        right.join(F.broadcast(hot_r), match_r, "left")
        .withColumn(SALT_R, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)))
        .drop(SALTS, *[f"_hot_{i}" for i in range(len(left_keys))])
    )
    cond = _all(_equal(left_keys, right_keys) + [F.col(SALT) == F.col(SALT_R)] + ([extra] if extra is not None else []))
    return left_s.join(right_s, cond, "left").drop(SALT, SALT_R)


def lookup_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                extra: Column | None = None, *, broadcast_rows: int, hot_rows: int,
                spread: Column | None = None, counted: DataFrame | None = None, pack: str | None = None) -> DataFrame:
    """Left join ``right`` onto ``left`` by equal keys (NULL never matches) plus an
    optional extra condition such as a date interval.

    ``right`` is broadcast when it is proven small and has at most ``broadcast_rows`` rows;
    otherwise the join shuffles with hot keys of ``left`` salted (``counted`` as there).  With ``pack``
    the columns of ``right`` other than its keys come as the fields of one column of that name.
    """
    if pack:
        attributes = [c for c in right.columns if c not in right_keys]
        right = bounded_like(right.select(*right_keys, F.struct(*attributes).alias(pack)), right)
    if fits_broadcast(right, broadcast_rows):
        cond = _all(_equal(left_keys, right_keys) + ([extra] if extra is not None else []))
        return left.join(F.broadcast(right), cond, "left")
    spread = spread if spread is not None else F.xxhash64(*[F.col(c) for c in left.columns])
    return salted_left_join(left, right, left_keys, right_keys, extra, hot_rows, spread, counted)


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Resolve a dimension to one deterministic row per key, so that a lookup can never
    multiply the large side: the smallest attribute tuple, with filled values before NULLs."""
    attrs = [c for c in df.columns if c not in keys]
    if not attrs:
        return df.dropDuplicates(keys)
    filled_first = F.struct(*[F.struct(F.col(c).isNull(), F.col(c).alias("value")).alias(c) for c in attrs])
    return df.groupBy(*keys).agg(F.min(filled_first).alias("_pick")).select(*keys, *[F.col(f"_pick.{c}.value").alias(c) for c in attrs])
