"""Step-function series: turn effective dates into [start, end) intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(df: DataFrame, key: str, start: str, end: str, open_end: dt.date) -> DataFrame:
    """Add ``end``: the next greater ``start`` of the same ``key``, else ``open_end``.

    Rows sharing a key and start get the same interval.  The window runs over the
    distinct (key, start) pairs only, which is small even for long series.
    """
    starts = df.select(key, start).distinct()
    w = Window.partitionBy(key).orderBy(start)
    bounds = starts.withColumn(end, F.coalesce(F.lead(start).over(w), F.lit(open_end)))
    return df.join(bounds, [key, start], "left")


# Dates are numbered from 0001-01-01 here; 23 halvings cover every date up to the year 9999.
_FIRST_DAY = 719_162
_LEVELS = 23


def latest_start_timeline(df: DataFrame, keys: list[str], start: str, end: str, value: str) -> DataFrame:
    """Turn overlapping periods of a key into periods of which any date finds at most one.

    On each date the row with the latest ``start`` holds; of equal ones a filled ``value`` goes
    first, then the smallest.  Returned are ``keys``, ``value`` and ``start`` of the row that holds,
    with ``valid_from`` and ``valid_to`` (exclusive) of each unbroken stretch.  A version that a
    shorter, later one interrupts comes back as a second row.  Periods without both dates, or that
    end before they start, hold nowhere.  ``keys`` must not be NULL.

    No period is compared with another: each is cut into at most 45 aligned blocks of 1, 2, 4 ... days,
    and a date looks up the 23 blocks it lies in.  So the work grows evenly with the rows, and
    those of one key spread over many tasks.  Only its distinct boundary dates are put in order.
    """
    periods = df.where(F.col(start) < F.col(end)).select(
        *keys, (F.unix_date(start) + _FIRST_DAY).alias("_from"), (F.unix_date(end) + _FIRST_DAY).alias("_to"),
        F.struct((-F.unix_date(start)).alias("latest"), F.col(value).isNull().alias("empty"), F.col(value).alias("value")).alias("_row"))

    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("_level")
    size = F.expr("shiftleft(1, _level)")
    cut = (periods.select("*", levels)
           .withColumns({"_low": F.ceil(F.col("_from") / size).cast("int"), "_high": F.floor(F.col("_to") / size).cast("int")})
           .where("_low < _high")
           .withColumn("_block", F.explode(F.array_compact(F.array(
               F.when(F.col("_low") % 2 == 1, F.col("_low")), F.when(F.col("_high") % 2 == 1, F.col("_high") - 1))))))
    blocks = cut.groupBy(*keys, "_level", "_block").agg(F.min("_row").alias("_row"))

    days = periods.select(*keys, F.explode(F.array("_from", "_to")).alias("_day")).distinct()
    looked_up = days.select("*", levels).withColumn("_block", F.floor(F.col("_day") / size).cast("int"))
    # There are many more blocks than the stored size of ``df`` suggests: never broadcast them.
    holders = (looked_up.join(blocks.hint("merge"), [*keys, "_level", "_block"], "left")
               .groupBy(*keys, "_day").agg(F.min("_row").alias("_row")))

    in_order = Window.partitionBy(*keys).orderBy("_day")
    changes = holders.withColumn("_before", F.lag("_row").over(in_order)).where(~F.col("_row").eqNullSafe(F.col("_before")))
    date = lambda day: F.date_from_unix_date(day - _FIRST_DAY)
    return (changes.withColumn("_next", F.lead("_day").over(in_order)).where("_row is not null")
            .select(*keys, F.col("_row.value").alias(value), F.date_from_unix_date(-F.col("_row.latest")).alias(start),
                    date(F.col("_day")).alias("valid_from"), date(F.col("_next")).alias("valid_to")))
