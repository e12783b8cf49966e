"""Consecutive numbers for the rows of large tables, without a window in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigroup.session import broadcast_if_small, small_rows, stored

#: ``monotonically_increasing_id`` holds the number of the task above this bit and the place in the task below.
_TASK_BIT = 33


def number_rows(df: DataFrame, order: list[Column], name: str, within: list[str] | None = None) -> DataFrame:
    """Add ``name``: the rank of each row from 1, in the given order.

    Rows are sorted by range, every task counts its rows, and each row gets the
    sum of the counts before its task plus its place in the task.  The sorted
    rows are written to the shared folder first, so that counts and places come
    from the same split also if a task is run again.  With ``within`` numbers
    start again for every value of these columns.  Rows that are equal in the
    order get different numbers, in no defined order.
    """
    spark = df.sparkSession
    keys = [*(F.col(c).asc_nulls_first() for c in within or []), *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    rows = stored(placed, "numbered")

    task = F.shiftright("_place", _TASK_BIT)
    counts = sorted(small_rows(rows.groupBy(task.alias("task")).count()))
    before = [0, *accumulate(r["count"] for r in counts)]
    offsets = spark.createDataFrame([(r["task"], n) for r, n in zip(counts, before)], "_task long, _before long")
    number = F.col("_place").bitwiseAND(F.lit((1 << _TASK_BIT) - 1)) + F.col("_before") + 1
    numbered = rows.withColumn("_task", task).join(F.broadcast(offsets), "_task").withColumn(name, number)
    if within:
        same = [F.col(f"_first.{c}").eqNullSafe(F.col(f"_row.{c}")) for c in within]
        first = broadcast_if_small(spark, numbered.groupBy(*within).agg((F.min(name) - 1).alias("_start"))).alias("_first")
        joined = numbered.alias("_row").join(first, same)
        numbered = joined.select("_row.*", "_start").withColumn(name, F.col(name) - F.col("_start"))
    return numbered.select(*df.columns, name)
