"""Row numbers over tables that are too large to be sorted in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstat.sources.tables import stored

#: The number of a row in its partition takes so many bits of its monotonic id.
ROW_BITS = 33


def ranked(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """`rows` with `rank`, from 0 in the given order within each value of `group`, and `size`, the rows of that group.

    The rows are dealt to tasks by ranges of (group, order), so a group of any size is
    spread over many. Each range's rows are numbered as they lie, and the ranges before
    it in the group are added. NULL is a group. Rows that `order` does not tell apart
    are numbered in any order.
    """
    keys = [F.col(group), *order]
    laid = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    laid = stored(laid, "ranked")
    part = F.shiftright("_at", ROW_BITS)
    ranges = laid.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    ranges = stored(ranges.select("*", before.alias("_before"), F.sum("_n").over(whole).alias("size")), "ranges")
    same = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    rank = F.col("_before") + F.col("_at") - F.col("_first")
    return laid.join(ranges, same).select(*(F.col(f"`{c}`") for c in rows.columns), rank.alias("rank"), "size")
