"""What a file's later deliveries changed in the figures of its first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstat.functions.values import read_number
from courtstat.schema import STAT_COLUMNS
from courtstat.sources.feed import feed_rows


def stat_corrections_log(lines: DataFrame) -> DataFrame:
    """One row per stat that differs between the first and the latest delivery of a feed file.

    Rows are matched by their index in the file; an index that is missing, not in both
    deliveries or repeated in one tells nothing and is left out. Texts that read as the
    same number are equal. Both deliveries meet in one aggregate, which keeps a row of
    each side, so no join is needed and a file of any size is spread by its indexes.
    """
    ends = lines.groupBy("file_name").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).where("first < last")
    rows = feed_rows(lines.join(ends, "file_name").where("received_at IN (first, last)"))
    told = F.struct("Game_ID", "PLAYER_NAME", *STAT_COLUMNS)
    matched = (
        rows.where("unnamed_index IS NOT NULL")
        .groupBy("file_name", "unnamed_index")
        .agg(
            F.count("*").alias("rows"),
            (F.min("received_at") < F.max("received_at")).alias("in_both"),
            F.min_by(told, "received_at").alias("old"),
            F.max_by(told, "received_at").alias("new"),
        )
        .where("rows = 2 AND in_both")
    )
    pairs = F.array(
        *(F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in STAT_COLUMNS)
    )
    same_number = F.coalesce(read_number("old_value") == read_number("new_value"), F.lit(False))
    return matched.select("file_name", "unnamed_index", "new.Game_ID", "new.PLAYER_NAME", F.inline(pairs)).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")) & ~same_number
    )
