"""The dashboard's own table, made from the published player-season table alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtstat.operators.seasons import count_below
from courtstat.sources.sinks import parquet_overwrite, register_table

RANKED = ("PPG", "RPG", "APG")
CHANGES = ("PPG", "TS_PCT")


def season_ranks(rows: DataFrame) -> DataFrame:
    """(Season, metric, value, rank): the place of each value of (Season, metric, value) rows, the greatest first.

    Greater values are counted range by range, so no season is sorted in one task.
    """
    counted = count_below(rows.withColumn("below", -F.col("value")), ["Season", "metric"], "below")
    return counted.select("Season", "metric", (-F.col("below")).alias("value"), (F.col("_below") + 1).alias("rank"))


def dashboard_table(table: DataFrame) -> DataFrame:
    """Leaders, efficiency and career development in one row per player-season of the published table.

    Ranks count the season's players with a greater value. `career_season` numbers a
    player's rows by season, and the changes are against the row before.
    """
    columns = ["PLAYER_NAME", "Season", "GamesPlayed", *RANKED, "TS_PCT"]
    values = F.array(*(F.struct(F.lit(m).alias("metric"), F.when(F.col("GamesPlayed") >= 1, F.col(m)).alias("value")) for m in RANKED))
    rows = table.select(*columns, F.inline(values))
    ranks = season_ranks(rows).select(F.col("Season").alias("of"), F.col("metric").alias("in"), F.col("value").alias("at"), "rank")
    same = F.col("Season").eqNullSafe(F.col("of")) & (F.col("metric") == F.col("in")) & (F.col("value") == F.col("at"))
    placed = rows.join(ranks, same, "left").groupBy(*columns)
    ranked = placed.agg(*(F.max(F.when(F.col("metric") == m, F.col("rank"))).alias(f"{m}_RANK") for m in RANKED))
    career = Window.partitionBy("PLAYER_NAME").orderBy(F.col("Season").asc_nulls_first())
    return ranked.select(
        "*",
        F.row_number().over(career).cast("long").alias("career_season"),
        *((F.col(m) - F.lag(m).over(career)).alias(f"{m}_CHANGE") for m in CHANGES),
    )


def refresh_dashboard(spark: SparkSession, published: str, path: str, table: str) -> DataFrame:
    """Builds the dashboard table from the table `published` as it is now, and registers it as `table`."""
    parquet_overwrite(dashboard_table(spark.table(published)), path)
    return register_table(spark, table, path)
