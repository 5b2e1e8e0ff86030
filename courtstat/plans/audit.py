"""Publishing a new player-season table only if it has all that the published one has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstat.schema import SEASON_KEYS, warn
from courtstat.sources.sinks import register_table
from courtstat.sources.tables import checkpointed


def compare_seasons(published: DataFrame, candidate: DataFrame) -> DataFrame:
    """Per season: rows on both sides, player-seasons lost, those with fewer games, and whether there are none of either.

    Both tables have one row per player and season; NULL is a value like any other.
    """
    side = lambda table, was, now: table.select(*SEASON_KEYS, was.cast("long").alias("was"), now.cast("long").alias("now"))
    games, none = F.col("GamesPlayed"), F.lit(None)
    both = side(published, games, none).unionByName(side(candidate, none, games)).groupBy(*SEASON_KEYS)
    found = both.agg(F.max("was").alias("was"), F.max("now").alias("now"))
    return (
        found.groupBy("Season")
        .agg(
            F.count("was").alias("published_rows"),
            F.count("now").alias("candidate_rows"),
            F.expr("count_if(was IS NOT NULL AND now IS NULL)").alias("lost"),
            F.expr("count_if(now < was)").alias("shrunk"),
        )
        .withColumn("passed", F.expr("lost = 0 AND shrunk = 0"))
    )


def publish_if_complete(spark: SparkSession, candidate: DataFrame, path: str, table: str) -> DataFrame:
    """Writes `candidate` to the new folder `path` and lets `table` stand for it if no season lost anything.

    Otherwise the published table stays as it is, a warning names each season that
    failed, and nothing reads the new folder. Returns the comparison.
    """
    candidate.write.parquet(path)
    found = checkpointed(compare_seasons(spark.table(table), spark.read.parquet(path)))
    failed = sorted(str(r["Season"]) for r in found.where("NOT passed").select("Season").collect())
    if failed:
        warn(f"{table} is not replaced, as the new one lacks figures of season {', '.join(failed)}")
    else:
        register_table(spark, table, path)
    return found
