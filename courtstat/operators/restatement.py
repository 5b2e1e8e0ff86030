"""The published player-season figures beside what repaired rows give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstat.functions.names import person_name
from courtstat.functions.values import padded_game_id, read_number, safe_ratio, short_season
from courtstat.operators.clean import row_copies


def season_restatement(box_scores: DataFrame) -> DataFrame:
    """How far repeated rows and spellings of names and seasons distort the player-season table.

    Every distinct row is counted with its copies, so one pass gives both sides: the
    published points take each row as often as it is there, the repaired ones once. A
    player and season are then all spellings with one normal form; `published_rows`
    says over how many rows of the published table they were split. The normal form is
    taken once per distinct name.
    """
    keyed = box_scores.where(F.col("PLAYER_NAME").isNotNull() & F.col("Season").isNotNull())
    distinct_rows = row_copies(keyed, ["PLAYER_NAME", "Season", "Game_ID", "PTS"])
    points = read_number("PTS")
    by_game = distinct_rows.groupBy("PLAYER_NAME", "Season", padded_game_id("Game_ID").alias("game")).agg(
        F.sum(points).alias("points"), F.sum(points * F.col("copies")).alias("published")
    )
    names = keyed.select("PLAYER_NAME").distinct().withColumn("player", person_name("PLAYER_NAME"))
    repaired = by_game.join(names, "PLAYER_NAME").groupBy("player", short_season("Season").alias("season")).agg(
        F.count_distinct("PLAYER_NAME", "Season").alias("published_rows"),
        F.sum("published").alias("published_points"),
        F.count_distinct("game").alias("games"),
        F.sum("points").alias("points"),
    )
    return repaired.select(
        "*", (F.col("published_points") - F.col("points")).alias("excess_points"), safe_ratio("points", "games").alias("ppg")
    )
