"""Data-quality reports over the raw export: repeats, unreadable values,
contradicting stats, rows without minutes, and player-name problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstat.functions.names import normal_name_col
from courtstat.functions.values import (
    game_date,
    iso_date,
    is_unreadable_number,
    padded_game_id,
    read_number,
)
from courtstat.operators.clean import row_copies
from courtstat.schema import STAT_COLUMNS


def repeated_row_report(box_scores: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies per Season (NULL is one season).

    Counting copies per distinct row first lets the partial aggregate collapse
    a heavily repeated row on the map side.
    """
    per_season = row_copies(box_scores, ["Season"]).groupBy("Season").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_season.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


QUALITY_COLUMNS = STAT_COLUMNS + ["GAME_DATE"]


def column_quality_report(box_scores: DataFrame) -> DataFrame:
    """Per Season and checked column: rows, NULL values and unreadable values.

    One aggregate computes all 21 x 2 counts in a single pass; the result is
    then unpivoted, so every season has all 21 rows (zero counts included).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in QUALITY_COLUMNS:
        bad = (
            F.col(c).isNotNull() & iso_date(c).isNull()
            if c == "GAME_DATE"
            else is_unreadable_number(c)
        )
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
        aggs.append(F.count(F.when(bad, F.lit(1))).alias(f"b_{c}"))
    wide = box_scores.groupBy("Season").agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("null_count"),
                F.col(f"b_{c}").alias("bad_count"),
            )
            for c in QUALITY_COLUMNS
        ]
    )
    return wide.select("Season", "rows", F.inline(pairs)).select(
        "Season", "column_name", "rows", "null_count", "bad_count"
    )


# Scoring identities: rule name -> (stats it needs, condition that breaks it).
IDENTITY_RULES = {
    "points": ("PTS", "FGM", "FG3M", "FTM"),
    "rebounds": ("REB", "OREB", "DREB"),
    "field_goals": ("FGM", "FGA"),
    "threes": ("FG3M", "FG3A"),
    "free_throws": ("FTM", "FTA"),
    "three_attempts": ("FG3A", "FGA"),
}


def _broken(rule: str, n: dict[str, Column]) -> Column:
    if rule == "points":
        return n["PTS"] != F.lit(2.0) * n["FGM"] + n["FG3M"] + n["FTM"]
    if rule == "rebounds":
        return n["REB"] != n["OREB"] + n["DREB"]
    if rule == "field_goals":
        return n["FGM"] > n["FGA"]
    if rule == "threes":
        return n["FG3M"] > n["FG3A"]
    if rule == "free_throws":
        return n["FTM"] > n["FTA"]
    return n["FG3A"] > n["FGA"]


def stat_identity_violations(box_scores: DataFrame) -> DataFrame:
    """One row per input row and broken scoring identity (repeats repeat)."""
    needed = sorted({c for cols in IDENTITY_RULES.values() for c in cols})
    typed = box_scores.select(
        "unnamed_index", "Season", "Game_ID", "PLAYER_NAME", *[read_number(c).alias(c) for c in needed]
    )
    n = {c: F.col(c) for c in needed}
    flags = [
        F.when(F.coalesce(_broken(rule, n), F.lit(False)), F.lit(rule))
        for rule in IDENTITY_RULES
    ]
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return typed.select(
        "unnamed_index", "Season", "Game_ID", "PLAYER_NAME", F.explode(broken).alias("rule")
    )


def dnp_summary(box_scores: DataFrame) -> DataFrame:
    """Rows without usable minutes per player-season, and games with minutes."""
    minutes = read_number("MIN")
    return box_scores.groupBy("PLAYER_NAME", "Season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(minutes.isNull(), F.lit(1))).alias("dnp_rows"),
        F.array_sort(F.collect_set(F.when(is_unreadable_number("MIN"), F.col("MIN")))).alias(
            "dnp_codes"
        ),
        F.count_distinct(F.when(minutes > 0, F.col("Game_ID"))).alias("games_with_minutes"),
    )


def traded_players(box_scores: DataFrame) -> DataFrame:
    """Player-seasons listed for two or more teams (sorted team codes)."""
    keyed = box_scores.select("PLAYER_NAME", "Season", "Team").where(
        F.col("PLAYER_NAME").isNotNull() & F.col("Season").isNotNull() & F.col("Team").isNotNull()
    )
    teams = keyed.distinct().groupBy("PLAYER_NAME", "Season").agg(
        F.array_sort(F.collect_list("Team")).alias("teams")
    )
    return teams.withColumn("team_count", F.size("teams")).where(F.col("team_count") >= 2)


def namesake_conflicts(box_scores: DataFrame) -> DataFrame:
    """Names seen in two or more different games on one date."""
    keyed = box_scores.select(
        "PLAYER_NAME",
        game_date("GAME_DATE").alias("game_date"),
        padded_game_id("Game_ID").alias("_game"),
        "Team",
    ).where(
        F.col("PLAYER_NAME").isNotNull() & F.col("_game").isNotNull() & F.col("game_date").isNotNull()
    )
    grouped = keyed.groupBy("PLAYER_NAME", "game_date").agg(
        F.count_distinct("_game").alias("games"),
        F.array_sort(F.collect_set("Team")).alias("teams"),
    )
    return grouped.where(F.col("games") >= 2)


def name_variant_groups(box_scores: DataFrame) -> DataFrame:
    """Normal forms of names that have two or more raw spellings.

    Rows are first counted per raw name, so the Python normal form runs once
    per distinct name rather than once per row.
    """
    names = (
        box_scores.where(F.col("PLAYER_NAME").isNotNull())
        .groupBy("PLAYER_NAME")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("norm_name", normal_name_col("PLAYER_NAME"))
    )
    groups = names.groupBy("norm_name").agg(
        F.array_sort(F.collect_list("PLAYER_NAME")).alias("spellings"),
        F.sum("_rows").alias("rows"),
    )
    return groups.where(F.size("spellings") >= 2).select("norm_name", "spellings", "rows")
