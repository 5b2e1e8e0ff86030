"""What players mean to their teams: shares of the team's play, and results with and without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstat.functions.values import game_date, padded_game_id, read_number, safe_ratio, short_season
from courtstat.operators.clean import distinct_rows


def _identified(box_scores: DataFrame, *columns: str, by: tuple[str, ...] = ("game", "Team")) -> DataFrame:
    """Game_ID at its full length, Team and `columns` of the distinct rows that name both, dealt to tasks by `by`."""
    known = box_scores.where(F.col("Game_ID").isNotNull() & F.col("Team").isNotNull()).withColumn("game", padded_game_id("Game_ID"))
    return distinct_rows(known, ["game", "Team", *columns], by=by).withColumnRenamed("game", "Game_ID")


def team_load_shares(box_scores: DataFrame) -> DataFrame:
    """Each player-season's part of the points, shots, rebounds and assists of the teams in the same games.

    Exact repeats count once. Shots are field-goal attempts plus 0.44 free-throw
    attempts. Player and team figures are both summed per game and team first, so a
    team's game counts once for a player however many rows name them. A game's rows lie
    in one task, so only sums over several games move again.
    """
    stats = ("PTS", "FGA", "FTA", "REB", "AST")
    game = ["Game_ID", "Team"]
    rows = _identified(box_scores, "PLAYER_NAME", "Season", *stats, by=("game",))
    by_player = rows.groupBy(*game, "PLAYER_NAME", "Season").agg(*(F.sum(read_number(c)).alias(c) for c in stats))
    beside = by_player.select("*", *(F.sum(c).over(Window.partitionBy(*game)).alias(f"team_{c}") for c in stats))
    sums = [F.sum(c).alias(c) for c in [*stats, *(f"team_{c}" for c in stats)]]
    per_game = beside.where(F.col("PLAYER_NAME").isNotNull() & F.col("Season").isNotNull()).groupBy("Game_ID", "PLAYER_NAME", "Season").agg(*sums)
    summed = per_game.groupBy("PLAYER_NAME", "Season").agg(F.count("*").alias("games"), *sums)
    shots = lambda side: F.col(f"{side}FGA") + F.lit(0.44) * F.col(f"{side}FTA")
    return summed.select(
        "PLAYER_NAME",
        "Season",
        "games",
        safe_ratio("PTS", "team_PTS").alias("points_share"),
        safe_ratio(shots(""), shots("team_")).alias("shots_share"),
        safe_ratio("REB", "team_REB").alias("rebounds_share"),
        safe_ratio("AST", "team_AST").alias("assists_share"),
    )


def scored_games(identified: DataFrame) -> DataFrame:
    """(Game_ID, Team, Season, date, margin): both sides of every game with two teams, points for each and a date.

    A game's season and date are the smallest that its rows give.
    """
    sides = (
        identified.groupBy("Game_ID", "Team")
        .agg(
            F.sum(read_number("PTS")).alias("points"),
            F.min(game_date("GAME_DATE")).alias("date"),
            F.min(short_season("Season")).alias("Season"),
        )
    )
    games = (
        sides.groupBy("Game_ID")
        .agg(
            F.count("*").alias("teams"),
            F.count("points").alias("with_points"),
            F.sum("points").alias("all_points"),
            F.min("date").alias("date"),
            F.min("Season").alias("Season"),
        )
        .where("teams = 2 AND with_points = 2 AND date IS NOT NULL")
    )
    margin = 2 * F.col("points") - F.col("all_points")
    return sides.select("Game_ID", "Team", "points").join(games, "Game_ID").select("Game_ID", "Team", "Season", "date", margin.alias("margin"))


def player_absence_impact(box_scores: DataFrame) -> DataFrame:
    """A team's mean margin in the games a player played and in those missed between the first and last of them.

    Exact repeats count once. Missed games are never listed: a team's
    games and margins are summed up to each date of its season, so what lies between two
    dates is a difference of two sums, less the games played.
    """
    rows = _identified(box_scores, "GAME_DATE", "Season", "PLAYER_NAME", "MIN", "PTS")
    games = scored_games(rows).where(F.col("Season").isNotNull())
    season = ["Season", "Team"]
    by_date = games.groupBy(*season, "date").agg(F.count("*").alias("n"), F.sum("margin").alias("margin"))
    so_far = Window.partitionBy(*season).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = by_date.select(*season, "date", "n", "margin", F.sum("n").over(so_far).alias("n_to"), F.sum("margin").over(so_far).alias("margin_to"))
    appeared = (
        rows.where(F.col("PLAYER_NAME").isNotNull() & F.col("MIN").rlike("[1-9]"))
        .select("PLAYER_NAME", "Game_ID", "Team")
        .distinct()
    )
    played = (
        appeared.join(games, ["Game_ID", "Team"])
        .groupBy("PLAYER_NAME", *season)
        .agg(F.count("*").alias("games_played"), F.sum("margin").alias("own"), F.min("date").alias("first"), F.max("date").alias("last"))
    )
    before = running.select(*season, F.col("date").alias("first"), (F.col("n_to") - F.col("n")).alias("n_before"), (F.col("margin_to") - F.col("margin")).alias("margin_before"))
    until = running.select(*season, F.col("date").alias("last"), "n_to", "margin_to")
    missed = (F.col("n_to") - F.col("n_before") - F.col("games_played")).alias("games_missed")
    mean = lambda total, n: F.when(n > 0, total / n)
    found = played.join(before, [*season, "first"]).join(until, [*season, "last"]).select("*", missed)
    return found.select(
        "PLAYER_NAME",
        *season,
        "games_played",
        "games_missed",
        mean(F.col("own"), F.col("games_played")).alias("margin_played"),
        mean(F.col("margin_to") - F.col("margin_before") - F.col("own"), F.col("games_missed")).alias("margin_missed"),
    ).withColumn("margin_change", F.col("margin_played") - F.col("margin_missed"))
