"""Team-game lines rebuilt from player rows, result checks and Elo ratings."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstat.functions.values import game_date, read_number
from courtstat.sources.tables import checkpointed


def team_game_totals(distinct_rows: DataFrame) -> DataFrame:
    """One line per (Game_ID, Team): season, players listed, points, agreed result."""
    keyed = distinct_rows.where(F.col("Game_ID").isNotNull() & F.col("Team").isNotNull())
    return keyed.groupBy("Game_ID", "Team").agg(
        F.min("Season").alias("Season"),
        F.count(F.lit(1)).alias("players"),
        F.sum(read_number("PTS")).alias("points"),
        F.when(F.min("WL") == F.max("WL"), F.min("WL")).alias("wl"),
    )


def two_team_games(team_games: DataFrame) -> DataFrame:
    """Games with exactly two team lines, both with points; side a has the smaller Team."""
    side = F.struct("Team", "points", "wl")
    games = team_games.groupBy("Game_ID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count("points").alias("_scored"),
        F.min_by(side, F.col("Team")).alias("a"),
        F.max_by(side, F.col("Team")).alias("b"),
    )
    return games.where((F.col("_lines") == 2) & (F.col("_scored") == 2)).select(
        "Game_ID",
        F.col("a.Team").alias("team_a"),
        F.col("b.Team").alias("team_b"),
        F.col("a.points").alias("points_a"),
        F.col("b.points").alias("points_b"),
        F.col("a.wl").alias("wl_a"),
        F.col("b.wl").alias("wl_b"),
    )


def wl_score_conflicts(team_games: DataFrame) -> DataFrame:
    """Two-team games whose reported W/L disagrees with the points scored."""
    g = two_team_games(team_games)
    a_won = F.col("points_a") > F.col("points_b")
    b_won = F.col("points_b") > F.col("points_a")

    def is_(c: str, v: str):
        return F.coalesce(F.col(c) == F.lit(v), F.lit(False))

    consistent = (a_won & is_("wl_a", "W") & is_("wl_b", "L")) | (
        b_won & is_("wl_b", "W") & is_("wl_a", "L")
    )
    return g.where(~consistent)


ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0


def _elo_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run Elo updates over games arriving in (date, Game_ID) order.

    State is one rating per team seen in this partition, so memory grows with
    the number of teams, not with the number of games.
    """
    ratings: dict[str, float] = {}
    games: dict[str, int] = {}
    for pdf in batches:
        for a, b, pa, pb in zip(pdf["team_a"], pdf["team_b"], pdf["points_a"], pdf["points_b"]):
            ra = ratings.get(a, ELO_START)
            rb = ratings.get(b, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((rb - ra) / ELO_SCALE))
            score = 1.0 if pa > pb else (0.5 if pa == pb else 0.0)
            delta = ELO_K * (score - expected)
            ratings[a] = ra + delta
            ratings[b] = rb - delta
            games[a] = games.get(a, 0) + 1
            games[b] = games.get(b, 0) + 1
    if ratings:
        yield pd.DataFrame(
            {
                "Team": list(ratings),
                "games": [games[t] for t in ratings],
                "rating": list(ratings.values()),
            }
        )


def team_elo_ratings(distinct_rows: DataFrame, team_games: DataFrame) -> DataFrame:
    """Final Elo rating and games per team, updated game by game through history.

    Ratings only interact through games, so teams split into independent
    leagues (connected components of the who-played-whom graph, found with a
    few label-propagation rounds over the small team-pair table).  Each league's
    games are range-partitioned to one task and sorted there (a spillable
    sort); the sequential update then streams through them.  The games are
    checkpointed, since both the search for leagues and the update read them.
    """
    dated = distinct_rows.where(F.col("Game_ID").isNotNull()).groupBy("Game_ID").agg(
        F.min(game_date("GAME_DATE")).alias("game_date")
    )
    games = checkpointed(two_team_games(team_games).join(dated, "Game_ID").where(F.col("game_date").isNotNull()))
    league = _team_components(games)
    ordered = (
        games.join(league.withColumnRenamed("Team", "team_a"), "team_a")
        .select("component", "game_date", "Game_ID", "team_a", "team_b", "points_a", "points_b")
        .repartitionByRange("component")
        .sortWithinPartitions("component", "game_date", "Game_ID")
    )
    return ordered.mapInPandas(_elo_partition, "Team string, games bigint, rating double")


def _team_components(games: DataFrame) -> DataFrame:
    """(Team, component): the smallest team code reachable through played games.

    Min-label propagation over the distinct team pairs, run until no label
    changes (at most the league's diameter plus one rounds); each round's
    labels are checkpointed to the shared folder so a lost executor never
    replays the whole iteration.
    """
    pairs = games.select(F.col("team_a").alias("src"), F.col("team_b").alias("dst")).distinct()
    edges = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = checkpointed(edges)
    labels = checkpointed(
        edges.groupBy("src")
        .agg(F.min("dst").alias("_m"))
        .select(F.col("src").alias("Team"), F.least("src", "_m").alias("component"))
    )
    while True:
        spread = (
            edges.join(labels.withColumnRenamed("Team", "src"), "src")
            .groupBy("dst")
            .agg(F.min("component").alias("_c"))
            .withColumnRenamed("dst", "Team")
        )
        updated = checkpointed(
            labels.join(spread, "Team", "left")
            .select("Team", F.least("component", F.coalesce("_c", "component")).alias("component"))
        )
        changed = updated.join(labels, ["Team", "component"], "left_anti").limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels


def team_season_records(team_games: DataFrame) -> DataFrame:
    """Wins, losses and point margins per (Season, Team) from rebuilt two-team games.

    A game's result comes from the points its players scored, not from the
    reported W/L; its season is the smallest Season text of its two lines.
    Each game contributes one row per side, so the aggregate is a plain
    grouped sum over twice the number of games.
    """
    seasons = team_games.groupBy("Game_ID").agg(F.min("Season").alias("Season"))
    g = two_team_games(team_games).join(seasons, "Game_ID")
    sides = g.select(
        "Season",
        F.explode(
            F.array(
                F.struct(F.col("team_a").alias("Team"), F.col("points_a").alias("pf"), F.col("points_b").alias("pa")),
                F.struct(F.col("team_b").alias("Team"), F.col("points_b").alias("pf"), F.col("points_a").alias("pa")),
            )
        ).alias("s"),
    ).select("Season", "s.Team", "s.pf", "s.pa")
    return sides.groupBy("Season", "Team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("pf") > F.col("pa"), F.lit(1))).alias("wins"),
        F.count(F.when(F.col("pf") < F.col("pa"), F.lit(1))).alias("losses"),
        F.count(F.when(F.col("pf") == F.col("pa"), F.lit(1))).alias("ties"),
        F.sum("pf").alias("points_for"),
        F.sum("pa").alias("points_against"),
        (F.sum(F.col("pf") - F.col("pa")) / F.count(F.lit(1))).alias("margin_per_game"),
    )
