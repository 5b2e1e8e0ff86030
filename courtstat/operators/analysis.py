"""The flagship player-season table and the dashboard views built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstat.operators.aggregate import player_season_totals, season_metrics
from courtstat.operators.clean import cast_numeric

def player_season_analysis(box_scores: DataFrame) -> DataFrame:
    """Raw string box scores -> the 28-column player-season table.

    One row per (PLAYER_NAME, Season) as raw text; games played, 14 stat totals,
    7 per-game rates, 3 shooting shares and true shooting.  Outputs whose input
    column is absent are omitted with a warning; a missing key column gives an
    empty totals table.
    """
    return box_scores.transform(cast_numeric).transform(player_season_totals).transform(season_metrics)


def filter_analysis(
    df: DataFrame,
    seasons: Sequence[str] | None = None,
    players: Sequence[str] | None = None,
    min_games: int = 0,
) -> DataFrame:
    """Dashboard filters: exact season / player texts and a minimum of games.

    Written as plain column predicates so that, over a published Parquet table,
    they are pushed into the scan.
    """
    cond = F.col("GamesPlayed") >= F.lit(min_games)
    if seasons is not None:
        cond = cond & F.col("Season").isin(list(seasons))
    if players is not None:
        cond = cond & F.col("PLAYER_NAME").isin(list(players))
    return df.where(cond)


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in a defined order (planned as a top-k, not a full sort)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def ranked_top(df: DataFrame, partition: str, order, k: int, rank_name: str) -> DataFrame:
    """Rows whose rank within `partition` is at most k, ties kept.

    rank() <= k is planned with a per-partition group limit before the shuffle,
    so each task forwards at most about k rows per season.
    """
    w = Window.partitionBy(partition).orderBy(order)
    return df.withColumn(rank_name, F.rank().over(w).cast("long")).where(F.col(rank_name) <= k)


def stat_leaders(df: DataFrame, metric: str = "PPG", k: int = 10, min_games: int = 1) -> DataFrame:
    """Top players of each season for one metric; ties share a rank and are kept."""
    base = df.where((F.col("GamesPlayed") >= min_games) & F.col(metric).isNotNull())
    ranked = ranked_top(base, "Season", F.col(metric).desc(), k, "LeaderRank")
    return ranked.select("Season", "PLAYER_NAME", "GamesPlayed", metric, "LeaderRank")


def volume_vs_efficiency(
    df: DataFrame, seasons: Sequence[str] | None = None, min_games: int = 1
) -> DataFrame:
    """Scoring volume (PPG) against efficiency (TS_PCT), one point per player-season."""
    base = filter_analysis(df, seasons=seasons, min_games=min_games)
    return base.where(F.col("PPG").isNotNull() & F.col("TS_PCT").isNotNull()).select(
        "Season", "PLAYER_NAME", "GamesPlayed", "PPG", "TS_PCT"
    )


def career_evolution(
    df: DataFrame, metrics: Sequence[str] = ("PPG", "TS_PCT"), players: Sequence[str] | None = None
) -> DataFrame:
    """Each metric season by season with the change from the player's previous row."""
    if players is not None:
        df = df.where(F.col("PLAYER_NAME").isin(list(players)))
    w = Window.partitionBy("PLAYER_NAME").orderBy(F.col("Season").asc_nulls_first())
    changes = {f"{m}_CHANGE": F.col(m) - F.lag(m).over(w) for m in metrics}
    return df.select("PLAYER_NAME", "Season", *metrics).withColumns(changes)
