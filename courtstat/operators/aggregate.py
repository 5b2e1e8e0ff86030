"""Player-season aggregation and the season metrics derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstat.functions.values import safe_ratio, true_shooting
from courtstat.schema import (
    GROUP_KEYS_NEEDED,
    PER_GAME_RATES,
    SEASON_KEYS,
    SHOOTING_SHARES,
    STAT_TOTALS,
    TOTALS_SCHEMA,
    TS_INPUTS,
    empty_table,
    warn,
)


def games_played(game_col: str = "Game_ID") -> Column:
    """Exact number of distinct non-NULL game ids, compared as text."""
    return F.count_distinct(F.col(game_col)).alias("GamesPlayed")


def stat_totals(columns: list[str]) -> list[Column]:
    """The season sums whose input stat is present, in output order."""
    out = []
    for source, total in STAT_TOTALS:
        if source in columns:
            out.append(F.sum(F.col(source)).alias(total))
        else:
            warn(f"{total} omitted: missing column {source}")
    return out


def guard_missing_keys(df: DataFrame) -> DataFrame | None:
    """An empty 17-column totals table when a grouping key is absent, else None."""
    missing = [c for c in GROUP_KEYS_NEEDED if c not in df.columns]
    if not missing:
        return None
    warn(f"player-season totals not computed: missing key column(s) {', '.join(missing)}")
    return empty_table(df.sparkSession, TOTALS_SCHEMA)


def player_season_totals(typed: DataFrame) -> DataFrame:
    """Games played and stat sums per (PLAYER_NAME, Season), keys as raw text.

    The distinct game count next to the sums plans as two exchanges: first on
    (keys, Game_ID), then on the keys, each after a partial aggregate.  That
    keeps a hot player-season spread over many tasks in the first stage and
    sends only one partial row per key and task to the second.
    """
    fallback = guard_missing_keys(typed)
    if fallback is not None:
        return fallback
    return typed.groupBy(*SEASON_KEYS).agg(games_played(), *stat_totals(typed.columns))


def per_game_rates(df: DataFrame) -> DataFrame:
    """MPG ... TPG: each present total divided by GamesPlayed (guarded)."""
    rates = {}
    for total, rate in PER_GAME_RATES:
        if total in df.columns and "GamesPlayed" in df.columns:
            rates[rate] = safe_ratio(total, "GamesPlayed")
        else:
            warn(f"{rate} omitted: missing column {total} or GamesPlayed")
    return df.withColumns(rates) if rates else df


def shooting_shares(df: DataFrame) -> DataFrame:
    """FG_PCT, FG3_PCT, FT_PCT as ratios of season sums."""
    shares = {}
    for out, made, attempted in SHOOTING_SHARES:
        if made in df.columns and attempted in df.columns:
            shares[out] = safe_ratio(made, attempted)
        else:
            warn(f"{out} omitted: missing column {made} or {attempted}")
    return df.withColumns(shares) if shares else df


def true_shooting_pct(df: DataFrame) -> DataFrame:
    """TS_PCT = TotalPoints / (2 * (TotalFGA + 0.44 * TotalFTA)), guarded."""
    missing = [c for c in TS_INPUTS if c not in df.columns]
    if missing:
        warn(f"TS_PCT omitted: missing column(s) {', '.join(missing)}")
        return df
    return df.withColumn("TS_PCT", true_shooting(*TS_INPUTS))


def season_metrics(totals: DataFrame) -> DataFrame:
    """All 11 season metrics over a totals table."""
    return totals.transform(per_game_rates).transform(shooting_shares).transform(true_shooting_pct)
