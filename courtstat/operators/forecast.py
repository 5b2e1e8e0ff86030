"""Forecasting next season's scoring from the seasons before it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How much a season's games count in the mean of a career, for each season that has passed since.
FADING = 0.5
#: The squared weights are held back as if by so many player-seasons.
RIDGE = 1.0


def _inputs() -> list[Column]:
    """What a forecast is made from; all of it is known when the last season ends."""
    few = 1 / (1 + F.col("games") / 10)
    return [F.lit(1.0), F.col("last_ppg"), F.col("career_ppg"), few, few * F.col("last_ppg"), F.least("experience", F.lit(10)) / 10]


def _careers(analysis: DataFrame) -> DataFrame:
    """(PLAYER_NAME, Season, last_ppg, games, career_ppg, experience, next_ppg): each player-season with what is known after it."""
    career = Window.partitionBy("PLAYER_NAME").orderBy("Season")
    so_far = career.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seasons = F.collect_list(F.struct("PPG", "GamesPlayed")).over(so_far)
    nothing = F.struct(F.lit(0.0).alias("points"), F.lit(0.0).alias("games"))
    add = lambda a, s: F.struct(
        (FADING * a["points"] + s["PPG"] * s["GamesPlayed"]).alias("points"), (FADING * a["games"] + s["GamesPlayed"]).alias("games")
    )
    return analysis.select(
        "PLAYER_NAME",
        "Season",
        F.col("PPG").alias("last_ppg"),
        F.col("GamesPlayed").alias("games"),
        F.aggregate(seasons, nothing, add, lambda a: a["points"] / a["games"]).alias("career_ppg"),
        F.row_number().over(career).alias("experience"),
        F.lead("PPG").over(career).alias("next_ppg"),
    )


def fit(careers: DataFrame) -> np.ndarray:
    """Least-squares weights of _inputs() for next_ppg. Only the sums of products leave the tasks."""
    columns = [*_inputs(), F.col("next_ppg")]
    known = careers.where(F.col("next_ppg").isNotNull())
    sums = known.agg(*(F.sum(a * b) for i, a in enumerate(columns) for b in columns[i:])).first()
    n = len(columns)
    products = np.zeros((n, n))
    products[np.triu_indices(n)] = [x or 0.0 for x in sums]
    products += np.triu(products, 1).T
    return np.linalg.solve(products[:-1, :-1] + RIDGE * np.eye(n - 1), products[:-1, -1])


def next_season_scoring_forecast(analysis: DataFrame, season: str) -> DataFrame:
    """(PLAYER_NAME, last_ppg, predicted_ppg, actual_ppg) for players of `season` who also played in an earlier one.

    Earlier are seasons whose first year is before that of `season`. The model learns
    from pairs of successive earlier seasons of one player, so nothing of `season`, or
    of another spelling of it, reaches a forecast.
    """
    valid = analysis.where("PLAYER_NAME IS NOT NULL AND Season IS NOT NULL AND PPG IS NOT NULL AND GamesPlayed >= 1")
    careers = _careers(valid.where(F.substring("Season", 1, 4) < season[:4]))
    predicted = sum(float(w) * x for w, x in zip(fit(careers), _inputs(), strict=True))
    actual = valid.where(F.col("Season") == season).select("PLAYER_NAME", F.col("PPG").alias("actual_ppg"))
    latest = careers.where("next_ppg IS NULL").select("PLAYER_NAME", "last_ppg", predicted.alias("predicted_ppg"))
    return latest.join(actual, "PLAYER_NAME")
