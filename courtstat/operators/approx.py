"""Approximate aggregates with fixed-size, mergeable state, for dashboards at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# standard error, and small sets are kept as exact coupon lists.
HLL_LG_K = 14


def approx_distinct_players_per_season(box_scores: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL PLAYER_NAME texts per Season.

    Each task builds a fixed-size HLL sketch per season and only sketches are
    shuffled, so the cost does not depend on how many rows a season holds.
    """
    return box_scores.groupBy("Season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("PLAYER_NAME", HLL_LG_K)).alias("players")
    )


def approx_ppg_percentiles(analysis: DataFrame, min_games: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of PPG per season."""
    base = analysis.where((F.col("GamesPlayed") >= min_games) & F.col("PPG").isNotNull())
    agg = base.groupBy("Season").agg(
        F.count(F.lit(1)).alias("qualified"),
        F.percentile_approx("PPG", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "Season", "qualified",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )
