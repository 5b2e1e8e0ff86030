"""Nearest player-seasons of the same season by per-game profile.

Exact k-nearest neighbours without materialising all pairs: each season's rows
are hashed into blocks of bounded size; every (query block, candidate block)
pair of a season meets in one task, which keeps only each query row's k best
candidates from that block.  The per-query candidates (k per block) are then
reduced to the final k.  Work per task is bounded by the block size, however
many player-seasons a season holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = ["PPG", "RPG", "APG", "SPG", "BPG", "TPG"]
NEIGHBOR_SCHEMA = "PLAYER_NAME string, Season string, neighbor string, distance double"


def season_z_scores(analysis: DataFrame, min_games: int = 10) -> DataFrame:
    """PLAYER_NAME, Season and the six per-game rates standardised within the season.

    z = (x - mean) / population deviation over the season's non-NULL values;
    0 when x is NULL or the deviation is 0.  The per-season moments are one row
    per season label; adaptive execution broadcasts them back when their
    measured size allows.
    """
    base = analysis.where(F.col("PLAYER_NAME").isNotNull() & (F.col("GamesPlayed") >= min_games)).select(
        "PLAYER_NAME", "Season", *PROFILE
    )
    moments = base.groupBy(F.col("Season").alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(m).alias(f"_mu_{m}") for m in PROFILE],
        *[F.stddev_pop(m).alias(f"_sd_{m}") for m in PROFILE],
    )
    joined = base.join(moments, F.col("Season").eqNullSafe(F.col("_s")))
    z = {
        f"z_{m}": F.when(
            F.col(m).isNull() | F.col(f"_sd_{m}").isNull() | (F.col(f"_sd_{m}") == 0), F.lit(0.0)
        ).otherwise((F.col(m) - F.col(f"_mu_{m}")) / F.col(f"_sd_{m}"))
        for m in PROFILE
    }
    return joined.select("PLAYER_NAME", "Season", "_n", *[v.alias(k) for k, v in z.items()])


def _block_top_k(k: int):
    zcols = [f"z_{m}" for m in PROFILE]

    def frame(names, season, neighbors, distances) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "PLAYER_NAME": pd.Series(names, dtype=object),
                "Season": pd.Series([season] * len(names), dtype=object),
                "neighbor": pd.Series(neighbors, dtype=object),
                "distance": pd.Series(distances, dtype="float64"),
            }
        )

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return frame([], None, [], [])
        q = queries[zcols].to_numpy(dtype=np.float64)
        c = candidates[zcols].to_numpy(dtype=np.float64)
        qnames = queries["PLAYER_NAME"].to_numpy()
        cnames = candidates["PLAYER_NAME"].to_numpy()
        season = queries["Season"].iloc[0]
        out_q, out_n, out_d = [], [], []
        chunk = max(1, 4_000_000 // max(1, len(c) * len(zcols)))
        for start in range(0, len(q), chunk):
            block = q[start:start + chunk]
            diff = block[:, None, :] - c[None, :, :]
            dist = np.sqrt((diff * diff).sum(axis=2))
            for i in range(len(block)):
                name = qnames[start + i]
                d = dist[i].copy()
                d[cnames == name] = np.inf
                finite = np.isfinite(d)
                if not finite.any():
                    continue
                if finite.sum() > k:
                    cut = np.partition(d, k - 1)[k - 1]
                    idx = np.where(d <= cut)[0]
                else:
                    idx = np.where(finite)[0]
                best = sorted(idx, key=lambda j: (d[j], cnames[j]))[:k]
                for j in best:
                    out_q.append(name)
                    out_n.append(cnames[j])
                    out_d.append(float(d[j]))
        return frame(out_q, season, out_n, out_d)

    return run


def similar_player_seasons(
    analysis: DataFrame, k: int = 5, min_games: int = 10, block_rows: int = 1500
) -> DataFrame:
    """For each player-season, the k most similar others of its season (ties by name)."""
    z = season_z_scores(analysis, min_games)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int")
    z = z.withColumns(
        {"_nb": blocks, "_blk": F.pmod(F.xxhash64("PLAYER_NAME"), blocks).cast("int")}
    )
    span = F.sequence(F.lit(0), F.col("_nb") - F.lit(1))
    as_query = z.select(
        "*", F.col("_blk").alias("_qb"), F.explode(span).alias("_cb")
    )
    candidates = z.select(*[F.col(c).alias(c) for c in z.columns])
    as_candidate = candidates.select(
        "*", F.explode(span).alias("_qb"), F.col("_blk").alias("_cb")
    )
    keys = ["Season", "_qb", "_cb"]
    found = (
        as_query.groupBy(*keys)
        .cogroup(as_candidate.groupBy(*keys))
        .applyInPandas(_block_top_k(k), NEIGHBOR_SCHEMA)
    )
    w = Window.partitionBy("Season", "PLAYER_NAME").orderBy("distance", "neighbor")
    return (
        found.withColumn("neighbor_rank", F.row_number().over(w).cast("int"))
        .where(F.col("neighbor_rank") <= k)
    )
