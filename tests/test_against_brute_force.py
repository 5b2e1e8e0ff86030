"""Reports without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from courtstat.functions.values import game_date
from courtstat.operators import approx, games, similarity
from courtstat.operators.analysis import player_season_analysis
from courtstat.operators.clean import dedup_box_scores
from courtstat.operators.quality import name_variant_groups
from courtstat.sources.tables import box_scores

SCALES = ["sf0.01", "odd"]


def _label(year):
    return f"{year}-{(year + 1) % 100:02d}"


def _dollars(text):
    if text is None:
        return None
    s = text[1:] if text.startswith("$") else text
    s = s.replace(",", "")
    return int(s) if s.isdigit() else None


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_players(spark, data_root, scale):
    raw = box_scores(spark, str(data_root / scale))
    exact = {
        r[0]: r[1]
        for r in raw.selectExpr("Season", "PLAYER_NAME").distinct().groupBy("Season")
        .agg({"PLAYER_NAME": "count"}).collect()
    }
    got = {r.Season: r.players for r in approx.approx_distinct_players_per_season(raw).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        if n < 100:
            assert got[season] == n, season
        else:
            assert abs(got[season] - n) <= 0.05 * n, season


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_approx_percentiles(spark, data_root, scale):
    table = player_season_analysis(box_scores(spark, str(data_root / scale)))
    values = defaultdict(list)
    for r in table.where("GamesPlayed >= 10 AND PPG IS NOT NULL").select("Season", "PPG").collect():
        values[r[0]].append(r[1])
    got = approx.approx_ppg_percentiles(table).collect()
    assert {r.Season for r in got} == set(values)
    for r in got:
        v = sorted(values[r.Season])
        n = len(v)
        assert r.qualified == n
        slack = max(1, math.floor(0.01 * n))
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.Season, q)


def _brute_neighbors(rows, k=5):
    by_season = defaultdict(list)
    for r in rows:
        by_season[r.Season].append(r)
    out = {}
    for season, members in by_season.items():
        cols = []
        for m in similarity.PROFILE:
            x = np.array([np.nan if getattr(r, m) is None else getattr(r, m) for r in members])
            ok = ~np.isnan(x)
            mu = x[ok].mean() if ok.any() else 0.0
            sd = x[ok].std() if ok.any() else 0.0
            cols.append(np.where(ok & (sd != 0), (x - mu) / (sd if sd else 1.0), 0.0))
        z = np.stack(cols, axis=1)
        names = [r.PLAYER_NAME for r in members]
        for i, name in enumerate(names):
            d = np.sqrt(((z - z[i]) ** 2).sum(axis=1))
            cands = sorted((float(d[j]), names[j]) for j in range(len(names)) if j != i)
            for rank, (dist, other) in enumerate(cands[:k], start=1):
                out[(name, season, rank)] = (other, dist)
    return out


@pytest.mark.parametrize("block_rows", [1500, 60])
def test_similar_player_seasons(spark, data_root, block_rows):
    table = player_season_analysis(box_scores(spark, str(data_root / "sf0.1")))
    rows = table.where("PLAYER_NAME IS NOT NULL AND GamesPlayed >= 10").collect()
    want = _brute_neighbors(rows)
    got = similarity.similar_player_seasons(table, block_rows=block_rows).collect()
    assert len(got) == len(want)
    for r in got:
        name, d = want[(r.PLAYER_NAME, r.Season, r.neighbor_rank)]
        assert abs(d - r.distance) < 1e-9
        assert r.neighbor == name or abs(d - r.distance) < 1e-12


@pytest.mark.parametrize("scale", SCALES)
def test_team_elo_ratings(spark, data_root, scale):
    raw = box_scores(spark, str(data_root / scale))
    rows = dedup_box_scores(raw)
    lines = games.team_game_totals(rows)
    pairs = games.two_team_games(lines).collect()
    dates = {
        r[0]: r[1]
        for r in rows.where("Game_ID IS NOT NULL").withColumn("d", game_date("GAME_DATE"))
        .groupBy("Game_ID").agg({"d": "min"}).collect()
    }
    ordered = sorted((dates[p.Game_ID], p.Game_ID, p) for p in pairs if dates.get(p.Game_ID) is not None)
    rating, played = {}, defaultdict(int)
    for _d, _g, p in ordered:
        ra, rb = rating.get(p.team_a, 1500.0), rating.get(p.team_b, 1500.0)
        e = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        s = 1.0 if p.points_a > p.points_b else (0.5 if p.points_a == p.points_b else 0.0)
        rating[p.team_a], rating[p.team_b] = ra + 20.0 * (s - e), rb - 20.0 * (s - e)
        played[p.team_a] += 1
        played[p.team_b] += 1
    got = {r.Team: (r.games, r.rating) for r in games.team_elo_ratings(rows, lines).collect()}
    assert set(got) == set(rating)
    for team, (n, value) in got.items():
        assert n == played[team]
        assert abs(value - rating[team]) < 1e-9


def test_team_components_follow_long_chains(spark):
    # A chain of 12 teams (label travels one step per round) and a separate pair.
    chain = [f"T{i:02d}" for i in range(12)]
    pairs = [(chain[i + 1], chain[i]) for i in range(len(chain) - 1)] + [("Y", "X")]
    frame = spark.createDataFrame(pairs, "team_a string, team_b string")
    got = {r.Team: r.component for r in games._team_components(frame).collect()}
    assert got == {**{t: "T00" for t in chain}, "X": "X", "Y": "X"}
