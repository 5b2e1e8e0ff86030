"""Repaired rows, people behind names, career arcs and the audited publication on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from courtstat.operators.careers import player_identities, typical_career_arc
from courtstat.plans.jobs import publish_season_table


def test_career_arc(spark):
    rows = [("a", "2000-01", 9, 10.0), ("a", "2002-03", 9, 14.0), ("a", "2003-04", 9, 12.0), ("b", "2000-01", 1, 2.0), ("c", "2003-04", 5, 6.0)]
    rows += [("b", "2001-02", 0, 0.0), ("b", "2002-03", 3, None)]
    got = typical_career_arc(spark.createDataFrame(rows, "player string, season string, games long, ppg double")).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 6.0, None, 0.5), (2, 1, 14.0, 4.0, 1.0), (3, 1, 12.0, -2.0, None)]
