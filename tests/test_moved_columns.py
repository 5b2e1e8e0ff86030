"""What steps over the box scores move between tasks: few fields, and no table of rows to every task."""

from __future__ import annotations

import re

import pytest

from courtstat.operators.clean import dedup_box_scores
from courtstat.plans import reports

#: Reports over distinct rows, and how many columns may move in them.
REPORTS = {
    "player_stints": 14,
    "rolling_scoring_average": 14,
    "player_game_log": 14,
    "career_point_milestones": 14,
    "scoring_streaks": 14,
    "team_load_shares": 14,
    "player_absence_impact": 14,
    "box_score_repair": 14,
    "season_restatement": 14,
    "typical_career_arc": 14,
    "team_elo_ratings": 14,
    "dedup_box_scores": 14,
    "team_game_totals": 14,
    "team_season_records": 14,
    "wl_score_conflicts": 14,
}


#: Reports on players' games in order, which are dealt to tasks once.
IN_ORDER = ["rolling_scoring_average", "player_game_log", "career_point_milestones", "scoring_streaks"]


def _plan(spark, df):
    return df._jdf.queryExecution().executedPlan().toString() + spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_few_fields_move(spark, data_root, name):
    plan = _plan(spark, getattr(reports, name)(spark, str(data_root / "sf0.001")))
    moved = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert moved and max(map(int, moved)) <= REPORTS[name]
    if name == "player_stints":
        assert "BroadcastExchange" not in plan


@pytest.mark.parametrize("name", IN_ORDER)
def test_games_move_once(spark, data_root, name):
    plan = _plan(spark, getattr(reports, name)(spark, str(data_root / "sf0.001")))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len({re.sub(r"#\d+L?", "", fields) for fields in moved if "game_date#" in fields}) == 1
