"""Physical-plan properties: pruning, pushdown, no Python on the hot path."""

from __future__ import annotations

from courtstat.operators.analysis import filter_analysis, player_season_analysis, stat_leaders
from courtstat.plans import reports
from courtstat.plans.jobs import publish_season_table
from courtstat.sources.tables import box_scores, work_area


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_prunes_columns(spark, data_root):
    df = player_season_analysis(box_scores(spark, str(data_root / "sf0.01")))
    plan = _plan(df)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "VIDEO_AVAILABLE" not in plan and "MATCHUP" not in plan and "OREB" not in plan
    assert plan.count("Exchange") <= 2


def test_dashboard_filter_reaches_the_scan(spark, data_root):
    path = work_area(spark, "plan-test") + "/season"
    table = publish_season_table(
        spark, player_season_analysis(box_scores(spark, str(data_root / "sf0.01"))), path, "plan_test_season"
    )
    plan = _plan(filter_analysis(table, seasons=["2021-22"], min_games=10))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "Season" in scan and "GamesPlayed" in scan


def test_leaders_limit_each_season_before_the_shuffle(spark, data_root):
    df = stat_leaders(player_season_analysis(box_scores(spark, str(data_root / "sf0.01"))), "PPG", k=10)
    assert "WindowGroupLimit" in _plan(df)


def test_percentiles_and_ratings_read_the_box_scores_once(spark, data_root):
    for report in (reports.season_percentile_ranks, reports.team_elo_ratings):
        assert "FileScan" not in _plan(report(spark, str(data_root / "sf0.01")))
