"""Ready-made reports over a data folder holding the project's Parquet tables.

Each function takes a session and the folder (box_scores.parquet,
box_score_lines.parquet, salaries.parquet inside it) and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtstat.functions.values import padded_game_id
from courtstat.operators import analysis as A
from courtstat.operators import approx, careers, forecast, gamelog, games, impact, models, quality, repair, restatement, salary, seasons, similarity
from courtstat.operators.clean import clean_box_scores as _clean
from courtstat.operators.clean import dedup_box_scores as _dedup
from courtstat.operators.clean import distinct_rows
from courtstat.sources.tables import box_scores, checkpointed, salaries, stored


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_season_analysis(box_scores(spark, data_dir))


def _distinct(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return distinct_rows(box_scores(spark, data_dir), columns)


def player_season_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir)


def clean_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the whole export; map-only."""
    return _clean(box_scores(spark, data_dir))


def dedup_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup(box_scores(spark, data_dir))


def filter_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent seasons, players with at least ten games."""
    return A.filter_analysis(
        _analysis(spark, data_dir), seasons=["2019-20", "2020-21", "2021-22"], min_games=10
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.preview_rows(_analysis(spark, data_dir), 10, order_by=["PLAYER_NAME", "Season"])


def stat_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.stat_leaders(_analysis(spark, data_dir), "PPG", k=10, min_games=1)


def volume_vs_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.volume_vs_efficiency(_analysis(spark, data_dir), min_games=1)


def career_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.career_evolution(_analysis(spark, data_dir), ("PPG", "TS_PCT"))


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.career_totals(_analysis(spark, data_dir))


def career_best_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.career_best_season(_analysis(spark, data_dir))


def most_improved_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.most_improved_players(career_evolution(spark, data_dir), k=10)


def league_season_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.league_season_baselines(_analysis(spark, data_dir))


def relative_true_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _analysis(spark, data_dir)
    return seasons.relative_true_shooting(table, seasons.league_season_baselines(table))



def season_awards_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.season_awards_shortlist(_analysis(spark, data_dir), k=10, min_share=0.5)

def season_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.season_percentile_ranks(_analysis(spark, data_dir))


def per36_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.per36_rates(_analysis(spark, data_dir))


def player_team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.player_team_season_totals(box_scores(spark, data_dir))


def points_rollup_season_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.points_rollup_season_team(box_scores(spark, data_dir))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.home_away_splits(box_scores(spark, data_dir))


def double_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.double_doubles(_distinct(spark, data_dir, "PLAYER_NAME", "Season", "PTS", "REB", "AST", "STL", "BLK"))


def season_high_games(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["Season", "PLAYER_NAME", "Game_ID", "Team", "GAME_DATE", "unnamed_index", "PTS"]
    return seasons.season_high_games(_distinct(spark, data_dir, *columns), k=10)


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_row_report(box_scores(spark, data_dir))


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_quality_report(box_scores(spark, data_dir))


def stat_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stat_identity_violations(box_scores(spark, data_dir))


def dnp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dnp_summary(box_scores(spark, data_dir))


def traded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.traded_players(box_scores(spark, data_dir))


def namesake_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.namesake_conflicts(box_scores(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_variant_groups(box_scores(spark, data_dir))


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.team_game_totals(_distinct(spark, data_dir, "Game_ID", "Team", "Season", "PTS", "WL"))


def wl_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.wl_score_conflicts(team_game_totals(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings. The de-duplicated rows are written once, in the columns that dates and scores need."""
    columns = ["Game_ID", "GAME_DATE", "Season", "Team", "PTS", "WL"]
    rows = stored(_distinct(spark, data_dir, *columns), "games")
    return games.team_elo_ratings(rows, games.team_game_totals(rows))


def player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.player_game_log(box_scores(spark, data_dir))


def rolling_scoring_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.rolling_scoring_average(box_scores(spark, data_dir), games=10)


def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.scoring_streaks(box_scores(spark, data_dir), threshold=20.0)


def career_point_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.career_point_milestones(box_scores(spark, data_dir))


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return gamelog.player_stints(box_scores(spark, data_dir))


def salary_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_amounts(salaries(spark, data_dir))


def salary_player_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_player_match(salaries(spark, data_dir), box_scores(spark, data_dir))


def season_analysis_with_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.season_analysis_with_salary(_analysis(spark, data_dir), salaries(spark, data_dir))


def team_payroll_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.team_payroll_by_season(salaries(spark, data_dir))


def points_per_salary_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.points_per_salary_dollar(season_analysis_with_salary(spark, data_dir))


def approx_distinct_players_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_players_per_season(box_scores(spark, data_dir))


def approx_ppg_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_ppg_percentiles(_analysis(spark, data_dir))


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_player_seasons(_analysis(spark, data_dir), k=5, min_games=10)


def salary_performance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _analysis(spark, data_dir)
    return models.salary_performance_model(
        salary.season_analysis_with_salary(table, salaries(spark, data_dir)), table
    )


def player_archetype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.player_archetype_clusters(_analysis(spark, data_dir))


def win_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.win_prediction_model(box_scores(spark, data_dir))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that lost their leading zeros are padded first, so that a game's rows stay together."""
    rows = _distinct(spark, data_dir, "Game_ID", "Team", "Season", "PTS", "WL").withColumn("Game_ID", padded_game_id("Game_ID"))
    return games.team_season_records(games.team_game_totals(rows))


def team_load_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.team_load_shares(box_scores(spark, data_dir))


def player_absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.player_absence_impact(box_scores(spark, data_dir))


def season_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.season_restatement(box_scores(spark, data_dir))


def box_score_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.box_score_repair(box_scores(spark, data_dir))


def typical_career_arc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Careers by repaired names and seasons, so that a spelling doesn't end one."""
    return careers.typical_career_arc(season_restatement(spark, data_dir))


def player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.player_identities(box_scores(spark, data_dir))


def next_season_scoring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the current season, 2021-22. The player-season table is written once, as fitting reads it too."""
    columns = ["PLAYER_NAME", "Season", "GamesPlayed", "PPG"]
    return forecast.next_season_scoring_forecast(checkpointed(_analysis(spark, data_dir).select(*columns)), "2021-22")
