"""The reports restated as plain SQL over views named after the tables.

These statements describe what each report returns, written independently of
the DataFrame code, and run on DuckDB in the tests to check the Spark plans.
"""

from __future__ import annotations

STATS = ["MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
         "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS"]


def num(c: str) -> str:
    """SQL for: the text read as a number when it is plain decimal text, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({c}, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


def ratio(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN ({n}) / ({d}) ELSE 0.0 END)"


def ts(points: str, fga: str, fta: str) -> str:
    return ratio(points, f"2.0 * ({fga} + CAST(0.44 AS DOUBLE) * {fta})")


def iso(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END)"


def any_date(c: str) -> str:
    pat = "'^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$'"
    pos = f"instr('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', upper(regexp_extract({c}, {pat}, 1)))"
    long_form = (
        f"(CASE WHEN regexp_matches({c}, {pat}) AND {pos} % 3 = 1 THEN TRY_CAST("
        f"regexp_extract({c}, {pat}, 3) || '-' || lpad(CAST(({pos} + 2) // 3 AS VARCHAR), 2, '0') || '-' || "
        f"lpad(regexp_extract({c}, {pat}, 2), 2, '0') AS DATE) END)"
    )
    return f"coalesce({iso(c)}, {long_form})"


def padded(c: str) -> str:
    return f"(CASE WHEN length({c}) < 10 THEN lpad({c}, 10, '0') ELSE {c} END)"


TOTALS = [("MIN", "TotalMinutes"), ("PTS", "TotalPoints"), ("REB", "TotalRebounds"),
          ("AST", "TotalAssists"), ("STL", "TotalSteals"), ("BLK", "TotalBlocks"),
          ("TOV", "TotalTurnovers"), ("FGM", "TotalFGM"), ("FGA", "TotalFGA"),
          ("FG3M", "TotalFG3M"), ("FG3A", "TotalFG3A"), ("FTM", "TotalFTM"),
          ("FTA", "TotalFTA"), ("PF", "TotalPersonalFouls")]

RATES = [("TotalMinutes", "MPG"), ("TotalPoints", "PPG"), ("TotalRebounds", "RPG"),
         ("TotalAssists", "APG"), ("TotalSteals", "SPG"), ("TotalBlocks", "BPG"),
         ("TotalTurnovers", "TPG")]

# Player-season analysis as a CTE named psa.
ANALYSIS_CTE = (
    "psa_totals AS (SELECT PLAYER_NAME, Season, CAST(count(DISTINCT Game_ID) AS BIGINT) AS GamesPlayed, "
    + ", ".join(f"sum({num(s)}) AS {t}" for s, t in TOTALS)
    + " FROM box_scores GROUP BY PLAYER_NAME, Season), "
    + "psa AS (SELECT *, "
    + ", ".join(f"{ratio(t, 'GamesPlayed')} AS {r}" for t, r in RATES)
    + f", {ratio('TotalFGM', 'TotalFGA')} AS FG_PCT, {ratio('TotalFG3M', 'TotalFG3A')} AS FG3_PCT, "
    + f"{ratio('TotalFTM', 'TotalFTA')} AS FT_PCT, {ts('TotalPoints', 'TotalFGA', 'TotalFTA')} AS TS_PCT "
    + "FROM psa_totals)"
)

PLAYER_SEASON_ANALYSIS_SQL = f"WITH {ANALYSIS_CTE} SELECT * FROM psa"

CLEAN_BOX_SCORES_SQL = (
    "SELECT unnamed_index, Season, Game_ID, PLAYER_NAME, Team, GAME_DATE, MATCHUP, WL, "
    + ", ".join(f"{num(c)} AS {c}" for c in STATS)
    + f", VIDEO_AVAILABLE, {iso('GAME_DATE')} AS GAME_DATE_CONV, "
    + f"{ratio(num('FGM'), num('FGA'))} AS FG_PCT_CALC FROM box_scores"
)

DEDUP_BOX_SCORES_SQL = "SELECT DISTINCT * FROM box_scores"

FILTER_ANALYSIS_SQL = (
    f"WITH {ANALYSIS_CTE} SELECT * FROM psa WHERE Season IN ('2019-20', '2020-21', '2021-22') "
    "AND GamesPlayed >= 10"
)

PREVIEW_ROWS_SQL = (
    f"WITH {ANALYSIS_CTE} SELECT * FROM psa ORDER BY PLAYER_NAME NULLS FIRST, Season NULLS FIRST LIMIT 10"
)

STAT_LEADERS_SQL = (
    f"WITH {ANALYSIS_CTE}, r AS (SELECT Season, PLAYER_NAME, GamesPlayed, PPG, "
    "CAST(rank() OVER (PARTITION BY Season ORDER BY PPG DESC) AS BIGINT) AS LeaderRank "
    "FROM psa WHERE GamesPlayed >= 1 AND PPG IS NOT NULL) SELECT * FROM r WHERE LeaderRank <= 10"
)

VOLUME_VS_EFFICIENCY_SQL = (
    f"WITH {ANALYSIS_CTE} SELECT Season, PLAYER_NAME, GamesPlayed, PPG, TS_PCT FROM psa "
    "WHERE GamesPlayed >= 1 AND PPG IS NOT NULL AND TS_PCT IS NOT NULL"
)

EVOLUTION_CTE = (
    "evo AS (SELECT PLAYER_NAME, Season, PPG, TS_PCT, "
    "PPG - lag(PPG) OVER (PARTITION BY PLAYER_NAME ORDER BY Season ASC NULLS FIRST) AS PPG_CHANGE, "
    "TS_PCT - lag(TS_PCT) OVER (PARTITION BY PLAYER_NAME ORDER BY Season ASC NULLS FIRST) AS TS_PCT_CHANGE "
    "FROM psa)"
)

CAREER_EVOLUTION_SQL = f"WITH {ANALYSIS_CTE}, {EVOLUTION_CTE} SELECT * FROM evo"

CAREER_TOTALS_SQL = (
    f"WITH {ANALYSIS_CTE}, c AS (SELECT PLAYER_NAME, count(*) AS seasons, min(Season) AS first_season, "
    "max(Season) AS last_season, CAST(sum(GamesPlayed) AS BIGINT) AS GamesPlayed, "
    "sum(TotalPoints) AS TotalPoints, sum(TotalRebounds) AS TotalRebounds, "
    "sum(TotalAssists) AS TotalAssists, sum(TotalFGA) AS TotalFGA, sum(TotalFTA) AS TotalFTA "
    "FROM psa GROUP BY PLAYER_NAME) SELECT *, "
    f"{ratio('TotalPoints', 'GamesPlayed')} AS PPG, {ratio('TotalRebounds', 'GamesPlayed')} AS RPG, "
    f"{ratio('TotalAssists', 'GamesPlayed')} AS APG, {ts('TotalPoints', 'TotalFGA', 'TotalFTA')} AS TS_PCT "
    "FROM c"
)

CAREER_BEST_SEASON_SQL = (
    f"WITH {ANALYSIS_CTE}, b AS (SELECT PLAYER_NAME, Season, GamesPlayed, PPG, row_number() OVER ("
    "PARTITION BY PLAYER_NAME ORDER BY PPG DESC, Season ASC NULLS FIRST) AS n FROM psa "
    "WHERE GamesPlayed >= 1 AND PPG IS NOT NULL) SELECT PLAYER_NAME, Season, GamesPlayed, PPG FROM b WHERE n = 1"
)

MOST_IMPROVED_PLAYERS_SQL = (
    f"WITH {ANALYSIS_CTE}, {EVOLUTION_CTE}, r AS (SELECT Season, PLAYER_NAME, PPG, PPG_CHANGE, "
    "CAST(rank() OVER (PARTITION BY Season ORDER BY PPG_CHANGE DESC) AS BIGINT) AS ImproveRank "
    "FROM evo WHERE PPG_CHANGE IS NOT NULL) SELECT * FROM r WHERE ImproveRank <= 10"
)

SEASON_AWARDS_SHORTLIST_SQL = (
    f"WITH {ANALYSIS_CTE}, most AS (SELECT Season, max(GamesPlayed) AS most FROM psa GROUP BY Season), "
    "q AS (SELECT p.*, "
    + ratio(
        "TotalPoints + TotalRebounds + TotalAssists + TotalSteals + TotalBlocks - (TotalFGA - TotalFGM) "
        "- (TotalFTA - TotalFTM) - TotalTurnovers",
        "GamesPlayed",
    )
    + " AS EFF FROM psa p JOIN most m ON p.Season IS NOT DISTINCT FROM m.Season "
    "WHERE p.GamesPlayed >= 1 AND p.GamesPlayed >= 0.5 * m.most), "
    "r AS (SELECT Season, PLAYER_NAME, GamesPlayed, PPG, RPG, APG, TS_PCT, EFF, "
    "CAST(rank() OVER (PARTITION BY Season ORDER BY EFF DESC) AS BIGINT) AS AwardRank "
    "FROM q WHERE EFF IS NOT NULL) SELECT * FROM r WHERE AwardRank <= 10"
)

BASELINES_CTE = (
    "base AS (SELECT Season, count(*) AS players, CAST(sum(GamesPlayed) AS BIGINT) AS games, "
    "sum(TotalPoints) AS points, sum(TotalFGA) AS fga, sum(TotalFTA) AS fta, sum(TotalFGM) AS fgm "
    "FROM psa GROUP BY Season), baselines AS (SELECT Season, players, games, points, "
    f"{ratio('points', 'games')} AS league_ppg, {ts('points', 'fga', 'fta')} AS league_ts_pct, "
    f"{ratio('fgm', 'fga')} AS league_fg_pct FROM base)"
)

LEAGUE_SEASON_BASELINES_SQL = f"WITH {ANALYSIS_CTE}, {BASELINES_CTE} SELECT * FROM baselines"

RELATIVE_TRUE_SHOOTING_SQL = (
    f"WITH {ANALYSIS_CTE}, {BASELINES_CTE} SELECT p.PLAYER_NAME, p.Season, p.TS_PCT, b.league_ts_pct, "
    "p.TS_PCT - b.league_ts_pct AS rel_ts_pct FROM psa p LEFT JOIN baselines b "
    "ON p.Season IS NOT DISTINCT FROM b.Season WHERE p.GamesPlayed >= 1"
)


def _pctl(m: str) -> str:
    n = f"count({m}) OVER (PARTITION BY Season)"
    below = f"(rank() OVER (PARTITION BY Season ORDER BY {m} ASC NULLS LAST) - 1)"
    return (
        f"CASE WHEN {m} IS NULL THEN NULL WHEN {n} <= 1 THEN 0.0 "
        f"ELSE CAST({below} AS DOUBLE) / CAST({n} - 1 AS DOUBLE) END AS {m}_PCTL"
    )


SEASON_PERCENTILE_RANKS_SQL = (
    f"WITH {ANALYSIS_CTE} SELECT PLAYER_NAME, Season, "
    + ", ".join(_pctl(m) for m in ("PPG", "RPG", "APG", "TS_PCT"))
    + " FROM psa WHERE GamesPlayed >= 1"
)

PER36_RATES_SQL = (
    f"WITH {ANALYSIS_CTE} SELECT PLAYER_NAME, Season, TotalMinutes, "
    f"{ratio('36.0 * TotalPoints', 'TotalMinutes')} AS PTS36, "
    f"{ratio('36.0 * TotalRebounds', 'TotalMinutes')} AS REB36, "
    f"{ratio('36.0 * TotalAssists', 'TotalMinutes')} AS AST36 FROM psa"
)

PLAYER_TEAM_SEASON_TOTALS_SQL = (
    "WITH t AS (SELECT PLAYER_NAME, Season, Team, CAST(count(DISTINCT Game_ID) AS BIGINT) AS GamesPlayed, "
    f"sum({num('MIN')}) AS TotalMinutes, sum({num('PTS')}) AS TotalPoints, sum({num('FGA')}) AS TotalFGA, "
    f"sum({num('FTA')}) AS TotalFTA FROM box_scores GROUP BY PLAYER_NAME, Season, Team) "
    f"SELECT *, {ratio('TotalPoints', 'GamesPlayed')} AS PPG, "
    f"{ts('TotalPoints', 'TotalFGA', 'TotalFTA')} AS TS_PCT FROM t"
)

POINTS_ROLLUP_SEASON_TEAM_SQL = (
    "SELECT CASE grouping(Season, Team) WHEN 0 THEN 'season_team' WHEN 1 THEN 'season' ELSE 'all' END "
    "AS level, Season, Team, count(*) AS rows, CAST(count(DISTINCT Game_ID) AS BIGINT) AS games, "
    f"sum({num('PTS')}) AS points FROM box_scores GROUP BY ROLLUP (Season, Team)"
)

HOME_AWAY_SPLITS_SQL = (
    "WITH v AS (SELECT PLAYER_NAME, Season, Game_ID, PTS, CASE WHEN contains(MATCHUP, ' vs. ') THEN 'home' "
    "WHEN contains(MATCHUP, ' @ ') THEN 'away' END AS venue FROM box_scores), "
    "g AS (SELECT PLAYER_NAME, Season, venue, CAST(count(DISTINCT Game_ID) AS BIGINT) AS GamesPlayed, "
    f"sum({num('PTS')}) AS TotalPoints FROM v WHERE venue IS NOT NULL GROUP BY PLAYER_NAME, Season, venue) "
    f"SELECT *, {ratio('TotalPoints', 'GamesPlayed')} AS PPG FROM g"
)

_TENS = " + ".join(
    f"(CASE WHEN {num(c)} >= 10 THEN 1 ELSE 0 END)" for c in ("PTS", "REB", "AST", "STL", "BLK")
)

DOUBLE_DOUBLES_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM box_scores), t AS (SELECT PLAYER_NAME, Season, {_TENS} AS tens FROM d) "
    "SELECT PLAYER_NAME, Season, count(*) AS games, count(*) FILTER (WHERE tens >= 2) AS double_doubles, "
    "count(*) FILTER (WHERE tens >= 3) AS triple_doubles FROM t GROUP BY PLAYER_NAME, Season"
)

SEASON_HIGH_GAMES_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM box_scores), p AS (SELECT Season, PLAYER_NAME, Game_ID, Team, "
    f"GAME_DATE, unnamed_index, {num('PTS')} AS points FROM d), r AS (SELECT *, CAST(rank() OVER ("
    "PARTITION BY Season ORDER BY points DESC) AS BIGINT) AS GameRank FROM p WHERE points IS NOT NULL) "
    "SELECT * FROM r WHERE GameRank <= 10"
)

REPEATED_ROW_REPORT_SQL = (
    "WITH c AS (SELECT *, count(*) AS copies FROM box_scores GROUP BY ALL) "
    "SELECT Season, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    "CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies FROM c GROUP BY Season"
)

_QUALITY_COLUMNS = STATS + ["GAME_DATE"]


def _quality(c: str) -> str:
    bad = f"{c} IS NOT NULL AND {iso(c)} IS NULL" if c == "GAME_DATE" else f"{c} IS NOT NULL AND {num(c)} IS NULL"
    return (
        f"SELECT Season, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) "
        f"AS null_count, count(*) FILTER (WHERE {bad}) AS bad_count FROM box_scores GROUP BY Season"
    )


COLUMN_QUALITY_REPORT_SQL = " UNION ALL ".join(_quality(c) for c in _QUALITY_COLUMNS)

_RULES = {
    "points": f"{num('PTS')} <> 2 * {num('FGM')} + {num('FG3M')} + {num('FTM')}",
    "rebounds": f"{num('REB')} <> {num('OREB')} + {num('DREB')}",
    "field_goals": f"{num('FGM')} > {num('FGA')}",
    "threes": f"{num('FG3M')} > {num('FG3A')}",
    "free_throws": f"{num('FTM')} > {num('FTA')}",
    "three_attempts": f"{num('FG3A')} > {num('FGA')}",
}

STAT_IDENTITY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT unnamed_index, Season, Game_ID, PLAYER_NAME, '{rule}' AS rule FROM box_scores "
    f"WHERE coalesce({cond}, false)"
    for rule, cond in _RULES.items()
)

DNP_SUMMARY_SQL = (
    "SELECT PLAYER_NAME, Season, count(*) AS rows, "
    f"count(*) FILTER (WHERE {num('MIN')} IS NULL) AS dnp_rows, "
    f"coalesce(list_sort(list(DISTINCT MIN) FILTER (WHERE MIN IS NOT NULL AND {num('MIN')} IS NULL)), "
    "CAST([] AS VARCHAR[])) AS dnp_codes, "
    f"CAST(count(DISTINCT Game_ID) FILTER (WHERE {num('MIN')} > 0) AS BIGINT) AS games_with_minutes "
    "FROM box_scores GROUP BY PLAYER_NAME, Season"
)

TRADED_PLAYERS_SQL = (
    "WITH t AS (SELECT PLAYER_NAME, Season, list_sort(list(DISTINCT Team)) AS teams FROM box_scores "
    "WHERE PLAYER_NAME IS NOT NULL AND Season IS NOT NULL AND Team IS NOT NULL GROUP BY PLAYER_NAME, Season) "
    "SELECT PLAYER_NAME, Season, teams, CAST(len(teams) AS INTEGER) AS team_count FROM t WHERE len(teams) >= 2"
)

NAMESAKE_CONFLICTS_SQL = (
    f"WITH k AS (SELECT PLAYER_NAME, {any_date('GAME_DATE')} AS game_date, {padded('Game_ID')} AS g, Team "
    "FROM box_scores), c AS (SELECT PLAYER_NAME, game_date, CAST(count(DISTINCT g) AS BIGINT) AS games, "
    "coalesce(list_sort(list(DISTINCT Team) FILTER (WHERE Team IS NOT NULL)), CAST([] AS VARCHAR[])) AS teams "
    "FROM k WHERE PLAYER_NAME IS NOT NULL AND g IS NOT NULL AND game_date IS NOT NULL "
    "GROUP BY PLAYER_NAME, game_date) SELECT * FROM c WHERE games >= 2"
)

TEAM_GAMES_CTE = (
    "tg AS (SELECT Game_ID, Team, min(Season) AS Season, count(*) AS players, "
    f"sum({num('PTS')}) AS points, CASE WHEN min(WL) = max(WL) THEN min(WL) END AS wl "
    "FROM (SELECT DISTINCT * FROM box_scores) WHERE Game_ID IS NOT NULL AND Team IS NOT NULL "
    "GROUP BY Game_ID, Team)"
)

TEAM_GAME_TOTALS_SQL = f"WITH {TEAM_GAMES_CTE} SELECT * FROM tg"

WL_SCORE_CONFLICTS_SQL = (
    f"WITH {TEAM_GAMES_CTE}, two AS (SELECT Game_ID FROM tg GROUP BY Game_ID "
    "HAVING count(*) = 2 AND count(points) = 2), "
    "p AS (SELECT a.Game_ID, a.Team AS team_a, b.Team AS team_b, a.points AS points_a, b.points AS points_b, "
    "a.wl AS wl_a, b.wl AS wl_b FROM tg a JOIN tg b ON a.Game_ID = b.Game_ID AND a.Team < b.Team "
    "WHERE a.Game_ID IN (SELECT Game_ID FROM two)) "
    "SELECT * FROM p WHERE NOT ("
    "(points_a > points_b AND coalesce(wl_a = 'W', false) AND coalesce(wl_b = 'L', false)) OR "
    "(points_b > points_a AND coalesce(wl_b = 'W', false) AND coalesce(wl_a = 'L', false)))"
)

LOG_CTE = (
    "log AS (SELECT PLAYER_NAME, Season, Game_ID, Team, unnamed_index, PTS, "
    f"{any_date('GAME_DATE')} AS game_date, {num('PTS')} AS points, {padded('Game_ID')} AS gkey, "
    f"{num('unnamed_index')} AS ikey FROM (SELECT DISTINCT * FROM box_scores) "
    f"WHERE PLAYER_NAME IS NOT NULL AND {any_date('GAME_DATE')} IS NOT NULL)"
)

LOG_ORDER = (
    "game_date, gkey ASC NULLS LAST, ikey ASC NULLS LAST, unnamed_index, Game_ID ASC NULLS FIRST, "
    "Team ASC NULLS FIRST, PTS ASC NULLS FIRST"
)

PLAYER_GAME_LOG_SQL = (
    f"WITH {LOG_CTE} SELECT PLAYER_NAME, Season, Game_ID, game_date, unnamed_index, points, "
    f"CAST(row_number() OVER (PARTITION BY PLAYER_NAME, Season ORDER BY {LOG_ORDER}) AS BIGINT) AS game_number, "
    f"coalesce(sum(points) OVER (PARTITION BY PLAYER_NAME, Season ORDER BY {LOG_ORDER} "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS cum_points FROM log"
)

ROLLING_SCORING_AVERAGE_SQL = (
    f"WITH {LOG_CTE} SELECT PLAYER_NAME, game_date, Game_ID, unnamed_index, points, "
    f"CAST(count(points) OVER w AS INTEGER) AS games_in_window, avg(points) OVER w AS rolling_ppg "
    "FROM log WHERE points IS NOT NULL "
    f"WINDOW w AS (PARTITION BY PLAYER_NAME ORDER BY {LOG_ORDER} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
)

SCORING_STREAKS_SQL = (
    f"WITH {LOG_CTE}, n AS (SELECT PLAYER_NAME, Season, game_date, coalesce(points >= 20, false) AS hot, "
    f"row_number() OVER (PARTITION BY PLAYER_NAME, Season ORDER BY {LOG_ORDER}) AS pos FROM log), "
    "runs AS (SELECT PLAYER_NAME, Season, pos - row_number() OVER (PARTITION BY PLAYER_NAME, Season "
    "ORDER BY pos) AS run, pos, game_date FROM n WHERE hot), "
    "g AS (SELECT PLAYER_NAME, Season, run, count(*) AS len, min(pos) AS first, "
    "arg_min(game_date, pos) AS start FROM runs GROUP BY PLAYER_NAME, Season, run), "
    "b AS (SELECT *, row_number() OVER (PARTITION BY PLAYER_NAME, Season ORDER BY len DESC, first) AS k FROM g) "
    "SELECT PLAYER_NAME, Season, CAST(len AS BIGINT) AS longest_streak, start AS streak_start FROM b WHERE k = 1"
)

CAREER_POINT_MILESTONES_SQL = (
    f"WITH {LOG_CTE}, c AS (SELECT PLAYER_NAME, Season, game_date, Game_ID, "
    f"CAST(row_number() OVER (PARTITION BY PLAYER_NAME ORDER BY {LOG_ORDER}) AS BIGINT) AS career_games, "
    f"coalesce(sum(points) OVER (PARTITION BY PLAYER_NAME ORDER BY {LOG_ORDER} "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS cum, coalesce(points, 0.0) AS pts FROM log), "
    "m AS (SELECT * FROM (VALUES (1000), (5000), (10000)) t(milestone)) "
    "SELECT c.PLAYER_NAME, CAST(m.milestone AS INTEGER) AS milestone, c.Season, c.game_date, c.Game_ID, "
    "c.career_games FROM c JOIN m ON c.cum - c.pts < m.milestone AND c.cum >= m.milestone"
)

PLAYER_STINTS_SQL = (
    f"WITH {LOG_CTE}, n AS (SELECT PLAYER_NAME, Season, Team, game_date, points, "
    f"row_number() OVER (PARTITION BY PLAYER_NAME, Season ORDER BY {LOG_ORDER}) AS pos FROM log), "
    "r AS (SELECT *, pos - row_number() OVER (PARTITION BY PLAYER_NAME, Season, Team ORDER BY pos) AS run FROM n), "
    "s AS (SELECT PLAYER_NAME, Season, Team, min(pos) AS first_game, max(pos) AS last_game, "
    "min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS games, sum(points) AS points, "
    "avg(points) AS ppg FROM r GROUP BY PLAYER_NAME, Season, Team, run), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY PLAYER_NAME, Season ORDER BY first_game) AS stint, "
    "count(*) OVER (PARTITION BY PLAYER_NAME, Season) AS stints FROM s) "
    "SELECT PLAYER_NAME, Season, CAST(stint AS INTEGER) AS stint, Team, CAST(first_game AS BIGINT) AS first_game, "
    "CAST(last_game AS BIGINT) AS last_game, start_date, end_date, CAST(games AS BIGINT) AS games, points, ppg "
    "FROM k WHERE stints > 1"
)


_DISTINCT_ROWS = "(SELECT DISTINCT * FROM box_scores)"
_PADDED_ROWS = (
    "(SELECT * REPLACE (CASE WHEN length(Game_ID) < 10 THEN lpad(Game_ID, 10, '0') ELSE Game_ID END AS Game_ID) "
    f"FROM {_DISTINCT_ROWS})"
)

TEAM_SEASON_RECORDS_SQL = (
    f"WITH {TEAM_GAMES_CTE.replace(_DISTINCT_ROWS, _PADDED_ROWS)}, two AS (SELECT Game_ID, min(Season) AS Season FROM tg GROUP BY Game_ID "
    "HAVING count(*) = 2 AND count(points) = 2), "
    "sides AS (SELECT two.Season, a.Team, a.points AS pf, b.points AS pa FROM two "
    "JOIN tg a ON a.Game_ID = two.Game_ID JOIN tg b ON b.Game_ID = two.Game_ID AND b.Team <> a.Team) "
    "SELECT Season, Team, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins, "
    "count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS ties, "
    "sum(pf) AS points_for, sum(pa) AS points_against, sum(pf - pa) / count(*) AS margin_per_game "
    "FROM sides GROUP BY Season, Team"
)


def _dollars(c: str) -> str:
    s = f"regexp_replace(regexp_replace({c}, '^\\$', ''), ',', '', 'g')"
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]+$') THEN TRY_CAST({s} AS BIGINT) END)"


_SEASON_LABEL = (
    "CAST(season_start_year AS VARCHAR) || '-' || lpad(CAST((season_start_year + 1) % 100 AS VARCHAR), 2, '0')"
)

SALARY_AMOUNTS_SQL = (
    f"SELECT row_id, player_name, {_SEASON_LABEL} AS season, team, {_dollars('salary')} AS salary_usd, "
    f"{_dollars('adjusted_salary')} AS adjusted_usd FROM salaries"
)

TEAM_PAYROLL_BY_SEASON_SQL = (
    "WITH d AS (SELECT DISTINCT player_name, season_start_year, team, salary, adjusted_salary FROM salaries "
    f"WHERE team IS NOT NULL), a AS (SELECT player_name, {_SEASON_LABEL} AS season, team, "
    f"{_dollars('salary')} AS salary_usd FROM d) SELECT season, team, sum(salary_usd) AS payroll, "
    "count(DISTINCT player_name) AS players, count(*) AS rows FROM a GROUP BY season, team"
)

_FILE_DATE = "TRY_CAST(regexp_extract(file_name, '\\(([0-9]{4}-[0-9]{2}-[0-9]{2})\\)', 1) AS DATE)"

FEED_FILE_LATENESS_SQL = (
    f"WITH d AS (SELECT file_name, received_at, {_FILE_DATE} AS game_date, count(*) AS lines, "
    "regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder FROM box_score_lines "
    "GROUP BY file_name, received_at) SELECT file_name, received_at, game_date, lines, "
    "CAST(epoch_us(received_at) - (CAST(game_date - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000 AS DOUBLE) "
    "/ CAST(3600000000 AS DOUBLE) AS hours_late, EXISTS (SELECT 1 FROM d o WHERE o.folder = d.folder "
    "AND o.game_date > d.game_date AND o.received_at < d.received_at) AS out_of_order FROM d"
)

REDELIVERED_FILES_SQL = (
    "WITH d AS (SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received, "
    "max(received_at) AS last_received FROM box_score_lines GROUP BY file_name HAVING count(DISTINCT received_at) >= 2), "
    "t AS (SELECT l.file_name, regexp_replace(l.line, '\\r$', '') AS text, "
    "count(*) FILTER (WHERE l.received_at = d.last_received) AS n_last, "
    "count(*) FILTER (WHERE l.received_at = d.first_received) AS n_first "
    "FROM box_score_lines l JOIN d USING (file_name) GROUP BY l.file_name, text) "
    "SELECT d.file_name, d.deliveries, d.first_received, d.last_received, "
    "CAST(coalesce(sum(greatest(n_last - n_first, 0)), 0) AS BIGINT) AS changed_lines "
    "FROM d LEFT JOIN t USING (file_name) GROUP BY ALL"
)


FEED_DUPLICATE_LINES_SQL = (
    "SELECT file_name, received_at, regexp_replace(regexp_replace(line, '\\r$', ''), '^[^,]*,', '') AS text, "
    "count(*) AS copies, min(line_no) AS first_line_no, max(line_no) AS last_line_no "
    "FROM box_score_lines GROUP BY ALL HAVING count(*) >= 2"
)

_GAME_ROWS = (
    f"game_rows AS (SELECT * REPLACE ({padded('Game_ID')} AS Game_ID) FROM (SELECT DISTINCT * FROM box_scores) "
    "WHERE Game_ID IS NOT NULL AND Team IS NOT NULL)"
)

_LOADS = ["PTS", "FGA", "FTA", "REB", "AST"]

TEAM_LOAD_SHARES_SQL = (
    f"WITH {_GAME_ROWS}, "
    "team_sums AS (SELECT Game_ID, Team, " + ", ".join(f"sum({num(c)}) AS t_{c}" for c in _LOADS) + " FROM game_rows GROUP BY ALL), "
    "own AS (SELECT PLAYER_NAME, Season, count(DISTINCT Game_ID) AS games, "
    + ", ".join(f"sum({num(c)}) AS {c}" for c in _LOADS)
    + " FROM game_rows WHERE PLAYER_NAME IS NOT NULL AND Season IS NOT NULL GROUP BY ALL), "
    "theirs AS (SELECT PLAYER_NAME, Season, " + ", ".join(f"sum(t_{c}) AS t_{c}" for c in _LOADS)
    + " FROM (SELECT DISTINCT PLAYER_NAME, Season, Game_ID, Team FROM game_rows) JOIN team_sums USING (Game_ID, Team) GROUP BY ALL) "
    "SELECT PLAYER_NAME, Season, games, "
    f"{ratio('PTS', 't_PTS')} AS points_share, "
    f"{ratio('FGA + CAST(0.44 AS DOUBLE) * FTA', 't_FGA + CAST(0.44 AS DOUBLE) * t_FTA')} AS shots_share, "
    f"{ratio('REB', 't_REB')} AS rebounds_share, {ratio('AST', 't_AST')} AS assists_share "
    "FROM own JOIN theirs USING (PLAYER_NAME, Season)"
)

PLAYER_ABSENCE_IMPACT_SQL = (
    f"WITH {_GAME_ROWS}, "
    f"sides AS (SELECT Game_ID, Team, sum({num('PTS')}) AS points FROM game_rows GROUP BY ALL), "
    f"dated AS (SELECT Game_ID, min({any_date('GAME_DATE')}) AS date, "
    "min(regexp_replace(Season, '^([0-9]{4})-[0-9]{2}([0-9]{2})$', '\\1-\\2')) AS Season FROM game_rows GROUP BY Game_ID), "
    "whole AS (SELECT Game_ID FROM sides GROUP BY Game_ID HAVING count(*) = 2 AND count(points) = 2), "
    "games AS (SELECT a.Game_ID, a.Team, d.Season, d.date, a.points - b.points AS margin FROM sides a "
    "JOIN sides b ON a.Game_ID = b.Game_ID AND a.Team <> b.Team JOIN dated d ON d.Game_ID = a.Game_ID "
    "WHERE a.Game_ID IN (FROM whole) AND d.date IS NOT NULL AND d.Season IS NOT NULL), "
    "played AS (SELECT DISTINCT PLAYER_NAME, g.* FROM game_rows r JOIN games g USING (Game_ID, Team) "
    "WHERE PLAYER_NAME IS NOT NULL AND regexp_matches(MIN, '[1-9]')), "
    "spans AS (SELECT PLAYER_NAME, Season, Team, count(*) AS games_played, avg(margin) AS margin_played, "
    "min(date) AS first, max(date) AS last FROM played GROUP BY ALL), "
    "missed AS (SELECT s.PLAYER_NAME, s.Season, s.Team, count(*) AS games_missed, avg(g.margin) AS margin_missed FROM spans s "
    "JOIN games g ON g.Season = s.Season AND g.Team = s.Team AND g.date BETWEEN s.first AND s.last "
    "ANTI JOIN played p ON p.PLAYER_NAME = s.PLAYER_NAME AND p.Game_ID = g.Game_ID AND p.Team = g.Team GROUP BY ALL) "
    "SELECT PLAYER_NAME, Season, Team, games_played, coalesce(games_missed, 0) AS games_missed, margin_played, margin_missed, "
    "margin_played - margin_missed AS margin_change FROM spans LEFT JOIN missed USING (PLAYER_NAME, Season, Team)"
)


def _place(metric: str) -> str:
    greater = f"(SELECT count(*) FROM psa b WHERE b.Season IS NOT DISTINCT FROM a.Season AND b.GamesPlayed >= 1 AND b.{metric} > a.{metric})"
    return f"CASE WHEN GamesPlayed >= 1 AND {metric} IS NOT NULL THEN 1 + {greater} END AS {metric}_RANK"


DASHBOARD_REFRESH_SQL = (
    f"WITH {ANALYSIS_CTE} SELECT PLAYER_NAME, Season, GamesPlayed, PPG, RPG, APG, TS_PCT, "
    + ", ".join(_place(m) for m in ("PPG", "RPG", "APG"))
    + ", row_number() OVER career AS career_season, PPG - lag(PPG) OVER career AS PPG_CHANGE, "
    "TS_PCT - lag(TS_PCT) OVER career AS TS_PCT_CHANGE FROM psa a "
    "WINDOW career AS (PARTITION BY PLAYER_NAME ORDER BY Season NULLS FIRST)"
)


_ONLY = "CASE WHEN min({c}) OVER w = max({c}) OVER w THEN min({c}) OVER w END"


def _filled(source: str, column: str, keys: list[str]) -> str:
    """SQL for: NULLs of a column replaced where the rows with equal, known keys have one value."""
    known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"(SELECT * REPLACE (coalesce({column}, CASE WHEN {known} THEN {_ONLY.format(c=column)} END) AS {column}), "
        f"{column} AS old_{column} FROM {source} WINDOW w AS (PARTITION BY {', '.join(keys)}))"
    )


BOX_SCORE_REPAIR_SQL = (
    "WITH r AS (SELECT unnamed_index, regexp_replace(Season, '^([0-9]{4})-[0-9]{2}([0-9]{2})$', '\\1-\\2') AS Season, "
    f"{padded('Game_ID')} AS Game_ID, PLAYER_NAME, Team, MATCHUP, {any_date('GAME_DATE')} AS game_date, WL, "
    f"coalesce({num('MIN')}, CASE WHEN regexp_matches(MIN, '^ *[0-9]+:[0-5]?[0-9] *$') THEN "
    "CAST(split_part(MIN, ':', 1) AS DOUBLE) + CAST(split_part(MIN, ':', 2) AS DOUBLE) / 60 END) AS minutes "
    "FROM (SELECT DISTINCT * FROM box_scores)), "
    f"a AS {_filled('r', 'Game_ID', ['Team', 'MATCHUP', 'game_date'])}, "
    f"b AS {_filled('a', 'game_date', ['Game_ID'])}, "
    f"c AS {_filled('b', 'WL', ['Game_ID', 'Team'])} "
    "SELECT unnamed_index, Season, Game_ID, PLAYER_NAME, Team, game_date, WL, minutes, list_filter(["
    + ", ".join(f"CASE WHEN old_{c} IS NULL AND {c} IS NOT NULL THEN '{c}' END" for c in ("Game_ID", "WL", "game_date"))
    + "], lambda x: x IS NOT NULL) AS repaired FROM c"
)


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL over views named box_scores, box_score_lines, salaries."""
    return {
        "player_season_analysis": PLAYER_SEASON_ANALYSIS_SQL,
        "clean_box_scores": CLEAN_BOX_SCORES_SQL,
        "dedup_box_scores": DEDUP_BOX_SCORES_SQL,
        "filter_analysis": FILTER_ANALYSIS_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "stat_leaders": STAT_LEADERS_SQL,
        "volume_vs_efficiency": VOLUME_VS_EFFICIENCY_SQL,
        "career_evolution": CAREER_EVOLUTION_SQL,
        "career_totals": CAREER_TOTALS_SQL,
        "career_best_season": CAREER_BEST_SEASON_SQL,
        "most_improved_players": MOST_IMPROVED_PLAYERS_SQL,
        "season_awards_shortlist": SEASON_AWARDS_SHORTLIST_SQL,
        "league_season_baselines": LEAGUE_SEASON_BASELINES_SQL,
        "relative_true_shooting": RELATIVE_TRUE_SHOOTING_SQL,
        "season_percentile_ranks": SEASON_PERCENTILE_RANKS_SQL,
        "per36_rates": PER36_RATES_SQL,
        "player_team_season_totals": PLAYER_TEAM_SEASON_TOTALS_SQL,
        "points_rollup_season_team": POINTS_ROLLUP_SEASON_TEAM_SQL,
        "home_away_splits": HOME_AWAY_SPLITS_SQL,
        "double_doubles": DOUBLE_DOUBLES_SQL,
        "season_high_games": SEASON_HIGH_GAMES_SQL,
        "repeated_row_report": REPEATED_ROW_REPORT_SQL,
        "column_quality_report": COLUMN_QUALITY_REPORT_SQL,
        "stat_identity_violations": STAT_IDENTITY_VIOLATIONS_SQL,
        "dnp_summary": DNP_SUMMARY_SQL,
        "traded_players": TRADED_PLAYERS_SQL,
        "namesake_conflicts": NAMESAKE_CONFLICTS_SQL,
        "team_game_totals": TEAM_GAME_TOTALS_SQL,
        "wl_score_conflicts": WL_SCORE_CONFLICTS_SQL,
        "team_season_records": TEAM_SEASON_RECORDS_SQL,
        "player_game_log": PLAYER_GAME_LOG_SQL,
        "rolling_scoring_average": ROLLING_SCORING_AVERAGE_SQL,
        "scoring_streaks": SCORING_STREAKS_SQL,
        "player_stints": PLAYER_STINTS_SQL,
        "career_point_milestones": CAREER_POINT_MILESTONES_SQL,
        "salary_amounts": SALARY_AMOUNTS_SQL,
        "team_payroll_by_season": TEAM_PAYROLL_BY_SEASON_SQL,
        "feed_file_lateness": FEED_FILE_LATENESS_SQL,
        "redelivered_files": REDELIVERED_FILES_SQL,
        "feed_duplicate_lines": FEED_DUPLICATE_LINES_SQL,
        "team_load_shares": TEAM_LOAD_SHARES_SQL,
        "player_absence_impact": PLAYER_ABSENCE_IMPACT_SQL,
        "dashboard_refresh": DASHBOARD_REFRESH_SQL,
        "box_score_repair": BOX_SCORE_REPAIR_SQL,
    }
