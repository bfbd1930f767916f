"""DuckDB reference queries for the game jobs, over the same tables. The tests compare each job with its query."""

_FIXTURE_COLUMNS = """season, game_id, min(home_team_code) AS home_team_code, min(away_team_code) AS away_team_code,
       min(is_playoff_game) AS is_playoff_game"""
HOME_GOAL = "CASE WHEN shot_event = 'GOAL' AND team = 'HOME' THEN 1 ELSE 0 END"
AWAY_GOAL = "CASE WHEN shot_event = 'GOAL' AND team = 'AWAY' THEN 1 ELSE 0 END"
_LAST_GOAL_TIME = (
    "coalesce(max(game_time) FILTER (shot_event = 'GOAL'), 0) AS last_goal_time"
)


def running_score_sql(shots_table: str) -> str:
    """Build a query that computes game results from the running score in `shots_table`."""
    return f"""
SELECT {_FIXTURE_COLUMNS}, max(home_team_goals + {HOME_GOAL}) AS home_goals,
       max(away_team_goals + {AWAY_GOAL}) AS away_goals, {_LAST_GOAL_TIME}
FROM {shots_table}
GROUP BY season, game_id
"""


def _goal_count_sql(shots_table: str) -> str:
    return f"""
SELECT {_FIXTURE_COLUMNS}, sum({HOME_GOAL})::bigint AS home_goals, sum({AWAY_GOAL})::bigint AS away_goals, {_LAST_GOAL_TIME}
FROM {shots_table}
GROUP BY season, game_id
"""


SHOT_COLUMNS = """
SELECT season, game_id, home_team_code, away_team_code, is_playoff_game, team, shot_event, game_time,
       home_team_goals, away_team_goals
FROM shots
"""

GAMES_RUNNING_SCORE = running_score_sql("shots")

GAMES_GOAL_COUNT = _goal_count_sql("shots")

GAMES_FROM_GOAL_ROWS = _goal_count_sql("""(
    SELECT * FROM shots
    QUALIFY shot_event = 'GOAL' OR count(*) FILTER (shot_event = 'GOAL') OVER (PARTITION BY season, game_id) = 0
)""")

GAMES_GAP_TOLERANT = f"""
SELECT {_FIXTURE_COLUMNS},
       (max(home_team_goals) FILTER (is_final) + sum({HOME_GOAL}) FILTER (is_final))::bigint AS home_goals,
       (max(away_team_goals) FILTER (is_final) + sum({AWAY_GOAL}) FILTER (is_final))::bigint AS away_goals,
       coalesce(greatest(
           max(game_time) FILTER (is_final AND shot_event = 'GOAL'),
           CASE WHEN bool_or(is_final AND shot_event IS DISTINCT FROM 'GOAL')
                THEN max(game_time) FILTER (NOT is_final) END
       ), 0) AS last_goal_time
FROM (
    SELECT *, home_team_goals + away_team_goals
              = max(home_team_goals + away_team_goals) OVER (PARTITION BY season, game_id) AS is_final
    FROM shots
)
GROUP BY season, game_id
HAVING bool_or(is_final)
"""

GAME_RESULT_DISAGREEMENTS = f"""
SELECT season, game_id, r.home_goals AS running_home, r.away_goals AS running_away,
       c.home_goals AS counted_home, c.away_goals AS counted_away,
       t.home_goals AS tolerant_home, t.away_goals AS tolerant_away
FROM ({GAMES_RUNNING_SCORE}) r
JOIN ({GAMES_GOAL_COUNT}) c USING (season, game_id)
LEFT JOIN ({GAMES_GAP_TOLERANT}) t USING (season, game_id)
WHERE (running_home = counted_home AND counted_home = tolerant_home
       AND running_away = counted_away AND counted_away = tolerant_away) IS NOT TRUE
"""

GOALLESS_GAMES = f"""
SELECT {_FIXTURE_COLUMNS}, count(DISTINCT shot_id) AS shot_count,
       count(*) FILTER (home_team_goals > 0 OR away_team_goals > 0) > 0 AS score_moved
FROM shots
GROUP BY season, game_id
HAVING count(*) FILTER (shot_event = 'GOAL') = 0
"""

GAMES_AT_KEYS = f"SELECT * FROM ({GAMES_RUNNING_SCORE}) SEMI JOIN lookup_requests USING (season, game_id)"

TEAM_FIXTURES = f"""
WITH games AS ({GAMES_RUNNING_SCORE})
SELECT season, game_id, 'HOME' AS side, is_playoff_game, home_team_code AS team_code,
       away_team_code AS opponent_code, home_goals AS goals_scored, away_goals AS goals_conceded, last_goal_time
FROM games
UNION ALL
SELECT season, game_id, 'AWAY', is_playoff_game, away_team_code, home_team_code, away_goals, home_goals,
       last_goal_time
FROM games
"""

TEAM_GAMES = f"SELECT * EXCLUDE (opponent_code) FROM ({TEAM_FIXTURES})"

COMEBACK_WINS = f"""
SELECT season, game_id, team_code AS winner_code, opponent_code AS loser_code, goals_scored AS winner_goals,
       goals_conceded AS loser_goals,
       (away_team_goals - home_team_goals) * CASE side WHEN 'HOME' THEN 1 ELSE -1 END AS deficit,
       game_time AS deficit_time
FROM ({TEAM_FIXTURES}) JOIN shots USING (season, game_id)
WHERE goals_scored > goals_conceded AND deficit > 0
QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY deficit DESC, game_time DESC NULLS LAST) = 1
"""
