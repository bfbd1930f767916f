"""DuckDB reference queries for the shot jobs. Tests compare each job with its query on the same tables."""

from tallyline.plans.games_sql import AWAY_GOAL, HOME_GOAL, TEAM_FIXTURES

_DISTINCT_SHOTS = "(SELECT DISTINCT * FROM shots)"
_PLAY_ORDER_WINDOW = (
    "play AS (PARTITION BY season, game_id ORDER BY game_time NULLS LAST, shot_id)"
)


def _shooting_stats_sql(suffix: str, side_expr: str) -> str:
    return f"""count(*) FILTER (team = {side_expr} AND shot_event IN ('GOAL', 'SHOT', 'MISS')) AS attempts_{suffix},
       count(*) FILTER (team = {side_expr} AND shot_event IN ('GOAL', 'SHOT')) AS on_target_{suffix},
       count(*) FILTER (team = {side_expr} AND shot_event = 'GOAL') AS goals_{suffix}"""


TEAM_SHOOTING = f"""
SELECT season, team_code, {_shooting_stats_sql("for", "side")}, {_shooting_stats_sql("against", "if(side = 'HOME', 'AWAY', 'HOME')")},
       goals_for / nullif(on_target_for, 0) AS shooting_rate,
       1 - goals_against / nullif(on_target_against, 0) AS save_rate
FROM ({TEAM_FIXTURES}) JOIN {_DISTINCT_SHOTS} USING (season, game_id)
GROUP BY season, team_code
"""

SHOT_CONVERSION = f"""
SELECT *, goals / attempts AS goal_rate, attempts / sum(attempts) OVER (PARTITION BY season) AS attempt_share
FROM (
    SELECT season, coalesce(nullif(upper(trim(shot_type, ' ')), ''), 'UNKNOWN') AS shot_type, count(*) AS attempts,
           count(*) FILTER (shot_event = 'GOAL') AS goals, count(*) FILTER (shot_event = 'MISS') AS misses
    FROM {_DISTINCT_SHOTS}
    WHERE shot_event IN ('GOAL', 'SHOT', 'MISS')
    GROUP BY 1, 2
)
"""

SHOT_ANOMALIES_PER_GAME = """
SELECT season, game_id, count(*) - count(DISTINCT shot_id) AS repeated_rows,
       count(DISTINCT shot_id) FILTER (
           game_time IS NULL OR team IS NULL OR shot_event IS NULL
           OR home_team_goals IS NULL OR away_team_goals IS NULL
       ) AS incomplete_shots,
       count(DISTINCT shot_id) FILTER (
           team NOT IN ('HOME', 'AWAY') OR shot_event NOT IN ('GOAL', 'SHOT', 'MISS')
       ) AS mislabelled_shots,
       count(DISTINCT shot_id) FILTER (shot_event = 'GOAL' AND game_time IS NOT NULL)
           - count(DISTINCT game_time) FILTER (shot_event = 'GOAL') AS same_second_goals,
       count(DISTINCT (home_team_code, away_team_code, is_playoff_game)) > 1 AS conflicting
FROM shots
GROUP BY season, game_id
HAVING repeated_rows + incomplete_shots + mislabelled_shots + same_second_goals > 0 OR conflicting
"""

MISSING_GOAL_GAPS = f"""
SELECT shot_id, side, season, game_id, missing_goals, after_time, game_time AS before_time
FROM (
    SELECT *, unnest(['HOME', 'AWAY']) AS side, unnest([home_excess, away_excess]) AS missing_goals
    FROM (
        SELECT *, lag(game_time, 1, 0) OVER play AS after_time,
               home_team_goals - lag(home_team_goals + {HOME_GOAL}, 1, 0) OVER play AS home_excess,
               away_team_goals - lag(away_team_goals + {AWAY_GOAL}, 1, 0) OVER play AS away_excess
        FROM {_DISTINCT_SHOTS}
        WHERE game_time IS NOT NULL AND home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
        WINDOW {_PLAY_ORDER_WINDOW}
    )
)
WHERE missing_goals > 0
"""

RUNNING_SCORE_REBUILD = f"""
SELECT shot_id, season, game_id, game_time,
       (sum({HOME_GOAL}) OVER play - {HOME_GOAL})::bigint AS home_before,
       (sum({AWAY_GOAL}) OVER play - {AWAY_GOAL})::bigint AS away_before,
       coalesce(home_before = home_team_goals AND away_before = away_team_goals, false) AS agrees
FROM {_DISTINCT_SHOTS}
WINDOW {_PLAY_ORDER_WINDOW}
"""

GOAL_FEED = f"""
SELECT shot_id, season, game_id, game_time,
       CASE team WHEN 'HOME' THEN home_team_code WHEN 'AWAY' THEN away_team_code END AS scoring_team_code,
       home_team_goals + {HOME_GOAL} AS home_score, away_team_goals + {AWAY_GOAL} AS away_score
FROM {_DISTINCT_SHOTS}
WHERE shot_event = 'GOAL'
"""
