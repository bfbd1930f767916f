"""DuckDB reference queries for the stored table contents. Tests compare each job with its query."""

from tallyline.plans.games_sql import (
    AWAY_GOAL,
    GAMES_RUNNING_SCORE,
    HOME_GOAL,
    running_score_sql,
)
from tallyline.plans.standings_sql import PLAYOFF_RECORDS, REGULAR_SEASON_RECORDS

SEASON_CONTROL_TOTALS = f"""
WITH playoffs AS ({PLAYOFF_RECORDS}), regular AS ({REGULAR_SEASON_RECORDS})
SELECT season, count(*) AS games,
       (SELECT count(*) FROM playoffs WHERE season = g.season) AS playoff_teams,
       count(*) FILTER (is_playoff_game = 1 AND home_goals <> away_goals) AS playoff_wins,
       (SELECT count(*) FROM regular WHERE season = g.season) AS regular_teams,
       (SELECT coalesce(sum(points), 0)::bigint FROM regular WHERE season = g.season) AS regular_points
FROM ({GAMES_RUNNING_SCORE}) g
GROUP BY season
"""

LATEST_SHOT_VERSIONS = """
SELECT DISTINCT ON (shot_id) * FROM late_shots ORDER BY received_at DESC, delivery_id DESC
"""

CORRECTED_SHOTS = f"""
SELECT * EXCLUDE (delivery_id, received_at),
       if(shot_id IN (SELECT shot_id FROM shots), 'updated', 'inserted') AS origin
FROM ({LATEST_SHOT_VERSIONS})
UNION ALL BY NAME
SELECT DISTINCT *, 'kept' AS origin FROM shots ANTI JOIN late_shots USING (shot_id)
"""

REFRESHED_GAMES = f"""
WITH earlier AS ({GAMES_RUNNING_SCORE}), later AS ({running_score_sql(f"({CORRECTED_SHOTS})")})
SELECT later.*, CASE WHEN earlier.game_id IS NULL THEN 'new'
                     WHEN earlier IS DISTINCT FROM later THEN 'changed' ELSE 'same' END AS status
FROM later LEFT JOIN earlier ON earlier.season = later.season AND earlier.game_id = later.game_id
"""

GAME_RESULT_HISTORY = f"""
WITH versions AS (
    SELECT *, lead(received_at, 1, 'infinity') OVER (PARTITION BY shot_id ORDER BY received_at) AS until
    FROM (
        (SELECT DISTINCT ON (shot_id, received_at) * FROM late_shots ORDER BY delivery_id DESC)
        UNION ALL BY NAME SELECT DISTINCT *, '-infinity'::timestamp AS received_at FROM shots
    )
), moments AS (
    SELECT DISTINCT season, game_id, unnest([received_at, until]) AS moment FROM versions
), states AS (
    SELECT m.season, m.game_id, moment, count(shot_id) > 0 AS is_present,
           max(home_team_goals + {HOME_GOAL}) AS home_goals, max(away_team_goals + {AWAY_GOAL}) AS away_goals,
           coalesce(max(game_time) FILTER (shot_event = 'GOAL'), 0) AS last_goal_time
    FROM moments m
    LEFT JOIN versions v ON (v.season, v.game_id) = (m.season, m.game_id) AND received_at <= moment AND moment < until
    GROUP BY ALL
), changes AS (
    FROM states WINDOW game AS (PARTITION BY season, game_id ORDER BY moment)
    QUALIFY (is_present, home_goals, away_goals, last_goal_time)
            IS DISTINCT FROM lag((is_present, home_goals, away_goals, last_goal_time)) OVER game
)
SELECT season, game_id, (count(*) FILTER (is_present) OVER in_time)::int AS version_no, home_goals, away_goals,
       last_goal_time, nullif(moment, '-infinity') AS valid_from,
       nullif(lead(moment) OVER in_time, 'infinity') AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY season, game_id ORDER BY moment)
QUALIFY is_present
"""
