"""DuckDB reference queries for the standings jobs. Tests compare each job with its query on the same tables."""

from tallyline.plans.games_sql import (
    GAMES_GAP_TOLERANT,
    GAMES_GOAL_COUNT,
    GAMES_RUNNING_SCORE,
    TEAM_FIXTURES,
)

_POINTS = """CASE WHEN goals_scored > goals_conceded THEN CASE WHEN last_goal_time > 3600 THEN 2 ELSE 3 END
            WHEN goals_scored < goals_conceded THEN CASE WHEN last_goal_time > 3600 THEN 1 ELSE 0 END
            WHEN goals_scored = goals_conceded THEN 1 ELSE 0 END"""
_WINS = "count(*) FILTER (goals_scored > goals_conceded) AS wins"
_LOSSES = "count(*) FILTER (goals_scored < goals_conceded) AS losses"
_GOALS = "sum(goals_scored)::bigint AS goals_scored, sum(goals_conceded)::bigint AS goals_conceded"
_REGULAR_RECORD = f"count(*) AS games, {_WINS}, games - wins AS losses, {_GOALS}, sum({_POINTS})::bigint AS points"

PLAYOFF_RECORDS = f"""
SELECT season, team_code, count(*) AS games, {_WINS}, {_LOSSES}
FROM ({TEAM_FIXTURES})
WHERE is_playoff_game = 1
GROUP BY season, team_code
"""

BEST_PLAYOFF_TEAMS = f"""
SELECT * FROM ({PLAYOFF_RECORDS}) QUALIFY wins = max(wins) OVER (PARTITION BY season) ORDER BY season, team_code
"""

MATCH_POINTS = f"""
SELECT season, game_id, side, team_code, goals_scored, goals_conceded, last_goal_time, {_POINTS} AS points,
       (points >= 2)::int AS win, (points < 2)::int AS loss
FROM ({TEAM_FIXTURES})
WHERE is_playoff_game = 0
"""

REGULAR_SEASON_RECORDS = f"""
SELECT season, team_code, {_REGULAR_RECORD}
FROM ({TEAM_FIXTURES})
WHERE is_playoff_game = 0
GROUP BY season, team_code
"""

HOME_AWAY_RECORDS = f"""
SELECT season, team_code, side, {_REGULAR_RECORD}
FROM ({TEAM_FIXTURES})
WHERE is_playoff_game = 0
GROUP BY season, team_code, side
"""

GAP_TOLERANT_STANDINGS = f"""
SELECT season, team_code, {_REGULAR_RECORD}
FROM (
    SELECT season, last_goal_time, unnest([home_team_code, away_team_code]) AS team_code,
           unnest([home_goals, away_goals]) AS goals_scored, unnest([away_goals, home_goals]) AS goals_conceded
    FROM ({GAMES_GAP_TOLERANT})
    WHERE is_playoff_game = 0
)
GROUP BY season, team_code
"""

WORST_REGULAR_TEAMS = f"""
SELECT *
FROM ({REGULAR_SEASON_RECORDS})
QUALIFY points = min(points) OVER (PARTITION BY season)
ORDER BY season, team_code
"""

SEASON_REPORT = f"""
SELECT 'best_playoff' AS award, * FROM ({BEST_PLAYOFF_TEAMS}) WHERE season = 2022
UNION ALL BY NAME
SELECT 'worst_regular' AS award, * FROM ({WORST_REGULAR_TEAMS}) WHERE season = 2022
"""

TEAM_RECORDS_AT_KEYS = f"""
SELECT request_id, season, team_code, coalesce(p.games, 0) AS playoff_games, coalesce(p.wins, 0) AS playoff_wins,
       coalesce(p.losses, 0) AS playoff_losses, coalesce(r.games, 0) AS regular_games,
       coalesce(r.wins, 0) AS regular_wins, coalesce(r.losses, 0) AS regular_losses, coalesce(r.points, 0) AS points
FROM lookup_requests
LEFT JOIN ({PLAYOFF_RECORDS}) p USING (season, team_code)
LEFT JOIN ({REGULAR_SEASON_RECORDS}) r USING (season, team_code)
WHERE team_code IS NOT NULL
"""

LEAGUE_TABLE = f"""
SELECT *, (rank() OVER (PARTITION BY season ORDER BY points DESC, wins DESC, goal_difference DESC))::int AS place,
       max(points) OVER (PARTITION BY season) - points AS points_behind
FROM (
    SELECT season, team_code, count(*) AS games, {_WINS}, sum(points)::bigint AS points,
           coalesce(sum(goals_scored - goals_conceded), 0)::bigint AS goal_difference
    FROM ({MATCH_POINTS})
    GROUP BY season, team_code
)
"""

POINTS_PROGRESSION = f"""
SELECT season, game_id, side, team_code, points, (row_number() OVER schedule)::int AS game_no,
       (sum(points) OVER schedule)::bigint AS total_points,
       (sum(points) OVER (schedule ROWS 4 PRECEDING))::bigint AS form_points
FROM ({MATCH_POINTS})
WINDOW schedule AS (PARTITION BY season, team_code ORDER BY game_id, side)
"""

LONGEST_WIN_STREAKS = f"""
SELECT season, team_code, count(*) AS streak_length, min(game_id) AS first_game_id, max(game_id) AS last_game_id
FROM (
    SELECT *, game_no - row_number() OVER (PARTITION BY season, team_code ORDER BY game_no) AS streak
    FROM ({POINTS_PROGRESSION})
    WHERE points >= 2
)
GROUP BY season, team_code, streak
QUALIFY row_number() OVER (PARTITION BY season, team_code ORDER BY count(*) DESC, streak) = 1
"""

HEAD_TO_HEAD_RECORDS = f"""
SELECT season, is_playoff_game, team_code, opponent_code, count(*) AS games,
       count(*) FILTER (side = 'HOME') AS home_games, {_WINS}, {_LOSSES}, {_GOALS}
FROM ({TEAM_FIXTURES})
GROUP BY ALL
"""

SEASON_SUMMARY = f"""
SELECT season, is_playoff_game, count(*) AS games, count(*) FILTER (home_goals > away_goals) AS home_wins,
       count(*) FILTER (home_goals < away_goals) AS away_wins, count(*) FILTER (home_goals = away_goals) AS draws,
       games - home_wins - away_wins - draws AS unknown_results,
       count(*) FILTER (last_goal_time > 3600) AS overtime_goal_games,
       avg(home_goals + away_goals) AS goals_per_game
FROM ({GAMES_RUNNING_SCORE})
GROUP BY season, is_playoff_game
"""

AWARDS_BY_RULE = f"""
WITH games AS (
    SELECT 'running' AS game_rule, * FROM ({GAMES_RUNNING_SCORE})
    UNION ALL SELECT 'counted', * FROM ({GAMES_GOAL_COUNT})
    UNION ALL
    SELECT 'tolerant', g.* EXCLUDE (home_goals, away_goals, last_goal_time),
           t.home_goals, t.away_goals, t.last_goal_time
    FROM ({GAMES_GOAL_COUNT}) g LEFT JOIN ({GAMES_GAP_TOLERANT}) t USING (season, game_id)
), sides AS (
    SELECT *, home_team_code AS team_code, home_goals AS goals_scored, away_goals AS goals_conceded FROM games
    UNION ALL SELECT *, away_team_code, away_goals, home_goals FROM games
), records AS (
    SELECT season, team_code, game_rule, (sum({_POINTS}) FILTER (is_playoff_game = 0))::bigint AS points,
           (sum(if(goals_scored > goals_conceded, 1, 0)) FILTER (is_playoff_game = 1))::bigint AS playoff_wins
    FROM sides
    GROUP BY ALL
), flagged AS (
    SELECT *, (points = min(points) OVER league) IS TRUE AS is_worst,
           (playoff_wins = max(playoff_wins) OVER league) IS TRUE AS is_best
    FROM records
    WINDOW league AS (PARTITION BY season, game_rule)
)
SELECT *, count(DISTINCT (is_worst, is_best)) OVER (PARTITION BY season, team_code) > 1 AS rule_dependent FROM flagged
"""
