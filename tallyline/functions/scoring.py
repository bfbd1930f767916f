"""Column expressions for shot outcomes, game scores and standings points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shot feed labels and the length of regulation time (three 20-minute periods).
HOME, AWAY = "HOME", "AWAY"
SIDES = (HOME, AWAY)
GOAL, SAVED, MISSED = "GOAL", "SHOT", "MISS"
SCORE_BEFORE_COLUMNS = {HOME: "home_team_goals", AWAY: "away_team_goals"}
REGULATION_SECONDS = 3600


def is_goal() -> Column:
    """Check whether the event is a goal. The comparison is case-sensitive, so `goal` does not match."""
    return F.col("shot_event") == GOAL


def is_attempt() -> Column:
    """Check whether the event is a goal, a saved shot or a miss."""
    return F.col("shot_event").isin(GOAL, SAVED, MISSED)


def is_on_target() -> Column:
    """Check whether the event is a goal or a saved shot."""
    return F.col("shot_event").isin(GOAL, SAVED)


def goal_for(side: str) -> Column:
    """Return 1 if the event is a goal by the given side, otherwise 0."""
    return F.when(is_goal() & (F.col("team") == side), 1).otherwise(0)


def score_after(side: str) -> Column:
    """Return the side's score after the shot, or null if its previous score is null."""
    return F.col(SCORE_BEFORE_COLUMNS[side]) + goal_for(side)


def goal_time() -> Column:
    """Return the game time for goals and null for other events."""
    return F.when(is_goal(), F.col("game_time"))


def is_win() -> Column:
    """Check whether the team scored more goals than it conceded; null if either count is null."""
    return F.col("goals_scored") > F.col("goals_conceded")


def is_defeat() -> Column:
    """Check whether the team scored fewer goals than it conceded; null if either count is null."""
    return F.col("goals_scored") < F.col("goals_conceded")


def has_overtime_goal() -> Column:
    """Check whether the game's last goal was scored in overtime. Second 3600 counts as regulation time."""
    return F.col("last_goal_time") > REGULATION_SECONDS


def points_earned() -> Column:
    """Return 3 points for a win and 0 for a defeat (2 and 1 in overtime), 1 for a draw and 0 for an unknown result."""
    overtime = has_overtime_goal().cast("int")
    is_draw = F.col("goals_scored") == F.col("goals_conceded")
    return (
        F.when(is_win(), 3 - overtime)
        .when(is_defeat(), overtime)
        .when(is_draw, 1)
        .otherwise(0)
    )
