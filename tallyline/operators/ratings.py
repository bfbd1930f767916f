"""Team ratings adjusted for strength of schedule (Colley, 2002).

A season's ratings solve (2 + games) * rating = 1 + (wins - losses) / 2 + the opponents' ratings summed over
the games. All seasons together form one sparse, symmetric, positive definite system. It is solved by restarted
s-step conjugate gradients (Chronopoulos and Gear, 1989): one query builds a Krylov basis by repeatedly propagating
each team's residual to its opponents, and a few inner products give the best combination of the basis vectors.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import aggregate_columns
from tallyline.operators.standings import TEAM_KEY, compute_head_to_head_records
from tallyline.scratch import Scratch, materialize
from tallyline.session import overridden

_RECORD_COLUMNS = ["games", "wins", "losses"]
_STEPS_PER_QUERY = 8
_MAX_QUERIES = 200
# Krylov basis vectors: the residual divided by 2 + games, followed by the result of each propagation step.
_SPREAD_COLUMNS = [f"spread_{step}" for step in range(_STEPS_PER_QUERY + 1)]
# The error of any rating is at most half the largest residual.
_RESIDUAL_TOLERANCE = 1e-10


def strength_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's record and rating from its regular-season games with a known result."""
    scored_games = games.filter("is_playoff_game = 0").dropna(
        subset=["home_goals", "away_goals"]
    )
    with Scratch(games.sparkSession) as scratch:
        records = scratch.store(
            compute_head_to_head_records(scored_games).select(
                *TEAM_KEY, "opponent_code", *_RECORD_COLUMNS
            )
        )
        # Disable AQE: all steps use the same partitioning, so replanning after each shuffle gains nothing.
        with overridden(games.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            return scratch.keep(
                _solve_ratings(materialize(_build_pairings(records)), scratch)
            )


def _solve_ratings(pairings: DataFrame, scratch: Scratch) -> DataFrame:
    totals = pairings.filter("is_own").select(*TEAM_KEY, *_RECORD_COLUMNS)
    teams = totals.selectExpr(
        *TEAM_KEY,
        "games + 2 AS diagonal",
        "0.5D AS rating",
        "(wins - losses) / 2 AS residual",
    )
    for _ in range(_MAX_QUERIES):
        teams = _update_ratings(scratch.store(_with_spreads(teams, pairings)))
        if not teams.filter(F.abs("residual") > _RESIDUAL_TOLERANCE).count():
            return totals.join(teams.select(*TEAM_KEY, "rating"), TEAM_KEY)
    raise ArithmeticError(
        f"the ratings did not converge in {_MAX_QUERIES * _STEPS_PER_QUERY} steps"
    )


def _build_pairings(records: DataFrame) -> DataFrame:
    """Return each team's record against each `receiver`, plus an `is_own` row of totals, partitioned by team."""
    receivers_expr = (
        "stack(2, opponent_code, false, team_code, true) AS (receiver, is_own)"
    )
    stacked = records.selectExpr(
        *TEAM_KEY, *_RECORD_COLUMNS, receivers_expr
    ).repartition(*TEAM_KEY)
    return stacked.groupBy(*TEAM_KEY, "receiver", "is_own").agg(
        *aggregate_columns(F.sum, *_RECORD_COLUMNS)
    )


def _with_spreads(teams: DataFrame, pairings: DataFrame) -> DataFrame:
    """Add the `_SPREAD_COLUMNS`, using one shuffle of partial sums per step; the pairings are not shuffled.

    The `is_own` row carries a team's columns forward, so each step reads the previous one only once. The basis
    vectors shift by one column per step, which lets all steps reuse the same generated code.
    """
    matchups = pairings.select(*TEAM_KEY, "receiver", "is_own", "games")
    source_columns = {
        "diagonal": "diagonal",
        "rating": "rating",
        **dict(zip(_SPREAD_COLUMNS, _SPREAD_COLUMNS[1:])),
    }
    agg_exprs = [
        f"max(if(is_own, {source}, NULL)) AS {name}"
        for name, source in source_columns.items()
    ]
    agg_exprs += [
        f"sum(if(is_own, 0, games * {_SPREAD_COLUMNS[-1]})) / max(if(is_own, diagonal, NULL)) AS {_SPREAD_COLUMNS[-1]}"
    ]
    teams = teams.withColumns(
        dict.fromkeys(_SPREAD_COLUMNS, F.col("residual") / F.col("diagonal"))
    )
    for _ in range(_STEPS_PER_QUERY):
        contributions = matchups.join(teams.hint("shuffle_hash"), TEAM_KEY)
        teams = contributions.groupBy(
            "season", F.col("receiver").alias("team_code")
        ).agg(*map(F.expr, agg_exprs))
    return teams


def _update_ratings(teams: DataFrame) -> DataFrame:
    """Update the ratings and residuals with the combination of basis vectors that minimises the error."""
    basis_pairs = [
        (_SPREAD_COLUMNS[order // 2], _SPREAD_COLUMNS[(order + 1) // 2])
        for order in range(2 * _STEPS_PER_QUERY)
    ]
    inner_products = teams.selectExpr(
        *(
            f"zeroifnull(sum({left} * diagonal * {right}))"
            for left, right in basis_pairs
        )
    )
    moments = np.array(inner_products.first())
    orders = np.add.outer(*[np.arange(_STEPS_PER_QUERY)] * 2)
    gram_matrix = moments[orders] - moments[orders + 1]
    scales = np.sqrt(np.maximum(np.diag(gram_matrix), 1e-20 * moments[0] + 1e-300))
    # Truncate small singular values: nearly dependent basis vectors would get huge weights that cancel out.
    solution = np.linalg.lstsq(
        gram_matrix / np.outer(scales, scales),
        moments[:_STEPS_PER_QUERY] / scales,
        rcond=1e-12,
    )
    weights = (solution[0] / scales).tolist()

    def weighted_sum_sql(columns: list[str]) -> str:
        return f"({' + '.join(f'{weight!r}D * {name}' for weight, name in zip(weights, columns))})"

    residual_expr = f"diagonal * ({_SPREAD_COLUMNS[0]} - {weighted_sum_sql(_SPREAD_COLUMNS)} + {weighted_sum_sql(_SPREAD_COLUMNS[1:])}) AS residual"
    return teams.selectExpr(
        *TEAM_KEY,
        "diagonal",
        f"rating + {weighted_sum_sql(_SPREAD_COLUMNS)} AS rating",
        residual_expr,
    )
