"""Physical plan checks that guard against performance regressions on large inputs."""

import re

import pytest

from tallyline.plans import buildings, games, sales, shots, standings, words
from tallyline.session import overridden
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield lambda job: get_physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        sales.genre_leader_yearly_sales,
        games.games_running_score,
        games.game_result_disagreements,
        games.goalless_games,
        games.comeback_wins,
        standings.season_report,
        shots.team_shooting,
        shots.shot_anomalies_per_game,
        words.word_counts_strict,
        words.corpus_totals,
        words.article_word_stats,
    ],
)
def test_single_scan_is_hash_aggregated_before_any_sort_or_shuffle(plan_of, job):
    plan = plan_of(job)
    operators = re.findall(r"\b(FileScan|HashAggregate|Sort|Exchange)\b", plan)
    assert operators.count("FileScan") == 1 and operators[-2:] == [
        "HashAggregate",
        "FileScan",
    ]
    assert not re.search("Join|Python|Pandas", plan)


@pytest.mark.parametrize(
    "job, pushed",
    [
        (standings.season_report, "EqualTo(season,2022)"),
        (sales.genre_leader_yearly_sales, "LessThanOrEqual(release_year,2009)"),
        (shots.approx_goal_time_quantiles, "EqualTo(shot_event,GOAL)"),
        (words.top_words, "EqualTo(lang,en)"),
        (buildings.buildings_load, "LessThanOrEqual(latitude_wgs84,90.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job).partition("PushedFilters")[2]


def test_unused_columns_are_pruned(plan_of):
    read_schema = plan_of(games.games_goal_count).partition("ReadSchema")[2]
    assert "shot_event" in read_schema and not re.search(
        "shot_id|shot_type|team_goals", read_schema
    )


@pytest.mark.parametrize(
    "job",
    [
        standings.best_playoff_teams,
        sales.regional_leaders_by_year,
        sales.top_titles_per_genre,
        words.top_words_per_length,
    ],
)
def test_top_n_applies_partial_window_group_limit_before_shuffle(plan_of, job):
    assert re.search("WindowGroupLimit .* Partial", plan_of(job))


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (words.clean_words, 0),
        (buildings.distance_to_anchor, 0),
        (buildings.building_clusters, 0),
        (buildings.postal_area_radii, 1),
        (words.word_counts_by_rules, 1),
        (shots.running_score_rebuild, 1),
        (shots.missing_goal_gaps, 1),
    ],
)
def test_number_of_shuffles(plan_of, job, shuffles):
    assert len(re.findall(r"\bExchange\b", plan_of(job))) == shuffles


def test_short_key_list_is_semi_joined_before_aggregation(plan_of):
    plan = plan_of(games.games_at_keys)
    assert plan.rindex("partial_max") < plan.index("LeftSemi")
