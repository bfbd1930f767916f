"""Check that every job with a SQL equivalent returns the same columns and rows as DuckDB."""

import pytest
from pyspark.sql import functions as F

from tallyline.plans import (
    buildings,
    buildings_sql,
    games,
    games_sql,
    sales,
    sales_sql,
    shots,
    shots_sql,
    standings,
    standings_sql,
    warehouse,
    warehouse_sql,
    words,
    words_sql,
)
from tallyline.session import overridden
from tallyline.sources import tables
from tests.support import assert_matches_sql, read_table, write_lines, write_table

SQL_BY_JOB = {
    sales.sales_csv_rejects: sales_sql.REJECTED_CHART_RECORDS,
    sales.publisher_totals: sales_sql.PUBLISHER_TOTALS,
    sales.regional_leaders_by_year: sales_sql.REGIONAL_LEADERS_BY_YEAR,
    sales.genre_leader_yearly_sales: sales_sql.GENRE_LEADER_YEARLY_SALES,
    sales.top_titles_per_genre: sales_sql.TOP_TITLES_PER_GENRE,
    sales.publisher_market_share: sales_sql.PUBLISHER_MARKET_SHARE,
    sales.sales_cube_publish: sales_sql.SALES_CUBE,
    games.shots_load: games_sql.SHOT_COLUMNS,
    games.games_running_score: games_sql.GAMES_RUNNING_SCORE,
    games.games_goal_count: games_sql.GAMES_GOAL_COUNT,
    games.games_from_goal_rows: games_sql.GAMES_FROM_GOAL_ROWS,
    games.games_gap_tolerant: games_sql.GAMES_GAP_TOLERANT,
    games.game_result_disagreements: games_sql.GAME_RESULT_DISAGREEMENTS,
    games.goalless_games: games_sql.GOALLESS_GAMES,
    games.games_at_keys: games_sql.GAMES_AT_KEYS,
    games.comeback_wins: games_sql.COMEBACK_WINS,
    games.team_games: games_sql.TEAM_GAMES,
    games.team_fixtures: games_sql.TEAM_FIXTURES,
    standings.playoff_records: standings_sql.PLAYOFF_RECORDS,
    standings.best_playoff_teams: standings_sql.BEST_PLAYOFF_TEAMS,
    standings.match_points: standings_sql.MATCH_POINTS,
    standings.regular_season_records: standings_sql.REGULAR_SEASON_RECORDS,
    standings.gap_tolerant_standings: standings_sql.GAP_TOLERANT_STANDINGS,
    standings.home_away_records: standings_sql.HOME_AWAY_RECORDS,
    standings.worst_regular_teams: standings_sql.WORST_REGULAR_TEAMS,
    standings.season_report: standings_sql.SEASON_REPORT,
    standings.team_records_at_keys: standings_sql.TEAM_RECORDS_AT_KEYS,
    standings.league_table: standings_sql.LEAGUE_TABLE,
    standings.points_progression: standings_sql.POINTS_PROGRESSION,
    standings.longest_win_streaks: standings_sql.LONGEST_WIN_STREAKS,
    standings.head_to_head_records: standings_sql.HEAD_TO_HEAD_RECORDS,
    standings.season_summary: standings_sql.SEASON_SUMMARY,
    standings.award_rule_sensitivity: standings_sql.AWARDS_BY_RULE,
    shots.team_shooting: shots_sql.TEAM_SHOOTING,
    shots.shot_conversion: shots_sql.SHOT_CONVERSION,
    shots.shot_anomalies_per_game: shots_sql.SHOT_ANOMALIES_PER_GAME,
    shots.missing_goal_gaps: shots_sql.MISSING_GOAL_GAPS,
    shots.running_score_rebuild: shots_sql.RUNNING_SCORE_REBUILD,
    warehouse.season_tables_publish: warehouse_sql.SEASON_CONTROL_TOTALS,
    warehouse.late_shots_upsert: warehouse_sql.CORRECTED_SHOTS,
    warehouse.games_incremental_refresh: warehouse_sql.REFRESHED_GAMES,
    warehouse.game_result_history: warehouse_sql.GAME_RESULT_HISTORY,
    words.top_words: words_sql.TOP_ENGLISH_WORDS,
    words.top_words_of_length: words_sql.TOP_FINNISH_FIVE_LETTER_WORDS,
    words.clean_words: words_sql.CLEAN_WORDS,
    words.word_counts_strict: words_sql.WORD_COUNTS_STRICT,
    words.word_report_strict: words_sql.WORD_REPORT_STRICT,
    words.word_counts_by_rules: words_sql.WORD_COUNTS_BY_RULES,
    words.corpus_totals: words_sql.CORPUS_TOTALS,
    words.token_outcomes: words_sql.TOKEN_OUTCOMES,
    words.article_word_stats: words_sql.ARTICLE_WORD_STATS,
    words.article_keywords: words_sql.ARTICLE_KEYWORDS,
    words.top_words_per_length: words_sql.TOP_WORDS_PER_LENGTH,
    words.longest_frequent_word: words_sql.LONGEST_FREQUENT_WORD,
    words.average_word_length: words_sql.AVERAGE_WORD_LENGTH,
    words.shared_vocabulary: words_sql.SHARED_VOCABULARY,
    words.vocabulary_coverage: words_sql.VOCABULARY_COVERAGE,
    buildings.buildings_load: buildings_sql.BUILDING_POINTS,
    buildings.distance_to_anchor: buildings_sql.DISTANCE_TO_ANCHOR,
    buildings.postal_area_radii: buildings_sql.POSTAL_AREA_RADII,
    buildings.site_catchment_shares: buildings_sql.SITE_CATCHMENT_SHARES,
    buildings.postal_code_fill: buildings_sql.POSTAL_CODE_FILL,
}

SIZE_AWARE_JOBS = [
    sales.publisher_totals,
    standings.team_records_at_keys,
    standings.league_table,
    standings.points_progression,
    standings.longest_win_streaks,
    shots.missing_goal_gaps,
    shots.running_score_rebuild,
    warehouse.late_shots_upsert,
    warehouse.games_incremental_refresh,
    warehouse.game_result_history,
    words.article_keywords,
    words.vocabulary_coverage,
    buildings.postal_area_radii,
    buildings.postal_code_fill,
]
SUMMARISING_JOBS = [
    sales.sales_cube_publish,
    warehouse.season_tables_publish,
    words.word_report_strict,
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write_table(directory, table, [])
    return str(directory)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SIZE_AWARE_JOBS)
def test_large_input_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_huge, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", [*SIZE_AWARE_JOBS, *SUMMARISING_JOBS])
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [buildings.postal_area_radii, standings.league_table, sales.publisher_market_share],
)
def test_job_matches_reference_sql_with_aqe_and_ansi_disabled(spark, awkward_dir, job):
    with overridden(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.ansi.enabled": False}
    ):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])


def with_file_number(df, column: str):
    return df.withColumn(
        column, F.regexp_extract(column, r"(\d+)\.\w+$", 1).cast("long")
    )


def test_sales_jobs_match_reference_sql_on_raw_csv_files(spark, data_dir, tmp_path):
    charts_dir = write_lines(
        tmp_path, read_table(data_dir, tables.CHART_CSV_LINES), "{file_id}.csv"
    )
    assert_matches_sql(
        sales.sales_csv_load(spark, charts_dir), data_dir, sales_sql.CHART_RECORDS
    )
    assert_matches_sql(
        sales.top_publisher_yearly_sales(spark, charts_dir),
        data_dir,
        sales_sql.TOP_PUBLISHER_YEARLY_SALES,
    )
    rejected_df = with_file_number(
        sales.sales_csv_rejects(spark, f"{charts_dir}/*.csv"), "file_id"
    )
    assert_matches_sql(rejected_df, data_dir, sales_sql.REJECTED_CHART_RECORDS)
    totals_sql = (
        f"WITH title_sales AS ({sales_sql.CHART_RECORDS}) {sales_sql.PUBLISHER_TOTALS}"
    )
    assert_matches_sql(
        sales.publisher_totals(spark, f"{charts_dir}/*.csv"), data_dir, totals_sql
    )


def test_word_jobs_match_reference_sql_on_raw_article_files(spark, data_dir, tmp_path):
    articles_dir = write_lines(
        tmp_path, read_table(data_dir, tables.ARTICLE_LINES), "{lang}/{article_id}.txt"
    )
    assert_matches_sql(
        words.word_counts(spark, articles_dir), data_dir, words_sql.WORD_COUNTS
    )
    assert_matches_sql(
        words.word_report(spark, articles_dir), data_dir, words_sql.WORD_REPORT
    )
    assert_matches_sql(
        words.word_report(spark, articles_dir, strict=True),
        data_dir,
        words_sql.WORD_REPORT_STRICT,
    )
    occurrences_df = with_file_number(
        words.clean_words(spark, articles_dir), "article_id"
    )
    assert_matches_sql(occurrences_df, data_dir, words_sql.CLEAN_WORDS)
