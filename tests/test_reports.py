"""Tests for the combined report job and the CLI."""

import pytest

from tallyline import cli
from tallyline.plans import sales_sql, standings_sql, words_sql
from tallyline.plans.reports import all_reports_run
from tallyline.sources.tables import (
    ARTICLE_LINES,
    BUILDINGS,
    CHART_CSV_LINES,
    SHOTS,
    SchemaError,
)
from tests.support import (
    assert_matches_sql,
    read_table,
    collect_sorted_rows,
    write_lines,
)


@pytest.fixture(scope="module")
def locations(awkward_dir, tmp_path_factory) -> list[str]:
    raw_dir = tmp_path_factory.mktemp("raw")
    charts_path = write_lines(
        raw_dir / "charts", read_table(awkward_dir, CHART_CSV_LINES), "{file_id}.csv"
    )
    articles_path = write_lines(
        raw_dir / "articles",
        read_table(awkward_dir, ARTICLE_LINES),
        "{lang}/{article_id}.txt",
    )
    return [
        charts_path,
        SHOTS.path_in(awkward_dir),
        articles_path,
        BUILDINGS.path_in(awkward_dir),
    ]


def test_single_run_writes_all_four_reports(spark, awkward_dir, locations, tmp_path):
    rows = collect_sorted_rows(
        all_reports_run(spark, *locations, output_dir=str(tmp_path))
    )
    metrics = {row[:3]: row[3] for row in rows}
    report_dfs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in {row[0] for row in rows}
    }
    assert len(metrics) == len(rows) and set(report_dfs) == {
        "sales",
        "standings",
        "words",
        "cluster",
        "cluster_passes",
    }

    assert_matches_sql(
        report_dfs["sales"], awkward_dir, sales_sql.TOP_PUBLISHER_YEARLY_SALES
    )
    assert_matches_sql(
        report_dfs["standings"].filter("season = 2022"),
        awkward_dir,
        standings_sql.SEASON_REPORT,
    )
    assert_matches_sql(report_dfs["words"], awkward_dir, words_sql.WORD_REPORT)
    assert (
        metrics["cluster", "900000001A / 33720", "radius_km"]
        == report_dfs["cluster"].first().radius_km
        <= 3
    )


def test_cli_passes_season_radius_and_first_k_to_reports(spark, locations, tmp_path):
    options = "--season 2021 --radius-km 20000 --first-k 3 --seed 4 --save".split()
    cli.main(["all_reports_run", *locations, *options, str(tmp_path / "out")])
    metrics = {
        row[:3]: row[3]
        for row in collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    }
    assert {
        subject.split(" / ")[1]
        for report, subject, _ in metrics
        if report == "standings"
    } == {"2021"}
    assert metrics["cluster", "900000001A / 33720", "passes"] == 1
    assert metrics["cluster_passes", "900000001A / 1", "k"] == 3


def test_no_output_is_written_if_any_report_fails(spark, locations, tmp_path):
    charts_path, shots_path, articles_path, _ = locations
    with pytest.raises(SchemaError, match="building_id is missing"):
        all_reports_run(
            spark,
            charts_path,
            shots_path,
            articles_path,
            shots_path,
            output_dir=str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_cli_saves_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "regular_season_records",
            awkward_dir,
            "--rule",
            "gap_tolerant",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        awkward_dir,
        standings_sql.GAP_TOLERANT_STANDINGS,
    )


def test_cli_prints_result(spark, awkward_dir, capsys):
    cli.main(["season_report", awkward_dir, "--season", "2021"])
    assert "|worst_regular|2021" in capsys.readouterr().out


def test_cli_prints_help_for_every_job(capsys):
    for job in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            cli.main([job, "--help"])
        assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out
