import csv
import io
from types import SimpleNamespace

import pytest

from tallyline.scratch import Scratch, new_scratch_path, get_scratch_dir
from tallyline.session import overridden
from tallyline.sources.articles import read_articles
from tallyline.sources.files import Location
from tallyline.sources.tables import CHART_CSV_LINES, SHOTS, SchemaError
from tallyline.sources.text import read_lines
from tests.support import collect_sorted_rows

HEADER = "any,names,will,do"


def test_schema_error_lists_every_invalid_column(spark, tmp_path):
    spark.sql("SELECT '2020' AS season, 1L AS game_time, 1L AS game_id").write.parquet(
        str(tmp_path / "shots")
    )
    with pytest.raises(
        SchemaError,
        match="season is string, not int; team is missing; game_time is bigint, not int",
    ):
        SHOTS.read(
            spark, tmp_path / "shots", ["season", "game_id", "team", "game_time"]
        )


def test_raw_export_columns_are_renamed_and_upcast(spark, tmp_path):
    spark.sql(
        "SELECT 7 AS game_id, 'GOAL' AS event, 12 AS time, 0.5 AS extra"
    ).write.parquet(str(tmp_path / "shots"))
    shots_df = SHOTS.read(
        spark, tmp_path / "shots", ["game_id", "shot_event", "game_time"]
    )
    assert shots_df.dtypes == [
        ("game_id", "bigint"),
        ("shot_event", "string"),
        ("game_time", "int"),
    ]
    assert collect_sorted_rows(shots_df) == [(7, "GOAL", 12)]


def test_table_loads_from_direct_path_or_data_dir(spark, sample_dir):
    assert (
        SHOTS.load(spark, f"{sample_dir}/shots.parquet").inputFiles()
        == SHOTS.load(spark, sample_dir).inputFiles()
    )


def test_missing_language_directory_yields_no_lines(spark, tmp_path):
    (tmp_path / "fi" / "2024").mkdir(parents=True)
    (tmp_path / "fi" / "2024" / "talo.txt").write_text("iso talo\n\n")
    assert collect_sorted_rows(read_articles(spark, tmp_path)) == [
        ("fi", ""),
        ("fi", "iso talo"),
    ]
    with pytest.raises(FileNotFoundError):
        read_articles(spark, tmp_path / "misspelt")


def test_line_numbers_continue_across_file_splits(spark, tmp_path, as_if_huge):
    line_counts = {"large.txt": 700, "small.txt": 3}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {i + 1}\n" for i in range(line_count))
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = collect_sorted_rows(read_lines(spark, tmp_path, numbered=True))
    assert len(lines) == sum(line_counts.values())
    assert all(
        f"{file} {line_no}".endswith(f"/{text}") for file, line_no, text in lines
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_deletes_intermediate_tables_on_exit_and_retains_results(spark):
    with Scratch(spark) as scratch:
        intermediate_df = scratch.store(spark.range(3))
        result_df = scratch.keep(intermediate_df.filter("id > 0"))
    assert collect_sorted_rows(result_df) == [(1,), (2,)]
    assert not any(
        Location(spark, file).exists() for file in intermediate_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
