from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyline.scratch import create_small_df
from tallyline.sources.stored import BucketedTable, StoredTable, publish
from tests.stopping import Stopped, stop_at_commit
from tests.support import collect_sorted_rows

SCHEMA = "season int, points bigint"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id bigint")
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0,), (1,)]


def test_replace_deletes_only_files_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish(spark.range(1).coalesce(1), tmp_path)
    table = StoredTable(spark, tmp_path, "id bigint")
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows).coalesce(1))
    assert table.read().count() == 4 and (tmp_path / "notes.txt").exists()
    (archived_file,) = (tmp_path / "_replaced").rglob("part-*")
    assert spark.read.parquet(str(archived_file)).count() == 1


def test_season_partitions_are_overwritten_independently(spark, tmp_path):
    table = StoredTable(spark, tmp_path, SCHEMA, divided_by="season")
    table.replace(create_small_df(spark, [(2020, 1), (2021, 1), (2022, 1)], SCHEMA))
    table.replace(create_small_df(spark, [(2021, 2), (2023, 2)], SCHEMA), [2022])
    assert collect_sorted_rows(table.read()) == [(2020, 1), (2021, 2), (2023, 2)]
    assert collect_sorted_rows(table.read([2022])) == []
    assert all("season=2021" in file for file in table.read([2021]).inputFiles())


def test_merge_applies_exactly_once_after_failure_at_any_commit(spark, tmp_path):
    def open_table(num_buckets: int) -> BucketedTable:
        return BucketedTable(spark, tmp_path, SCHEMA, F.col("season"), num_buckets)

    def sum_points(df):
        return df.groupBy("season").agg(F.sum("points").alias("points"))

    batch_df = create_small_df(spark, [(2020, 1), (2021, 1)], SCHEMA)
    open_table(1).merge(batch_df, sum_points, 0)
    for batch_id in count(1):
        try:
            with stop_at_commit(batch_id, ending=""):
                open_table(5).merge(batch_df, sum_points, batch_id)
            break
        except Stopped:
            open_table(5).merge(batch_df, sum_points, batch_id)
    assert batch_id > 6
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (2020, batch_id + 1, 0),
        (2021, batch_id + 1, 0),
    ]
