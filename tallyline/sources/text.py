"""Read plain text files as rows with source file metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.history import with_history
from tallyline.operators.lookup import Lookup
from tallyline.scratch import materialize


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read every line from a file, directory or glob pattern into `file` and `line_text` columns.

    `numbered` adds `line_no`, starting at 1 in each file. Large files are still read in parallel: lines are numbered
    within each input split, then offset by the line count of the preceding splits.
    """
    text_df = spark.read.text(str(path), recursiveFileLookup=True)
    columns = [
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line_text"),
    ]
    if not numbered:
        return text_df.select(*columns)

    # Materialize this read, because another one might produce different input splits.
    position_columns = [
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("id"),
    ]
    lines_df = materialize(text_df.select(*columns, *position_columns))
    split_keys = ["file", "file_block_start"]
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("id").alias("first_id")
    )
    offsets_df = with_history(
        split_stats_df, ["file"], ["file_block_start"], sums={"earlier": F.col("lines")}
    )
    joined_df = Lookup(offsets_df, split_keys).join_to(lines_df)
    return joined_df.selectExpr(
        "file", "int(earlier + id - first_id + 1) AS line_no", "line_text"
    )
