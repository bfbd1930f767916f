"""Video game sales jobs.

`data_dir` is either a directory of typed tables or a raw chart file or glob pattern ending in `.csv`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import sales
from tallyline.scratch import new_scratch_path
from tallyline.sources.charts import (
    check_chart_lines,
    load_chart_lines,
    load_sales,
    read_charts,
)
from tallyline.sources.stored import publish
from tallyline.sources.tables import TITLE_SALES

# Default year range for the publisher reports.
FIRST_YEAR, LAST_YEAR = 2000, 2009
_PUBLISHER_COLUMNS = ["publisher", "release_year", "eu_sales", "global_sales"]


def sales_csv_load(spark: SparkSession, charts_path: str) -> DataFrame:
    """Load CSV charts as typed rows. Unparseable fields become null and their records are retained."""
    return read_charts(spark, charts_path)


def top_publisher_yearly_sales(
    spark: SparkSession,
    charts_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute yearly EU and global totals from CSV charts for the publisher with the highest EU sales."""
    return sales.leader_yearly_totals(
        read_charts(spark, charts_path), first_year, last_year
    ).orderBy("release_year")


def sales_csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid chart records to `accepted` and invalid ones to `quarantine`, and return the invalid records.

    Both outputs are plain Parquet directories and are overwritten on rerun.
    """
    output_dir = output_dir or new_scratch_path(spark, "charts")
    is_valid = F.col("reason").isNull()
    records = check_chart_lines(load_chart_lines(spark, data_dir))
    records = records.withColumn(
        "line_text", F.when(~is_valid, F.col("line_text"))
    ).persist()
    try:
        publish(
            records.filter(is_valid).select(*TITLE_SALES.columns),
            f"{output_dir}/accepted",
        )
        rejected = records.filter(~is_valid).select(
            "file_id", "line_no", "reason", "line_text"
        )
        return publish(rejected, f"{output_dir}/quarantine")
    finally:
        records.unpersist()


def sales_cube_publish(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write a cube of each market's sales by publisher, genre, platform and year, including all subtotals."""
    records = load_sales(
        spark, data_dir, [*sales.DIMENSIONS, "title", *sales.MARKETS.values()]
    )
    return publish(
        sales.sales_cube(records), table_dir or new_scratch_path(spark, "cube")
    )


def publisher_totals(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return EU and global sales totals for each publisher, ranked by EU sales."""
    return sales.ranked_publishers(
        load_sales(spark, data_dir, _PUBLISHER_COLUMNS), first_year, last_year
    )


def genre_leader_yearly_sales(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return each genre's top publisher by EU sales, with its yearly totals in that genre."""
    records = load_sales(spark, data_dir, ["genre", *_PUBLISHER_COLUMNS])
    leaders = sales.leader_yearly_totals(
        records, first_year, last_year, within=["genre"]
    )
    return leaders.select(
        "genre", "release_year", "publisher", "eu_total", "global_total"
    )


def regional_leaders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-selling publishers per year and market."""
    return sales.market_leaders(
        load_sales(spark, data_dir, [*sales.PUBLISHER_YEAR, *sales.MARKETS.values()])
    )


def top_titles_per_genre(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each genre's best-selling titles across all platforms and years."""
    columns = ["genre", "title", "platform", "release_year", "global_sales"]
    return sales.top_titles(load_sales(spark, data_dir, columns), count)


def publisher_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's share of yearly global sales and its year-over-year sales growth."""
    return sales.market_shares(load_sales(spark, data_dir, _PUBLISHER_COLUMNS))
