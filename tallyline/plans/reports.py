"""Build the sales, standings, word and cluster reports in a single run."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.geo import has_valid_coordinates
from tallyline.operators.anchored import find_anchored_cluster
from tallyline.operators.games import SHOT_COLUMNS, game_results
from tallyline.operators.splitting import SplitRule
from tallyline.operators.standings import compute_season_awards
from tallyline.plans import buildings, sales, standings, words
from tallyline.scratch import materialize
from tallyline.sources.stored import publish
from tallyline.sources.tables import BUILDINGS, SHOTS

# The dimension columns that identify a row in each report. All other columns are metrics.
_SUBJECT_COLUMNS = {
    "sales": ["publisher", "release_year"],
    "standings": ["award", "season", "team_code"],
    "words": ["question", "language", "place", "word"],
    "cluster": ["anchor", "postal_code"],
    "cluster_passes": ["anchor", "iteration"],
}


def all_reports_run(
    spark: SparkSession,
    charts_path: str,
    shots_path: str,
    articles_path: str,
    buildings_path: str,
    output_dir: str | None = None,
    first_year: int = sales.FIRST_YEAR,
    last_year: int = sales.LAST_YEAR,
    rule: str = standings.DEFAULT_RULE,
    strict: bool = False,
    anchor: str = buildings.ANCHOR,
    postal_code: str = buildings.POSTAL_CODE,
    season: int | None = None,
    radius_km: float = buildings.RADIUS_KM,
    first_k: int = buildings.FIRST_K,
    seed: int = buildings.SEED,
    spark_ml: bool = False,
) -> DataFrame:
    """Run all four reports concurrently and unpivot their metrics to `report`, `subject`, `measure`, `value`.

    The standings cover all seasons unless `season` is given. The cluster iteration log is included as `cluster_passes`.
    If `output_dir` is given, each report is also written there as a separate table once all have succeeded.
    """

    def build_standings_report() -> dict[str, DataFrame]:
        games = game_results(SHOTS.read(spark, shots_path, SHOT_COLUMNS), rule)
        return {
            "standings": compute_season_awards(
                games if season is None else games.filter(F.col("season") == season)
            )
        }

    def build_cluster_reports() -> dict[str, DataFrame]:
        points = BUILDINGS.read(spark, buildings_path).filter(has_valid_coordinates())
        cluster = find_anchored_cluster(
            points, anchor, SplitRule(radius_km, first_k, seed), spark_ml
        )
        anchor_col = F.lit(anchor).alias("anchor")
        postal_code_col = F.lit(postal_code).alias("postal_code")
        return {
            "cluster": cluster.share(postal_code).select(
                anchor_col, postal_code_col, "*"
            ),
            "cluster_passes": cluster.log().select(anchor_col, "*").drop("centres"),
        }

    @inheritable_thread_target(spark)
    def materialize_reports(
        builder: Callable[[], dict[str, DataFrame]],
    ) -> dict[str, DataFrame]:
        return {name: materialize(report) for name, report in builder().items()}

    builders = [
        lambda: {
            "sales": sales.top_publisher_yearly_sales(
                spark, charts_path, first_year, last_year
            )
        },
        build_standings_report,
        lambda: {"words": words.word_report(spark, articles_path, strict)},
        build_cluster_reports,
    ]
    with ThreadPoolExecutor(len(builders)) as pool:
        reports = reduce(or_, pool.map(materialize_reports, builders))
    if output_dir:
        for name, report in reports.items():
            publish(report, f"{output_dir}/{name}")
    return _unpivot_metrics(reports)


def _unpivot_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    unpivoted_reports = []
    for name, report in reports.items():
        subject = F.concat_ws(" / ", *_SUBJECT_COLUMNS[name]).alias("subject")
        metrics = [
            F.col(column).cast("double")
            for column in report.columns
            if column not in _SUBJECT_COLUMNS[name]
        ]
        wide_report = report.select(F.lit(name).alias("report"), subject, *metrics)
        unpivoted_reports.append(
            wide_report.unpivot(["report", "subject"], None, "measure", "value")
        )
    return reduce(DataFrame.unionByName, unpivoted_reports).dropna(subset=["value"])
