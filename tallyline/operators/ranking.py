"""Group leaders, top-N selection and full rankings with deterministic tie handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import optimization_barrier


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, or overall if `keys` is empty, with the row number in `place`.

    Spark keeps only `n` rows per group in each task before the shuffle.
    """
    if not keys:
        # Add a constant partition key to the few remaining rows to avoid Spark's unpartitioned window warning.
        top_df = (
            df.orderBy(*order_by)
            .limit(n)
            .withColumn("_all", optimization_barrier(F.lit(0)))
        )
        return top_n_per_group(top_df, ["_all"], order_by, n).drop("_all")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def best_per_group(df: DataFrame, keys: Sequence[str], metric_col: str) -> DataFrame:
    """Return the rows with the highest `metric_col` in each group, including ties."""
    return _filter_top_ranked(df, keys, F.desc_nulls_last(metric_col))


def worst_per_group(df: DataFrame, keys: Sequence[str], metric_col: str) -> DataFrame:
    """Return the rows with the lowest `metric_col` in each group, including ties."""
    return _filter_top_ranked(df, keys, F.asc_nulls_last(metric_col))


def _filter_top_ranked(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    # Unlike a comparison with a windowed maximum, a filter on the rank is also applied before the shuffle.
    ranked_df = df.withColumn(
        "_rank", F.rank().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def with_rank(
    df: DataFrame, keys: Sequence[str], metric_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's rank within its group by `metric_cols` descending, nulls last. Ties behave as in SQL RANK.

    Only distinct metric combinations are sorted, never the rows themselves. The metrics should be counts or rounded
    sums, which have low cardinality at any row count: n distinct totals in cents sum to at least about n^2 / 2.
    """
    sort_exprs = [
        expr
        for metric_col in metric_cols
        for expr in (F.isnull(metric_col), -F.coalesce(metric_col, F.lit(0)))
    ]
    keyed_df = df.withColumns(
        {"_group": F.struct(F.lit(0), *keys), "_standing": F.struct(*sort_exprs)}
    )
    tie_counts = keyed_df.groupBy("_group", "_standing").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_standing")
    )
    ranks = tie_counts.select(
        "_group", "_standing", (cumulative_count - F.col("count") + 1).alias(output_col)
    )
    return keyed_df.join(ranks, ["_group", "_standing"]).drop("_group", "_standing")
