"""Mix sources to target weights by Poisson resampling, using only built-in Spark SQL functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import text_or_empty
from tallyline.operators.lookup import Lookup
from tallyline.scratch import materialize


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the `size` in characters, target `share` of the mix and sampling `rate` for each `source`.

    Shares are proportional to `weights`, where unlisted sources get 0 and the key None refers to the null source.
    Without weights they are proportional to size raised to `exponent`, which upsamples small sources. A source with
    no text gets a share of 0. The mix is `epochs` times as large as the input.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        source_weights = {
            source: float(value)
            for source, value in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(source_weights)), F.lit(list(source_weights.values()))
        ).cast("map<string, double>")
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, "source")
        )
    sizes_df = docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty())).alias("size")
    )
    weighted_df = materialize(
        sizes_df.withColumn("weight", F.zeroifnull(F.when(F.col("size") > 0, weight)))
    )
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    # Round the total so that floating-point summation order does not affect the rates.
    share = F.col("weight") / float(f"{total_weight or 1:.10g}")
    rate = F.zeroifnull(F.try_divide(share * float(epochs * (total_size or 0)), "size"))
    return weighted_df.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row a Poisson-distributed number of times, with its source's rate as the mean, and shuffle the copies.

    See `compute_sampling_rates` for the parameters. Input columns are preserved; `rate`, `copy` (1-based) and
    `shuffle_key` are added or overwritten, and rows are sorted by `shuffle_key`. Counts and keys derive from a hash of
    the seed, `doc_id` and `text`, so the result is deterministic across partitionings and retries, and duplicate rows
    get the same number of copies. Null is treated as its own source, and rows with a null id or text are sampled normally.
    """
    join_key, hash_col = (
        "_" * (extra + max(map(len, docs.columns))) for extra in (1, 2)
    )
    # Wrap the join key in a struct, which is never null, so the null source also matches its rate.
    rates_df = compute_sampling_rates(docs, weights, exponent, epochs).select(
        F.struct("source").alias(join_key), "rate"
    )
    keyed_df = docs.drop("rate", "copy", "shuffle_key").withColumn(
        join_key, F.struct("source")
    )
    joined_df = (
        Lookup(rates_df.filter("rate > 0"), [join_key]).join_to(keyed_df).drop(join_key)
    )
    hashed_df = joined_df.withColumn(
        hash_col, F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    uniform = (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52
    exploded_df = hashed_df.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(0), poisson_quantile(uniform, F.col("rate")))),
    )
    copies_df = exploded_df.filter("copy > 0").withColumn(
        "shuffle_key", F.xxhash64(hash_col, "copy")
    )
    return copies_df.drop(hash_col).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`. `mean` must be positive.

    The probability mass is tracked in log space, since P(X = 0) underflows for a mean above 745. The tail beyond the
    last count evaluated has a probability below 2**-53.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cumulative = acc.cumulative + F.exp(acc.log_mass)
        return F.struct(
            (acc.log_mass + F.log(mean / (count + 1))).alias("log_mass"),
            cumulative.alias("cumulative"),
            (acc.passed + (cumulative < probability).cast("int")).alias("passed"),
        )

    counts = F.sequence(F.lit(0), (mean + 9 * F.sqrt(mean) + 12).cast("int"))
    initial = F.struct(
        (-mean).alias("log_mass"),
        F.lit(0.0).alias("cumulative"),
        F.lit(0).alias("passed"),
    )
    return F.aggregate(counts, initial, accumulate_cdf, lambda acc: acc.passed)
