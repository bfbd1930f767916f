"""Document table schemas and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.lookup import Lookup
from tallyline.scratch import materialize_as_table
from tallyline.sources.tables import Table, repartition_if_small

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load `doc_id`, `text` and the given additional columns from the documents table in `data_dir`."""
    return repartition_if_small(
        DOCUMENTS.load(spark, data_dir, ["doc_id", "text", *columns]), "doc_id"
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def is_held_out(folds: int = 5) -> Column:
    """Check whether a document is in the holdout fold, which must not be used for training. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `doc_id` with the given columns, for operators that use the id as a key.

    Rows with a null id are dropped. For duplicate ids, the row that sorts last by the given columns is kept.
    The duplicate check shuffles only the ids.
    """
    df = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), *columns
    )
    if not df.groupBy("doc_id").count().filter("count > 1").count():
        return df
    deduplicated = df.groupBy("doc_id").agg(F.max(F.struct(*columns)).alias("row"))
    return materialize_as_table(deduplicated.select("doc_id", "row.*"))


def filter_by_ids(
    docs: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose `doc_id` is in `ids_df`, or drop them with `left_anti`.

    The texts are not shuffled when the set of ids is small.
    """
    return Lookup(ids_df.select("doc_id"), ["doc_id"]).join_to(docs, how)


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, overwriting existing columns with the same names."""
    temp_column = "_" * (1 + max(map(len, df.columns)))
    unpacked = {name: F.col(temp_column)[name] for name in fields}
    return df.withColumn(temp_column, struct).withColumns(unpacked).drop(temp_column)
