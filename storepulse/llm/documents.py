"""Corpus table definitions, and deduplication by ``doc_id`` for operators that compare documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string, followed by any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def row_as_struct() -> Column:
    """Pack all input columns into a ``row`` struct so their names cannot collide with an operator's columns."""
    return F.struct("*").alias("row")


def dedup_priority() -> Column:
    """Return the ``precedence`` column that :func:`deduplicate_by_id` ranks by: text byte length, then checksum."""
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return (
        F.shiftleft(F.length(text_bytes).cast("long"), 32) + F.crc32(text_bytes)
    ).alias("precedence")


def deduplicate_by_id(df: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each ``doc_id``, dropping rows with a null id."""
    window = Window.partitionBy("doc_id").orderBy(F.desc("precedence"), *tie_breakers)
    ranked = df.where(F.col("doc_id").isNotNull()).withColumn(
        "choice", F.row_number().over(window)
    )
    return ranked.where(F.col("choice") == 1).drop("choice", "precedence")
