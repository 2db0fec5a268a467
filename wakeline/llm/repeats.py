"""Salting of duplicate rows (same id and text) that tolerates heavy skew, such as one key in a third of the rows.

Duplicates have no column that could distribute them across partitions, so they are staged to files of bounded size,
which stay the same across task retries. Rows are numbered within each file, offset by the counts of preceding files.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import MIN_SLICE_ROWS
from wakeline.llm.rows import column_named, select_keyed_texts, sortable_doc_id, row_key
from wakeline.operators.joins import broadcast_if_small, lookup
from wakeline.sources.scratch import stage


def with_duplicate_salt(docs: DataFrame, salt_col: str) -> DataFrame:
    """Add `salt_col`: null for the first row of each id and text, and a distinct number for each duplicate.

    The first row is the one whose other columns, cast to a string, sort first. The result is independent of row order
    and partitioning. In the common case where all ids are unique, only `doc_id` is scanned.
    """
    duplicate_ids = stage(
        docs.groupBy(sortable_doc_id().alias("id"))
        .count()
        .filter("count > 1")
        .select("id")
    )
    null_salt = F.lit(None).cast("long").alias(salt_col)
    if not (id_count := duplicate_ids.count()):
        return docs.select("*", null_salt)
    duplicate_ids = broadcast_if_small(duplicate_ids, id_count)
    packed = docs.select(
        sortable_doc_id().alias("id"),
        row_key().alias("key"),
        F.struct(*map(column_named, docs.drop("text").columns))
        .cast("string")
        .alias("others"),
        F.struct(*map(column_named, docs.columns)).alias("row"),
    )
    staged = stage(
        packed.join(duplicate_ids, "id", "left_semi"),
        MIN_SLICE_ROWS.get(docs.sparkSession),
    )
    salted = _compute_duplicate_salts(staged).select(
        "row.*", F.col("salt").alias(salt_col)
    )
    return (
        packed.join(duplicate_ids, "id", "left_anti")
        .select("row.*", null_salt)
        .union(salted)
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return `select_keyed_texts` deduplicated by key. Only rows with duplicate ids are regrouped."""
    return select_keyed_texts(
        with_duplicate_salt(docs.select("doc_id", "text"), "salt").filter(
            "salt IS NULL"
        )
    )


def _compute_duplicate_salts(staged: DataFrame) -> DataFrame:
    df = staged.withColumn("file", F.col("_metadata.file_name"))
    group_cols = ["key", "others", "file"]
    offset = F.sum("count").over(
        Window.partitionBy("key", "others").orderBy("file")
    ) - F.col("count")
    file_offsets = df.groupBy(*group_cols).count().withColumn("before", offset)
    first_per_key = df.groupBy("key").agg(F.min("others").alias("first_others"))
    row_number = F.col("before") + F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("file")
    )
    numbered = df.join(
        lookup(file_offsets, first_per_key, ["key"]), group_cols
    ).withColumn("number", row_number)
    salt = F.when(
        F.expr("others != first_others OR number > 1"), F.xxhash64("others", "number")
    )
    return numbered.select("row", salt.alias("salt"))
