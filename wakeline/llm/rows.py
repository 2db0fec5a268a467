"""Helpers for building row keys and joining per-row results back to the input DataFrame."""

from collections.abc import Callable
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1
KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def sortable_doc_id() -> Column:
    """Return `doc_id` as a long, replacing nulls with `MAX_ID` so that they sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def row_key() -> Column:
    """Return a key that sorts by `doc_id` and is shared only by rows with the same id and text."""
    return F.struct(
        sortable_doc_id().alias("id"), F.xxhash64("text").alias("text_hash")
    ).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc_id`, `text` and `key` of each row."""
    return docs.select("doc_id", "text", row_key().alias("key"))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_column_names(df: DataFrame, n: int) -> list[str]:
    """Generate `n` temporary column names that do not collide with the columns of `df`."""
    existing = {name.lower() for name in df.columns}
    return list(
        islice((name for i in count() if (name := f"_work_{i}") not in existing), n)
    )


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    [name] = unused_column_names(df, 1)
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def join_row_results(
    df: DataFrame,
    results: DataFrame,
    build_output: Callable[[Column], Column],
    key: Column | None = None,
) -> DataFrame:
    """Left join `df` to `results` on `key` (`row_key` by default). `results` must have at most one row per key.

    `build_output` receives the matching row as a struct, or null if there is none. The fields of the struct it returns
    are added with `add_struct_fields`.
    """
    key_name, match_name = unused_column_names(df, 2)
    # AQE only splits a skewed key if both join sides come directly from a shuffle. A generated key forces that shuffle
    # for results that were just aggregated. Unlike with `joins.lookup`, `df` can still reuse an earlier shuffle.
    generated_key = F.explode(F.array("key")).alias(key_name)
    packed = results.select(
        generated_key, F.struct(*results.drop("key").columns).alias(match_name)
    )
    joined = df.withColumn(key_name, row_key() if key is None else key).join(
        packed, key_name, "left"
    )
    return add_struct_fields(joined, build_output(F.col(match_name))).drop(
        key_name, match_name
    )
