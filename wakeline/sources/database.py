"""Export results to a relational database."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wakeline.sources.scratch import stage


def insert_new_rows(
    rows: DataFrame,
    key: Sequence[str],
    options: Mapping[str, str],
    source_format: str = "jdbc",
) -> None:
    """Insert the rows whose key is not in the target table. Reruns are idempotent, even after an interruption.

    `options` are passed to the Spark data source (for JDBC: `url`, `dbtable` and credentials). The table is created if
    it does not exist. Existing rows are never updated or deleted.
    """

    def append_to_target(df: DataFrame) -> None:
        df.write.format(source_format).options(**options).mode("append").save()

    append_to_target(rows.filter("false"))
    existing_keys = (
        rows.sparkSession.read.format(source_format)
        .options(**options)
        .load()
        .select(*key)
    )
    append_to_target(
        stage(rows.join(existing_keys, list(key), "left_anti").select(*rows.columns))
    )
