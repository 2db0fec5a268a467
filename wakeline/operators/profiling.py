"""Data profiling for flat tables. Run it on raw data, since cleaning hides the issues it measures.

Metrics for multiple columns share one aggregation, so each profile scans its table once.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.csv_text import DECIMAL_PATTERN, INTEGER_PATTERN
from wakeline.functions.text import quote_value
from wakeline.operators.sequences import with_rank

PREVIEW_ROWS = 5


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `column_count`."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def declared_types(df: DataFrame) -> DataFrame:
    """Return the position, name and Spark type of each column."""
    columns = [
        (column_no, name, spark_type)
        for column_no, (name, spark_type) in enumerate(df.dtypes, start=1)
    ]
    return df.sparkSession.createDataFrame(
        columns, "column_no int, column_name string, column_type string"
    )


def infer_column_types(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Infer the type of each string column from all its values, grouped by the `per` columns.

    As in pandas, an integer column with missing values is inferred as `double`.
    """
    columns = [name for name in df.columns if name not in per]
    category_sql = f"""CASE
        WHEN _value IS NULL THEN 'missing'
        WHEN _value RLIKE r'{INTEGER_PATTERN}' THEN 'integer'
        WHEN _value RLIKE r'{DECIMAL_PATTERN}' THEN 'decimal'
        ELSE 'text'
    END"""
    categories = ("missing", "integer", "decimal", "text")
    counts = (
        df.select(
            *per,
            F.posexplode(F.array(*map(_quoted_col, columns))).alias("_place", "_value"),
        )
        .groupBy(*per, "_place", F.expr(category_sql).alias("_kind"))
        .agg(F.count("*").alias("_values"))
        .groupBy(
            *per,
            F.expr("_place + 1 AS column_no"),
            F.get(F.lit(columns), "_place").alias("column_name"),
        )
        .agg(
            *(
                F.expr(f"sum(if(_kind = '{name}', _values, 0)) AS {name}_count")
                for name in categories
            )
        )
    )
    inferred_type_sql = """CASE
        WHEN text_count > 0 THEN 'string'
        WHEN missing_count + decimal_count = 0 THEN 'bigint'
        ELSE 'double'
    END"""
    return counts.selectExpr("*", f"{inferred_type_sql} AS inferred_type")


def preview(
    df: DataFrame, order_by: Sequence[str] | None = None, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows sorted by `order_by` (default: all columns), as DataFrames have no inherent order."""
    return df.orderBy(
        *(_quoted_col(name).asc_nulls_last() for name in order_by or df.columns)
    ).limit(rows)


def null_counts(df: DataFrame) -> DataFrame:
    """Return the `null_count` of every column, including columns with no nulls."""
    return _count_nulls_per_column(df).select("column_name", "null_count")


def null_rates(df: DataFrame) -> DataFrame:
    """Return `null_count` and `null_pct` for each column that contains nulls."""
    counts = _count_nulls_per_column(df).where("null_count > 0")
    return counts.selectExpr(
        "column_name", "null_count", "100 * null_count / row_count AS null_pct"
    )


def sentinel_counts(df: DataFrame, sentinels: Mapping[str, float | str]) -> DataFrame:
    """Count exact matches of each given column's sentinel value for "unavailable"."""
    metrics = {
        name: {"sentinel_count": count_equal_sql(value)}
        for name, value in sentinels.items()
    }
    return aggregate_per_column(df, metrics).select("column_name", "sentinel_count")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a single row counting full-row `duplicates`, excluding first occurrences. Nulls compare as equal."""
    return _count_row_copies(df).selectExpr(
        "coalesce(sum(_copies - 1), 0) AS duplicates"
    )


def table_profile(
    df: DataFrame, sentinels: Mapping[str, float | str] | None = None
) -> DataFrame:
    """Profile shape, nulls, sentinels and duplicates as rows of `measure`, `column_name`, `n` and, for nulls, `pct`."""
    sentinels = sentinels or {}

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, _copies, 0)), 0)"

    metrics = {
        name: {
            "all_rows": build_count_sql("true"),
            "nulls": build_count_sql("{} IS NULL"),
            "sentinel": (
                build_count_sql(f"{{}} = {_sql_literal(sentinels[name])}")
                if name in sentinels
                else "bigint(NULL)"
            ),
        }
        for name in df.columns
    }
    profile = aggregate_per_column(_count_row_copies(df), metrics).selectExpr(
        f"""stack(5,
            'rows', '*', if(column_no = 1, all_rows, NULL), double(NULL),
            'columns', '*', if(column_no = 1, {len(df.columns)}L, NULL), double(NULL),
            'duplicates', '*', if(column_no = 1, all_rows - row_count, NULL), double(NULL),
            'sentinel', column_name, sentinel, double(NULL),
            'nulls', column_name, nullif(nulls, 0), try_divide(100 * nulls, all_rows)
        ) AS (measure, column_name, n, pct)"""
    )
    return profile.where("n IS NOT NULL")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the count (`n`) of each distinct value in a column, including null."""
    return df.groupBy(_quoted_col(column)).agg(F.count("*").alias("n"))


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, with type and count, ranked by descending frequency."""
    counts = (
        unpivot_columns(df, columns)
        .groupBy("column_name", "column_type", "value_text")
        .agg(F.count("*").alias("n"))
    )
    sort_keys = [-F.col("n"), F.col("value_text").isNull(), F.col("value_text")]
    return with_rank(counts, "value_rank", sort_keys, within="column_name").selectExpr(
        "column_name",
        "value_rank",
        "value_text",
        "if(value_text IS NULL, 'null', column_type) AS value_type",
        "n",
    )


def value_type_counts(df: DataFrame, column: str) -> DataFrame:
    """Count a column's values by type, treating null as a separate type."""
    value_type = F.when(_quoted_col(column).isNull(), "null").otherwise(
        F.typeof(_quoted_col(column))
    )
    return df.groupBy(value_type.alias("value_type")).agg(F.count("*").alias("n"))


def null_or_empty_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null or an empty string. Whitespace-only values do not match."""
    return df.where(_quoted_col(column).isNull() | (_quoted_col(column) == ""))


def out_of_domain_rows(
    df: DataFrame, column: str, allowed_values: Collection[str]
) -> DataFrame:
    """Return rows where `column` is null or does not exactly match an allowed value."""
    return df.where(_is_out_of_domain(column, allowed_values))


def domain_check(
    df: DataFrame, column: str, allowed_values: Collection[str]
) -> DataFrame:
    """Return a single row with the number of out-of-domain values and whether all values are allowed."""
    unknown_count = F.count_if(_is_out_of_domain(column, allowed_values))
    return df.agg(
        unknown_count.alias("unknown_count"),
        (unknown_count == 0).alias("all_recognised"),
    )


def unknown_value_counts(
    df: DataFrame, column: str, allowed_values: Collection[str]
) -> DataFrame:
    """Count each out-of-domain value, showing it quoted and in hexadecimal to make whitespace visible."""
    counts = value_counts(out_of_domain_rows(df, column, allowed_values), column)
    return counts.select(
        quote_value(_quoted_col(column)).alias("shown_as"),
        F.hex(_quoted_col(column)).alias("value_hex"),
        "n",
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into rows of `column_name`, `column_type` and `value_text`."""
    dtypes = dict(df.dtypes)
    values = ", ".join(
        f"{_sql_literal(name)}, '{dtypes[name]}', string({_quote_identifier(name)})"
        for name in columns
    )
    return df.selectExpr(
        f"stack({len(columns)}, {values}) AS (column_name, column_type, value_text)"
    )


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]], per: Sequence[str] = ()
) -> DataFrame:
    """Evaluate named SQL aggregates for each column in one pass, using `{}` as the column placeholder.

    Returns one row per `per` group and column, with `column_no`, `column_name`, `row_count` and the metrics.
    """
    struct_exprs = []
    for column_no, (name, aggregates) in enumerate(metrics.items(), start=1):
        fields = ", ".join(
            f"{sql.replace('{}', _quote_identifier(name), 1)} AS {alias}"
            for alias, sql in aggregates.items()
        )
        struct_exprs.append(
            f"struct({column_no} AS column_no, {_sql_literal(name)} AS column_name, {fields})"
        )
    aggregated = df.groupBy(*per).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"array({', '.join(struct_exprs)}) AS _columns"),
    )
    return aggregated.selectExpr(*per, "row_count", "inline(_columns)")


def count_equal_sql(value: float | str) -> str:
    """Return a SQL template for `aggregate_per_column` that counts exact matches of `value`."""
    return f"count_if({{}} = {_sql_literal(value)})"


def _count_row_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(_quote_identifier, df.columns)).agg(
        F.count("*").alias("_copies")
    )


def _count_nulls_per_column(df: DataFrame) -> DataFrame:
    return aggregate_per_column(
        df, dict.fromkeys(df.columns, {"null_count": "count_if({} IS NULL)"})
    )


def _is_out_of_domain(column: str, allowed_values: Collection[str]) -> Column:
    return _quoted_col(column).isNull() | ~_quoted_col(column).isin(*allowed_values)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quoted_col(name: str) -> Column:
    return F.col(_quote_identifier(name))


def _sql_literal(value: float | str) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}D"
