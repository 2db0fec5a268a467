"""Test data profiling against pandas, including empty tables and unusual column names."""

import pandas as pd

from tests.support import make_df, collect_rows
from wakeline.operators import profiling
from wakeline.plans.inspection import profile_port_list
from wakeline.schemas import HARBOR_SIZES


def test_ping_profile_matches_pandas(spark, tiny_dir):
    path = f"{tiny_dir}/ais_pings.parquet"
    df = spark.read.parquet(path)
    pdf = pd.read_parquet(path)
    assert collect_rows(profiling.table_shape(df)) == [pdf.shape]
    assert dict(collect_rows(profiling.null_counts(df))) == pdf.isna().sum().to_dict()
    assert collect_rows(profiling.duplicate_count(df)) == [
        (len(pdf) - len(pdf.drop_duplicates()),)
    ]
    assert (
        dict(collect_rows(profiling.value_counts(df, "imo")))
        == pdf["imo"].value_counts(dropna=False).to_dict()
    )


def test_empty_table_has_zero_counts_and_no_rates(spark):
    empty_df = make_df(spark, [], "speed double, name string")
    assert collect_rows(profiling.null_rates(empty_df)) == []
    assert collect_rows(profiling.table_profile(empty_df, {"speed": 102.3})) == [
        ("columns", "*", 2, None),
        ("duplicates", "*", 0, None),
        ("rows", "*", 0, None),
        ("sentinel", "speed", 0, None),
    ]


def test_counts_duplicates_with_nulls_and_special_column_names(spark):
    df = make_df(spark, [(1, None)] * 3 + [(1, "x")], "a int, b string").toDF(
        "count", "it's {a.b} `c`"
    )
    profile_df = profiling.table_profile(df, {df.columns[1]: "x"})
    assert collect_rows(
        profile_df.where("column_name != '*' OR measure = 'duplicates'")
    ) == [
        ("duplicates", "*", 2, None),
        ("nulls", df.columns[1], 3, 75.0),
        ("sentinel", df.columns[1], 1, None),
    ]
    assert collect_rows(profiling.declared_types(df), "column_no", "column_type") == [
        (1, "int"),
        (2, "string"),
    ]


def test_whitespace_is_out_of_domain_but_not_null_or_empty(spark):
    sizes_df = make_df(
        spark, [(size,) for size in (None, "", " ", "large", "Large")], "size string"
    )
    assert collect_rows(profiling.null_or_empty_rows(sizes_df, "size")) == [
        ("",),
        (None,),
    ]
    assert collect_rows(
        profiling.out_of_domain_rows(sizes_df, "size", HARBOR_SIZES)
    ) == [("",), (" ",), ("large",), (None,)]
    assert collect_rows(profiling.domain_check(sizes_df, "size", HARBOR_SIZES)) == [
        (4, False)
    ]
    assert ("' '", "20", 1) in collect_rows(
        profiling.unknown_value_counts(sizes_df, "size", HARBOR_SIZES)
    )


def test_inferred_types_match_pandas(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text("whole,holey,decimal,text,empty\n1,1,1,1,\n-2,,2.5,x,\n")
    spark_type_by_dtype = {"int64": "bigint", "float64": "double", "object": "string"}
    inferred_df = profiling.infer_column_types(spark.read.csv(str(path), header=True))
    assert dict(collect_rows(inferred_df, "column_name", "inferred_type")) == {
        name: spark_type_by_dtype[str(dtype)]
        for name, dtype in pd.read_csv(path).dtypes.items()
    }


def test_profile_port_list(spark, tmp_path):
    path = tmp_path / "ports.csv"
    path.write_text(
        "Main Port Name,Latitude,Longitude,Harbor Size\nA,1,2,Large\nA,1,2,Large\nB,3,4, \nC,5,6,\n"
    )
    report = profile_port_list(spark, str(path))
    assert report.first_rows.count() == 4
    assert collect_rows(report.profile) == [
        ("columns", "*", 4, None),
        ("duplicates", "*", 1, None),
        ("harbor_size", "' '", 1, None),
        ("harbor_size", "'Large'", 2, None),
        ("harbor_size", "nan", 1, None),
        ("nulls", "harbor_size", 1, 25.0),
        ("rows", "*", 4, None),
        ("unknown_size", "' '", 1, None),
        ("unknown_size", "nan", 1, None),
        ("unknown_total", "*", 2, None),
    ]
