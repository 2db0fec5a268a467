"""Tests for scratch directories and inserts into an external sink."""

from types import SimpleNamespace

import pytest

from tests.support import collect_rows
from tests.test_published import MONDAY, make_numbers_df
from wakeline.sources.database import insert_new_rows
from wakeline.sources.files import Folder
from wakeline.sources.scratch import (
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)


def test_insert_into_external_sink_skips_existing_keys(spark, tmp_path):
    sink_options = {"path": str(tmp_path / "target")}
    insert_new_rows(
        make_numbers_df(spark, (MONDAY, 1, "a")), ["key"], sink_options, "parquet"
    )
    insert_new_rows(
        make_numbers_df(spark, (MONDAY, 1, "a"), (MONDAY, 2, "b")),
        ["key"],
        sink_options,
        "parquet",
    )
    assert collect_rows(spark.read.parquet(sink_options["path"])) == [
        (MONDAY, 1, "a"),
        (MONDAY, 2, "b"),
    ]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "work")
    second_dir = create_scratch_dir(spark, "work")
    assert first_dir != second_dir
    assert get_checkpoint_dir(spark).rstrip("/") in second_dir


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    before_dir = create_scratch_dir(spark, "work")
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark, "work")
        assert Folder(spark, scoped_dir).exists()
    after_dir = create_scratch_dir(spark, "work")
    assert [
        Folder(spark, path).exists() for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
