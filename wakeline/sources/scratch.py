"""Working storage that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that lives until the enclosing `scratch_scope`, or the application, exits."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), prefix)
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(rows: DataFrame, max_rows_per_file: int = 0) -> DataFrame:
    """Materialise a DataFrame as Parquet in scratch storage and read it back.

    Useful when several downstream steps read it: they get column pruning, filter pushdown and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    rows.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
