"""Output tables stored as directories of plain files that contain only the current rows and that any tool can read.

Spark writes new rows to a staging directory, whose files or partitions are then moved into place. Replaced data is
archived under `_replaced`, which readers skip because of the leading underscore. Each table supports one writer at a
time.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.digests import rows_digest
from wakeline.sources.days import collect_distinct_days
from wakeline.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Folder, TemporaryFolder

_SWAP_DIR = "_swap"


@dataclass(frozen=True)
class ResultFolder:
    """A Spark output directory, optionally partitioned by `partition_column` (usually a date)."""

    spark: SparkSession
    path: str
    partition_column: str | None = None
    format: str = "parquet"
    schema: str | None = None
    """The read schema. If omitted, it is inferred from the data files, so at least one must exist."""
    rebalance: bool = True
    """Rebalance by partition column before writing to avoid small files. Disable if the input is already grouped."""
    options: Mapping[str, object] = field(default_factory=dict)
    """Options passed to the DataFrameWriter."""

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table, optionally pruned to `days`. Files in other partitions are not listed."""
        return self._rows(self._columns(), days)

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(
            date.fromisoformat(name.partition("=")[2]) for name in self._partitions()
        )

    def recover(self) -> None:
        """Recover from an interrupted swap: complete it if the new files were ready, otherwise roll it back."""
        swap_dir = self._folder(_SWAP_DIR)
        if swap_dir.exists():
            source_dir = self._folder(
                f"{_SWAP_DIR}/{'new' if swap_dir.holds('new') else 'old'}"
            )
            source_dir.move(source_dir.matching(self._entry_pattern()), self.path)
            self._folder().move(
                [_SWAP_DIR], f"{self.path}/_replaced/{uuid.uuid4().hex}"
            )

    def _entry_pattern(self) -> str:
        """Return the glob pattern for the files or partition directories that a write swaps."""
        return f"{self.partition_column}=*" if self.partition_column else "part-*"

    def _folder(self, name: str = "") -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _partitions(self, days: Iterable[date] | None = None) -> set[str]:
        existing = self._folder().matching(f"{self.partition_column}=*")
        return (
            existing
            if days is None
            else existing & {f"{self.partition_column}={day}" for day in days}
        )

    def _columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if self.schema
            else self.spark.read.load(self.path, self.format).schema
        )

    def _rows(
        self, schema: StructType, days: Iterable[date] | None = None
    ) -> DataFrame:
        entries = (
            self._partitions(days)
            if self.partition_column
            else self._folder().matching(self._entry_pattern())
        )
        return self._load(
            self.path, schema, [""] if entries and days is None else entries
        )

    def _load(self, path: str, schema: StructType, entries: Iterable[str]) -> DataFrame:
        if not (paths := [f"{path}/{name}" for name in sorted(entries)]):
            return create_empty_df(self.spark, schema)
        df = self.spark.read.load(
            paths,
            format=self.format,
            schema=schema,
            basePath=path,
            pathGlobFilter="part-*",
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    @contextmanager
    def _draft(self, df: DataFrame) -> Iterator[TemporaryFolder]:
        """Yield a temporary staging directory with `df` written to its `new` subdirectory."""
        self.recover()
        with TemporaryFolder(self.spark, self.path, "_draft") as staging_dir:
            should_rebalance = self.partition_column and self.rebalance
            self._write(
                df.hint("rebalance", self.partition_column) if should_rebalance else df,
                f"{staging_dir.path}/new",
            )
            yield staging_dir

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.save(path, self.format, partitionBy=self._subfolders(), **self.options)

    def _subfolders(self) -> list[str]:
        return [self.partition_column] if self.partition_column else []

    def _drafted(self, staging_dir: TemporaryFolder) -> set[str]:
        return Folder(self.spark, f"{staging_dir.path}/new").matching(
            self._entry_pattern()
        )

    def _swap(self, old_entries: set[str], staging_dir: TemporaryFolder) -> None:
        """Replace `old_entries` with the staged files or partitions."""
        if not old_entries:
            Folder(self.spark, f"{staging_dir.path}/new").move(
                self._drafted(staging_dir), self.path
            )
            return
        try:
            self._folder().move(old_entries, f"{self.path}/{_SWAP_DIR}/old")
            staging_dir.move(["new"], f"{self.path}/{_SWAP_DIR}")
        finally:
            self.recover()


class OverwriteTable(ResultFolder):
    """A table that is overwritten in full or by date partition. Unchanged partitions keep their existing files."""

    def replace(self, df: DataFrame, days: Iterable[date] | None = None) -> DataFrame:
        """Overwrite the table, or only the partitions for `days`, with `df` and return the full updated table."""
        with self._draft(df) as staging_dir:
            new_entries, old_entries = self._drafted(
                staging_dir
            ), self._folder().matching(self._entry_pattern())
            if days is not None:
                old_entries &= new_entries | self._partitions(days)
            unchanged = self._unchanged(
                f"{staging_dir.path}/new", new_entries, old_entries, df.schema
            )
            for name in new_entries & unchanged:
                staging_dir.discard(f"new/{name}")
            self._swap(old_entries - unchanged, staging_dir)
        return self._rows(df.schema)

    def read_for_update(self, days: Iterable[date] | None = None) -> DataFrame:
        """Recover any interrupted swap, then `read`. For use by the writer, which may derive new rows from the result."""
        self.recover()
        return self.read(days)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `df` on `key_columns`. A key's partition date must not change. `df` is evaluated multiple times."""
        days = (
            collect_distinct_days(df, self.partition_column)
            if self.partition_column
            else None
        )
        self.replace(
            df.unionByName(
                self.read_for_update(days).join(df, list(key_columns), "left_anti")
            ),
            days,
        )

    def versions(self) -> DataFrame:
        """Return each `day` with a `version` that changes whenever its rows change. Only file names are read."""
        if not self._partitions():
            return create_empty_df(self.spark, "day date, version string")
        files_df = self.spark.read.load(
            self.path, "binaryFile", pathGlobFilter="part-*"
        )
        file_names_df = files_df.selectExpr(
            f"date({self.partition_column}) AS day", "_metadata.file_name"
        )
        return file_names_df.groupBy("day").agg(
            rows_digest("file_name").alias("version")
        )

    def _unchanged(
        self,
        staged_path: str,
        new_entries: set[str],
        old_entries: set[str],
        schema: StructType,
    ) -> set[str]:
        """Return the files or partitions whose staged rows match the existing rows."""
        column = self.partition_column
        if column:
            new_entries = old_entries = {
                name
                for name in new_entries & old_entries
                if self._is_in_format(self._folder(name).names())
            }
        if not (new_entries and old_entries) or not (
            column or self._is_in_format(old_entries)
        ):
            return set()
        entry_name = F.expr(f"'{column}=' || {column}" if column else "''")
        staged_digests_df, existing_digests_df = (
            self._load(path, schema, entries)
            .groupBy(entry_name)
            .agg(rows_digest(*schema.names))
            for path, entries in ((staged_path, new_entries), (self.path, old_entries))
        )
        unchanged = {
            name
            for name, _ in staged_digests_df.intersect(existing_digests_df).collect()
        }
        return unchanged if column or not unchanged else new_entries | old_entries

    def _is_in_format(self, file_names: Iterable[str]) -> bool:
        return all(f".{self.format}" in name for name in file_names)


class AppendTable(ResultFolder):
    """A table that appends each batch in its own partitions. External readers see a `batch` partition column."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, overwriting any previous attempt with the same ID, and return the stored rows."""
        with self._draft(df.withColumn("batch", F.lit(batch_id))) as staging_dir:
            new_entries = self._drafted(staging_dir)
            self._swap(
                self._folder().matching(self._entry_pattern(batch_id)), staging_dir
            )
        return self._load(self.path, df.schema, new_entries)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._load(
            self.path,
            self._columns(),
            self._folder().matching(self._entry_pattern(batch_id)),
        )

    def read_before(
        self, batch_id: int, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read only the batches before `batch_id`, which is the state a retry of that batch must see."""
        return (
            self._rows(self._columns().add("batch", "long"), days)
            .filter(F.col("batch") < batch_id)
            .drop("batch")
        )

    def batches(self, day: date | str = "*") -> list[int]:
        """Return the sorted IDs of the batches that wrote rows, optionally limited to one day."""
        entries = self._folder().matching(self._entry_pattern(day=day))
        return sorted({int(name.rpartition("=")[2]) for name in entries})

    def stream(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table as a stream, optionally limited to `days`."""
        day_glob = "*" if days is None else f"{{{','.join(map(str, days))}}}"
        reader = self.spark.readStream.schema(
            self._columns().add("batch", "long")
        ).options(**NO_FILE_AGE_LIMIT_OPTIONS)
        return reader.load(
            f"{self.path}/{self._entry_pattern(day=day_glob)}",
            self.format,
            basePath=self.path,
        ).drop("batch")

    def _entry_pattern(self, batch_id: int | str = "*", day: date | str = "*") -> str:
        return (
            f"{self.partition_column}={day}/batch={batch_id}"
            if self.partition_column
            else f"batch={batch_id}"
        )

    def _subfolders(self) -> list[str]:
        return [*super()._subfolders(), "batch"]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
