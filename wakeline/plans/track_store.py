"""Bucketed storage for clean pings, optimized for reading whole tracks."""

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.config import get_shuffle_partitions
from wakeline.operators import cleaning
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.sequences import IS_OVERLAP_COL, SLICE_COL, BucketedSequences
from wakeline.operators.tracks import Tracks
from wakeline.schemas import CLEAN_PING_SCHEMA, TRACK_ORDER
from wakeline.sources.files import Folder
from wakeline.sources.published import OverwriteTable, create_empty_df
from wakeline.sources.scratch import stage

_SCHEMA = f"{CLEAN_PING_SCHEMA}, ping_no bigint, slice_id bigint, is_sliced boolean, is_cut boolean"
_SORT_ORDER = ("mmsi", "slice_id", *TRACK_ORDER)


class TrackStore:
    """Deduplicated clean pings in sorted buckets, numbered within each track by `ping_no`.

    Each track is a single slice unless it is long enough to need splitting (`is_sliced`). A slice is stored in one
    bucket, so windows and aggregations by `mmsi` and `slice_id` do not need a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def build(
        cls, raw_pings: DataFrame, path: str, buckets: int | None = None
    ) -> "TrackStore":
        """Clean `raw_pings` and overwrite the store at `path`. Cleaning, numbering and bucketing share one shuffle."""
        spark = raw_pings.sparkSession
        valid_df = cleaning.valid_pings(raw_pings)
        buckets = buckets or get_shuffle_partitions(spark)
        sequences = BucketedSequences.plan(
            valid_df, "mmsi", TRACK_ORDER, raw_pings.count()
        )
        if sequences.has_large_tie:
            valid_df = cleaning.dedup_pings(valid_df)
        bucketed_df = sequences.sliced(valid_df).repartition(buckets, SLICE_COL)
        clean_df = cleaning.mask_and_flag(
            sequences.first_of_ties(bucketed_df, cleaning.dedup_sort_order(valid_df))
        )
        is_slice_start = F.row_number().over(sequences.window()) == 1
        slice_flags = {
            "is_sliced": sequences.is_cut(),
            "is_cut": is_slice_start
            & (F.col(SLICE_COL) != _first_slice_id(F.col("mmsi"))),
        }
        numbered_df = sequences.with_row_number(
            clean_df.withColumns(slice_flags), "ping_no"
        ).withColumnRenamed(SLICE_COL, "slice_id")
        _BucketedTable(spark, path).replace(
            numbered_df.withMetadata("slice_id", {"buckets": buckets})
        )
        return cls(spark, path)

    @cached_property
    def pings(self) -> DataFrame:
        """The stored pings. The bucket count is saved in the file metadata, so any session can register the table."""
        folder = Folder(self.spark, self.path)
        if not folder.matching("part-*"):
            return create_empty_df(self.spark, _SCHEMA)
        table_ddl = f"""({_SCHEMA}) USING parquet CLUSTERED BY (slice_id) SORTED BY ({", ".join(_SORT_ORDER)})
            INTO {_get_bucket_count(self.spark.read.parquet(self.path).schema)} BUCKETS LOCATION {folder.full_path!r}"""
        table_name = (
            f"wakeline_tracks_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def vessel(self, mmsi: int) -> DataFrame:
        """Return the pings for one MMSI. Scans a single bucket unless the track has multiple slices."""
        vessel_pings = self.pings.filter(F.col("mmsi") == mmsi)
        first_slice = vessel_pings.filter(
            F.col("slice_id") == _first_slice_id(F.lit(mmsi))
        )
        return (
            first_slice if first_slice.filter("is_sliced").isEmpty() else vessel_pings
        )

    def tracks(self, *columns: str) -> Tracks:
        """Return all tracks with the given columns, preserving bucketing for the rules and other track operations."""
        value_cols = [*TRACK_ORDER, *columns]
        pings = self.pings.withColumnRenamed("slice_id", SLICE_COL)
        sequences = BucketedSequences.cut_at(self._cuts, "mmsi", TRACK_ORDER)
        if not sequences.cuts:
            return Tracks(
                pings.select(
                    "mmsi", *value_cols, SLICE_COL, F.lit(False).alias(IS_OVERLAP_COL)
                ),
                sequences,
            )
        ping_struct, overlap_struct = (
            F.struct(*value_cols, F.lit(is_overlap).alias(IS_OVERLAP_COL))
            for is_overlap in (False, True)
        )
        overlap_rows = self._cuts.select(
            "mmsi",
            (F.col("ping_no") - 1).alias("ping_no"),
            overlap_struct.alias("following"),
        )
        with_overlap = pings.join(
            broadcast_if_small(overlap_rows, len(sequences.cuts)),
            ["mmsi", "ping_no"],
            "left",
        )
        row_structs = F.when(F.isnull("following"), F.array(ping_struct)).otherwise(
            F.array(ping_struct, "following")
        )
        return Tracks(
            with_overlap.select("mmsi", SLICE_COL, F.inline(row_structs)), sequences
        )

    def around(self, incidents: DataFrame, margin_s: int = 7200) -> DataFrame:
        """Return the pings during each incident (`mmsi`, `ts`, `end_ts`) and within `margin_s` seconds either side.

        Adds `incident_ts` and `phase` (before, during or after) to each ping. Only the incidents are shuffled.
        """
        margin = f"INTERVAL {margin_s} SECONDS"
        time_ranges = incidents.selectExpr(
            "mmsi", "ts AS incident_ts", "end_ts AS incident_end"
        ).withColumns(
            {
                "since": F.expr(f"incident_ts - {margin}"),
                "until": F.expr(f"incident_end + {margin}"),
            }
        )
        ranges_by_slice = self._with_slices(time_ranges).withColumnRenamed(
            "mmsi", "vessel"
        )
        # Compare MMSIs with XOR: an equality would become a second join key and make Spark shuffle the pings.
        matched = self.pings.join(ranges_by_slice, "slice_id").filter(
            "mmsi ^ vessel = 0 AND ts BETWEEN since AND until"
        )
        phase_expr = "CASE WHEN ts < incident_ts THEN 'before' WHEN ts > incident_end THEN 'after' ELSE 'during' END"
        return matched.selectExpr(
            "incident_ts", f"{phase_expr} AS phase", *self.pings.columns
        )

    @cached_property
    def _cuts(self) -> DataFrame:
        """The boundary pings where a track continues in a new slice. The slicing plan bounds their count."""
        return stage(self.pings.filter("is_cut"))

    def _with_slices(self, time_ranges: DataFrame) -> DataFrame:
        """Replicate each time range for every slice of the vessel's track that it may overlap."""
        slice_end = F.lead("ts").over(Window.partitionBy("mmsi").orderBy("slice_id"))
        slice_bounds = self._cuts.select(
            "mmsi", "ts", "slice_id", slice_end.alias("slice_end")
        )
        candidates = time_ranges.join(
            broadcast_if_small(slice_bounds, self._cuts.count()), "mmsi"
        )
        later_slices = candidates.filter(
            "ts <= until AND (slice_end < since) IS NOT TRUE"
        ).select(*time_ranges.columns, "slice_id")
        return time_ranges.withColumn(
            "slice_id", _first_slice_id(F.col("mmsi"))
        ).unionByName(later_slices)


class _BucketedTable(OverwriteTable):
    """Writes through a temporary catalog table, which Spark requires for bucketing.

    The table is external, so dropping it leaves the data files in place.
    """

    def _write(self, df: DataFrame, path: str) -> None:
        table_name = f"wakeline_draft_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(_get_bucket_count(df.schema), "slice_id").sortBy(
            *_SORT_ORDER
        )
        writer.saveAsTable(
            table_name, self.format, path=Folder(self.spark, path).full_path
        )
        self.spark.sql(f"DROP TABLE {table_name}")

    def _unchanged(
        self,
        staging_path: str,
        new_partitions: set[str],
        old_partitions: set[str],
        schema: StructType,
    ) -> set[str]:
        same_bucket_count = old_partitions and _get_bucket_count(
            self.spark.read.parquet(self.path).schema
        ) == _get_bucket_count(schema)
        return (
            super()._unchanged(staging_path, new_partitions, old_partitions, schema)
            if same_bucket_count
            else set()
        )


def _get_bucket_count(schema: StructType) -> int:
    return schema["slice_id"].metadata["buckets"]


def _first_slice_id(mmsi: Column) -> Column:
    return BucketedSequences.first_slice(mmsi.cast("long"))
