"""Skew-safe window operations over ordered rows per key.

A window partitioned by vessel sorts each vessel in a single task, and a default MMSI can hold a third of a feed.
`Sequences` splits such skewed keys into slices, using boundary rows from a small sample, and runs the windows per
slice. Dependencies across slice boundaries are handled in one of two ways:

- `overlapping` appends a copy of the next slice's first row to each slice. This needs no extra pass and is enough
  for operations on pairs of consecutive rows.
- `with_neighbours` and the running aggregates scan the rows of the skewed keys a second time, aggregate them to one
  row per slice and join that back.

Slice boundaries affect only how work is distributed, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wakeline.config import MIN_SLICE_ROWS, get_shuffle_partitions
from wakeline.operators.joins import broadcast_if_small
from wakeline.sources.scratch import stage

SLICE_COL = "_slice"
IS_OVERLAP_COL = "_borrowed"

_SLICES_PER_PARTITION = 4
_MAX_PARTITIONS = 5_000
_SAMPLES_PER_SLICE = 32
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Sequences:
    """A partitioning plan for processing the rows of each `key` in ascending `order`, nulls first.

    Except for `overlapping`, a plan also applies to any DataFrame derived from its input that keeps those columns.
    When keys are split, the methods add `SLICE_COL`; leaving it in place lets the next window reuse the same
    shuffle and sort.
    """

    key: str
    order: tuple[str, ...]
    cut_keys: tuple = ()
    cuts: tuple[str, ...] = ()
    """Ascending slice boundaries: the key and order values that start each new slice, as JSON of `position_type`."""
    position_type: StructType | None = None
    has_large_tie: bool = False
    """Whether rows tied on key and order fill whole slices. Ties cannot be split, so deduplicate them beforehand."""

    @classmethod
    def plan(
        cls, df: DataFrame, key: str, order: Sequence[str], row_count: int | None = None
    ) -> "Sequences":
        """Plan slices for keys that alone fill half a shuffle partition. Reads `df`, which should be a plain scan.

        `row_count` may be an upper bound that is cheaper to get than the exact count. The number of slices is capped,
        which limits the size of the sample, the boundary list and later broadcasts.
        """
        spark = df.sparkSession
        order = tuple(order)
        row_count = df.count() if row_count is None else row_count
        min_rows = MIN_SLICE_ROWS.get(spark)
        if row_count < 3 * min_rows:
            return cls(key, order)

        rows_per_partition = row_count // min(
            get_shuffle_partitions(spark), _MAX_PARTITIONS
        )
        skew_threshold = max(min_rows, rows_per_partition // 2)
        rows_per_slice = max(min_rows, rows_per_partition // _SLICES_PER_PARTITION)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sort_keys_df = df.select(key, *order)
        boundary_indices = F.sequence(
            F.lit(stride), F.size("probes") - 1, F.lit(stride)
        )
        boundaries_by_key = dict(
            sort_keys_df.filter(F.col(key).isNotNull())
            .sample(stride / rows_per_slice, seed=0)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(key, *order))).alias("probes"))
            .filter(F.size("probes") > skew_threshold * stride // rows_per_slice)
            .select(
                key,
                F.transform(
                    boundary_indices,
                    lambda i: F.to_json(F.get("probes", i), _LOSSLESS_JSON_OPTIONS),
                ),
            )
            .collect()
        )
        candidates = [
            boundary
            for key_value in sorted(boundaries_by_key)
            for boundary in boundaries_by_key[key_value]
        ]
        # Deduplicate by parsed value, since 0.0 and -0.0 are equal but serialize differently.
        boundaries = tuple(
            {
                tuple(json.loads(boundary).items()): boundary for boundary in candidates
            }.values()
        )
        return cls(
            key,
            order,
            tuple(boundaries_by_key),
            boundaries,
            sort_keys_df.schema,
            has_large_tie=len(boundaries) < len(candidates),
        )

    @classmethod
    def cut_at(
        cls, boundaries_df: DataFrame, key: str, order: Sequence[str]
    ) -> "Sequences":
        """Rebuild an earlier plan from its slice boundary rows."""
        sort_keys_df = boundaries_df.select(key, *order)
        boundary_json = F.to_json(F.struct(key, *order), _LOSSLESS_JSON_OPTIONS)
        rows = sort_keys_df.orderBy(key, *order).select(key, boundary_json).collect()
        return cls(
            key,
            tuple(order),
            tuple(dict(rows)),
            tuple(boundary for _, boundary in rows),
            sort_keys_df.schema,
        )

    @property
    def group(self) -> tuple[str, ...]:
        """The columns that identify a slice. Grouping by a superset of these needs no shuffle after a `window`."""
        return (self.key, SLICE_COL) if self.cut_keys else (self.key,)

    def window(self, *tie_breakers: Column) -> WindowSpec:
        """Return an ordered window partitioned by slice, for use on the output of `sliced`."""
        return Window.partitionBy(*self.group).orderBy(*self.order, *tie_breakers)

    def is_cut(self) -> Column:
        """Return whether a row's key is split across multiple slices."""
        return F.col(self.key).isin(*self.cut_keys) if self.cut_keys else F.lit(False)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COL`, the number of boundaries at or before the row, computed by a bitwise binary search."""
        if not self.cut_keys or SLICE_COL in df.columns:
            return df
        df = df.withColumns({"_position": self._position(), SLICE_COL: F.lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._positions(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = F.when(
                F.col("_position") >= F.get(midpoints, SLICE_COL), 1
            ).otherwise(0)
            df = df.withColumn(SLICE_COL, 2 * F.col(SLICE_COL) + in_upper_half)
        return df.drop("_position")

    def overlapping(self, df: DataFrame) -> DataFrame:
        """Assign slices and copy each slice's first row to the end of the previous one, flagged by `IS_OVERLAP_COL`.

        Every pair of consecutive rows then shares exactly one slice. `df` must contain every planned boundary row.
        """
        if not self.cut_keys:
            return df.withColumn(IS_OVERLAP_COL, F.lit(False))
        is_boundary = self._position() == F.get(
            self._positions(self.cuts), F.col(SLICE_COL) - 1
        )
        overlap_flags = F.when(is_boundary, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        exploded_df = self.sliced(df).withColumn(
            IS_OVERLAP_COL, F.explode(overlap_flags)
        )
        return exploded_df.withColumn(
            SLICE_COL, F.col(SLICE_COL) - F.col(IS_OVERLAP_COL).cast("int")
        )

    def first_of_ties(self, df: DataFrame, tie_breakers: Sequence[Column]) -> DataFrame:
        """Deduplicate rows with equal non-null `order` values within a slice, keeping the first by `tie_breakers`."""
        window = self.window(*tie_breakers)
        is_duplicate = F.lit(True)
        for name in self.order:
            is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
        return (
            self.sliced(df)
            .withColumn("_is_repeat", is_duplicate)
            .filter("NOT _is_repeat")
            .drop("_is_repeat")
        )

    def with_neighbours(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `prev_<name>` and `next_<name>` from the key's adjacent rows, or null where there is no such row."""
        df, window = self.sliced(df), self.window()
        values = F.struct(*columns)
        sort_key = F.struct(*self.order)
        result_df = df.withColumns(
            {"_prev": F.lag(values).over(window), "_next": F.lead(values).over(window)}
        )
        if self.cut_keys:
            result_df = self._with_slice_summary(
                result_df,
                df,
                F.lag(F.max_by(values, sort_key))
                .over(self._slices_in_order())
                .alias("_before_slice"),
                F.lead(F.min_by(values, sort_key))
                .over(self._slices_in_order())
                .alias("_after_slice"),
            ).withColumns(
                {
                    "_prev": F.coalesce("_prev", "_before_slice"),
                    "_next": F.coalesce("_next", "_after_slice"),
                }
            )
        neighbour_exprs = (
            f"_{side}.{name} AS {side}_{name}"
            for side in ("prev", "next")
            for name in columns
        )
        return result_df.selectExpr(*df.columns, *neighbour_exprs)

    def with_running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Add the cumulative sum of a non-null `amount` per key, including the current row."""
        total_across_slices = F.col(output_col) + F.zeroifnull("_earlier_slices")
        return self._with_running(
            df, output_col, F.sum, amount, Window.currentRow, total_across_slices
        )

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number per key."""
        return self.with_running_total(df, output_col, F.lit(1))

    def with_earlier_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum of `value` over the key's preceding rows; null for its first row."""
        return self._with_running(
            df, output_col, F.max, value, -1, F.greatest(output_col, "_earlier_slices")
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result if any keys are split, since each later step reads their rows twice."""
        return stage(df) if self.cut_keys else df

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: Callable,
        value: Column,
        frame_end: int,
        merge_expr: Column,
    ) -> DataFrame:
        df = self.sliced(df)
        running_window = self.window().rowsBetween(Window.unboundedPreceding, frame_end)
        result_df = df.withColumn(output_col, agg_func(value).over(running_window))
        if not self.cut_keys:
            return result_df
        preceding_slices = self._slices_in_order().rowsBetween(
            Window.unboundedPreceding, -1
        )
        summary = (
            agg_func(agg_func(value)).over(preceding_slices).alias("_earlier_slices")
        )
        return (
            self._with_slice_summary(result_df, df, summary)
            .withColumn(output_col, merge_expr)
            .drop("_earlier_slices")
        )

    def _with_slice_summary(
        self, result_df: DataFrame, source_df: DataFrame, *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate the split keys of `source_df` per slice and left join the aggregates to `result_df`."""
        summary_df = (
            source_df.filter(self.is_cut()).groupBy(*self.group).agg(*agg_exprs)
        )
        return result_df.join(
            broadcast_if_small(summary_df, len(self.cuts) + len(self.cut_keys)),
            list(self.group),
            "left",
        )

    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(SLICE_COL)

    def _position(self) -> Column:
        return F.when(self.is_cut(), F.struct(self.key, *self.order))

    def _positions(self, boundaries: Sequence[str]) -> Column:
        """Build a constant array of boundaries. Using JSON sends thousands of them to Spark in a single call."""
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self.position_type),
            _LOSSLESS_JSON_OPTIONS,
        )


class BucketedSequences(Sequences):
    """Sequences that give every key its own slice IDs, so a table can be bucketed by `SLICE_COL`.

    A key's slice IDs are still ascending but not consecutive, so `overlapping` is not supported.
    """

    @staticmethod
    def first_slice(key: Column) -> Column:
        """Return the ID of a key's first slice, which is independent of the plan."""
        return F.hash(key).cast("long")

    @property
    def group(self) -> tuple[str, ...]:
        return self.key, SLICE_COL

    def sliced(self, df: DataFrame) -> DataFrame:
        if SLICE_COL in df.columns:
            return df
        key, slice_offset = F.col(self.key), F.lit(0)
        if self.cut_keys:
            prev_boundary = F.get(self._positions(self.cuts), F.col(SLICE_COL) - 1)
            slice_offset = F.when(
                prev_boundary[self.key] == key, F.col(SLICE_COL)
            ).otherwise(0)
        return (
            super()
            .sliced(df)
            .withColumn(SLICE_COL, self.first_slice(key) + slice_offset)
        )


def with_rank(
    df: DataFrame, output_col: str, order: Sequence[Column], within: str | None = None
) -> DataFrame:
    """Add a 1-based row number by ascending `order`, per `within` group or globally, avoiding a single-task sort."""
    sort_keys = {f"_rank_by_{i}": expr for i, expr in enumerate(order)}
    keyed_df = stage(
        df.withColumns({"_ranking": F.col(within) if within else F.lit(0), **sort_keys})
    )
    return (
        Sequences.plan(keyed_df, "_ranking", list(sort_keys))
        .with_row_number(keyed_df, output_col)
        .select(*df.columns, output_col)
    )
