"""Storage for the processed layer: clean pings partitioned by file date or ping date."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.config import get_shuffle_partitions
from wakeline.operators import cleaning
from wakeline.operators.tallies import DailyCounter
from wakeline.schemas import CLEAN_PING_SCHEMA, QUALITY_FLAGS
from wakeline.sources.days import collect_distinct_days, is_in_days
from wakeline.sources.published import OverwriteTable
from wakeline.sources.scratch import cached, scratch_scope, stage

_REPORT_SCHEMA = pa.schema(
    {"file_date": pa.date32(), "measure": pa.string(), "n": pa.int64()}
)
_MERGE_LOG_SCHEMA = """file_date date, ping_date date, inserted bigint, replaced bigint, unchanged bigint,
    stored_rows bigint"""


class CleanStore:
    """Stores clean `pings` partitioned by `file_date`, and a `quarantine` of invalid rows with their failed rules."""

    def __init__(self, spark: SparkSession, folder: str):
        self.pings = OverwriteTable(spark, f"{folder}/pings", "file_date")
        self.quarantine = OverwriteTable(spark, f"{folder}/quarantine", "file_date")
        self.report = OverwriteTable(spark, f"{folder}/report")

    def rebuild(self, raw: DataFrame) -> DataFrame:
        """Overwrite the store with cleaned `raw` pings, deduplicated across all files, and return the stored pings."""
        self.quarantine.replace(cleaning.invalid_pings(raw))
        return self.pings.replace(cleaning.clean_pings(raw))

    def rebuild_with_report(self, raw: DataFrame) -> DataFrame:
        """Rebuild the store, then write and return a `report` that reconciles row counts per `file_date`.

        Input rows are counted inline before the quarantine filter, and output rows as they are written.
        """
        violations = {
            name: cleaning.violates_rule(rule())
            for name, rule in cleaning.VALIDATION_RULES.items()
        }
        is_invalid = cleaning.violates_rule(cleaning.is_valid())
        input_counter = DailyCounter(
            "file_date", {"read": F.lit(True), **violations, "invalid": is_invalid}
        )
        output_counter = DailyCounter(
            "file_date",
            {"stored": F.lit(True), **{flag: F.col(flag) for flag in QUALITY_FLAGS}},
        )

        invalid = cleaning.invalid_pings(input_counter.counting(raw)).coalesce(
            get_shuffle_partitions(raw.sparkSession)
        )
        replace(self.quarantine, rebalance=False).replace(invalid)
        rebalanced = cleaning.clean_pings(raw).hint("rebalance", "file_date")
        replace(self.pings, rebalance=False).replace(
            output_counter.counting(rebalanced)
        )
        return self.report.replace(
            raw.sparkSession.createDataFrame(
                _build_report(input_counter.counts() | output_counter.counts())
            )
        )

    def refresh_days(self, raw: DataFrame) -> DataFrame:
        """Clean each daily file in `raw` separately, overwrite only those partitions and return all stored pings."""
        days = collect_distinct_days(raw, "file_date")
        self.quarantine.replace(cleaning.invalid_pings(raw), days)
        return self.pings.replace(cleaning.clean_pings(raw, within=["file_date"]), days)


class PingDayStore:
    """Stores clean `pings` partitioned by `ping_date`, and a `merge_log`.

    Late-arriving or resent pings are stored once, in the partition for their event date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.pings = OverwriteTable(
            spark,
            f"{folder}/pings",
            "ping_date",
            schema=f"{CLEAN_PING_SCHEMA}, ping_date date",
        )
        self.merge_log = OverwriteTable(
            spark, f"{folder}/merge_log", schema=_MERGE_LOG_SCHEMA
        )

    def upsert(self, raw: DataFrame) -> None:
        """Upsert raw pings, rewriting only affected partitions. The result equals cleaning all input to date."""
        valid = cleaning.with_ping_date(cleaning.valid_pings(raw))
        days = collect_distinct_days(valid, "ping_date")
        self.pings.replace(
            cleaning.clean_pings(valid.unionByName(self._as_received(days))), days
        )

    def merge(self, raw: DataFrame) -> None:
        """Upsert daily files and log each file's changes. Batched and sequential merges produce the same log.

        Only partitions with incoming rows are read, and only those that change are rewritten. The log is written
        first, so retrying an interrupted merge either produces the same entries or, if the pings were already
        stored, leaves the entries unchanged.
        """
        valid = cleaning.with_ping_date(cleaning.valid_pings(raw))
        incoming = cleaning.dedup_pings(valid, within=["file_date"]).withColumn(
            "offered_on", F.col("file_date")
        )
        candidates = incoming.unionByName(
            self._as_received(collect_distinct_days(valid, "ping_date")),
            allowMissingColumns=True,
        )
        with scratch_scope(), cached(_with_merge_outcome(candidates)) as merge_results:
            entries = stage(
                _drop_repeated_log_entries(
                    _build_merge_log(merge_results), self.merge_log.read_for_update()
                )
            )
            self.merge_log.upsert(entries, ["file_date", "ping_date"])
            changed_days = collect_distinct_days(
                entries.filter("inserted + replaced > 0"), "ping_date"
            )
            deduplicated = (
                merge_results.filter("place = 1")
                .filter(is_in_days("ping_date", changed_days))
                .select(*valid.columns)
            )
            self.pings.replace(cleaning.mask_and_flag(deduplicated), changed_days)

    def _as_received(self, days: list[date]) -> DataFrame:
        return cleaning.restore_raw_pings(self.pings.read_for_update(days))


def _build_report(counts: dict[str, Counter[date]]) -> pa.Table:
    counts = counts | {
        "duplicates": counts["read"] - counts["invalid"] - counts["stored"]
    }
    rows = [
        {"file_date": day, "measure": name, "n": counts[name][day]}
        for day in counts["read"]
        for name in counts
    ]
    return pa.Table.from_pylist(rows, _REPORT_SCHEMA)


def _with_merge_outcome(candidates: DataFrame) -> DataFrame:
    """Rank the candidates for each key and add their merge `outcome`.

    Each key has at most one stored row (null `offered_on`) and at most one incoming row per file.
    """
    key_window = Window.partitionBy(*cleaning.TIME_FIRST_PING_KEY)
    preceding_window = key_window.orderBy("offered_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    outcome = """CASE
        WHEN offered_on IS NULL THEN 'stored'
        WHEN best_before IS NULL THEN 'inserted'
        WHEN place < best_before THEN 'replaced'
        ELSE 'unchanged'
    END AS outcome"""
    return (
        candidates.withColumn(
            "place", cleaning.rank_within_key(candidates, then_by=["offered_on"])
        )
        .withColumn("best_before", F.min("place").over(preceding_window))
        .selectExpr("*", outcome)
    )


def _build_merge_log(merge_results: DataFrame) -> DataFrame:
    outcomes = ("inserted", "replaced", "unchanged")
    counts = merge_results.groupBy("offered_on", "ping_date").agg(
        *(
            F.expr(f"count_if(outcome = '{name}') AS {name}")
            for name in ("stored", *outcomes)
        )
    )
    stored_rows = F.sum(F.col("stored") + F.col("inserted")).over(
        Window.partitionBy("ping_date").orderBy("offered_on")
    )
    return (
        counts.withColumn("stored_rows", stored_rows)
        .filter("offered_on IS NOT NULL")
        .selectExpr("offered_on AS file_date", "ping_date", *outcomes, "stored_rows")
    )


def _drop_repeated_log_entries(
    entries: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Drop no-op entries whose `file_date` and `ping_date` are already in the merge log."""
    noop_keys = existing_entries.select(
        "file_date", "ping_date", F.lit(0).alias("changes")
    )
    with_change_counts = entries.withColumn(
        "changes", F.col("inserted") + F.col("replaced")
    )
    return with_change_counts.join(noop_keys, noop_keys.columns, "left_anti").drop(
        "changes"
    )
