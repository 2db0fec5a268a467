"""Daily row counts collected as observed metrics during a write, without a second scan."""

import json
from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_MAX_DAYS = 100_000


class DailyCounter:
    """Count the rows per day that match each named condition.

    An `Observation` does not support grouping, so this uses frequent-items sketches. They are exact as long as all
    distinct items fit, and their capacity covers more than two centuries of days.
    """

    def __init__(self, day_column: str, conditions: Mapping[str, Column]):
        self._days = {
            name: F.when(condition, F.col(day_column))
            for name, condition in conditions.items()
        }
        self._observation = Observation()

    def counting(self, df: DataFrame) -> DataFrame:
        """Return `df` with the observation attached, for use in a single action.

        No shuffle may follow, since tasks are counted exactly once only in an action's final stage.
        """
        with_days_df = df.withColumns(
            {f"_{name}": day for name, day in self._days.items()}
        )
        sketches = (_day_count_sketch(f"_{name}").alias(name) for name in self._days)
        return with_days_df.observe(self._observation, *sketches).select(*df.columns)

    def counts(self) -> dict[str, Counter[date]]:
        """Return the counts by condition and day once the action has finished."""
        return {
            name: _parse_sketch_counts(json.loads(sketch))
            for name, sketch in self._observation.get.items()
        }


def _day_count_sketch(day_column: str) -> Column:
    return F.expr(
        f"to_json(struct(count({day_column}) AS total, approx_top_k({day_column}, {_MAX_DAYS}, {_MAX_DAYS}) AS days))"
    )


def _parse_sketch_counts(sketch: dict) -> Counter[date]:
    counts = Counter(
        {
            date.fromisoformat(entry["item"]): entry["count"]
            for entry in sketch["days"]
            if entry.get("item")
        }
    )
    if counts.total() != sketch["total"]:
        raise ValueError(
            f"Rows of more than {_MAX_DAYS} days cannot be counted in one run"
        )
    return counts
