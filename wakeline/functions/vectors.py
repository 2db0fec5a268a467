"""Points and directions in space as columns. Unlike angles, they need no care at the poles or the antimeridian."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import cartesian_sql

AXES = ("x", "y", "z")


@dataclass(frozen=True)
class Vector:
    """Three columns that are computed with together."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def at(cls, lat: str, lon: str) -> "Vector":
        """A position in kilometres from the Earth's centre."""
        return cls(*map(F.expr, cartesian_sql(lat, lon)))

    @classmethod
    def named(cls, column: str) -> "Vector":
        """The vector that a column holds as a `struct`."""
        return cls(*(F.col(f"{column}.{axis}") for axis in AXES))

    def __iter__(self) -> Iterator[Column]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: "Vector") -> "Vector":
        return Vector(*(ours + theirs for ours, theirs in zip(self, other)))

    def __sub__(self, other: "Vector") -> "Vector":
        return Vector(*(ours - theirs for ours, theirs in zip(self, other)))

    def __mul__(self, factor: Column | float) -> "Vector":
        return Vector(*(part * factor for part in self))

    def dot(self, other: "Vector") -> Column:
        """The scalar product."""
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: "Vector") -> "Vector":
        """The vector product."""
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        """The Euclidean length."""
        return F.sqrt(self.dot(self))

    def lat(self) -> Column:
        """The latitude that the vector points to."""
        return F.degrees(F.atan2(self.z, F.hypot(self.x, self.y)))

    def lon(self) -> Column:
        """The longitude that the vector points to."""
        return F.degrees(F.atan2(self.y, self.x))

    def struct(self) -> Column:
        """The vector as one column."""
        return F.struct(*(part.alias(axis) for axis, part in zip(AXES, self)))


def with_intermediate_columns(rows: DataFrame, **values: Column | Vector) -> DataFrame:
    """Add the steps of a calculation as columns, each of which may use the earlier ones and is computed only once.

    With `withColumn`, the optimiser would copy a step's formula into every place where a later filter uses it.
    """
    for name, value in values.items():
        rows = rows.withColumn(
            name,
            F.explode(F.array(value.struct() if isinstance(value, Vector) else value)),
        )
    return rows
