"""Test that covering grid cells can be counted and exploded consistently with the full cell array."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from wakeline.functions.geo import (
    covering_cell_count,
    covering_cells,
    explode_covering_cells,
)


@pytest.mark.parametrize("cell_deg", [0.25, 4])
def test_covering_cell_count_matches_array_size_at_poles_and_antimeridian(
    spark, cell_deg
):
    circles = product(
        [-90.0, -45.3, 0.0, 79.9, 89.97], [-180.0, 0.1, 179.99], [0.0, 1.0, 10.0, 300.0]
    )
    covering_args = ("lat", "lon", "radius_km", cell_deg)
    is_miscounted = covering_cell_count(*covering_args) != F.size(
        covering_cells(*covering_args)
    )
    assert (
        make_df(spark, circles, "lat double, lon double, radius_km double")
        .filter(is_miscounted)
        .isEmpty()
    )


def test_explode_covering_cells_matches_exploded_array_at_poles_and_antimeridian(spark):
    circles = product(
        [-90.0, -45.3, 0.0, 79.9, 89.97], [-180.0, 0.1, 179.99], [0.0, 1.0, 10.0, 300.0]
    )
    circles = make_df(spark, circles, "lat double, lon double, radius_km double")
    covering_args = ("lat", "lon", "radius_km", 2)
    assert collect_rows(
        explode_covering_cells(circles, *covering_args)
    ) == collect_rows(circles.select("*", F.explode(covering_cells(*covering_args))))
