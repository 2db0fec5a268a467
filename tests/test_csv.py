"""Tests for reading ping and port CSV files. Malformed lines are synthetic."""

import pytest

from tests.support import at, collect_rows
from wakeline.operators.ports import with_port_radius
from wakeline.schemas import CSV_LINE_SCHEMA, PING_HEADER
from wakeline.sources.port_csv import read_port_csv, with_port_id

SWAPPED_HEADER = PING_HEADER.replace("LAT,LON", "LON,LAT")


def test_port_csv_preserves_whitespace_and_gets_unique_ids(spark, tmp_path):
    path = tmp_path / "ports.csv"
    path.write_text(
        'Main Port Name,Latitude,Longitude,Harbor Size,Max. Depth (m)\n"Old, ""Mole""",1.5,2, ,"3\n4"\nB,NA,,Large,\n'
    )
    ports_df = read_port_csv(spark, str(path))
    assert collect_rows(ports_df) == [
        ("B", None, None, "Large", None),
        ('Old, "Mole"', "1.5", "2", " ", "3\n4"),
    ]
    zones_df = with_port_radius(with_port_id(ports_df))
    assert collect_rows(zones_df, "radius_km", "port_lat", "locatable") == [
        (1.0, 1.5, True),
        (10.0, None, False),
    ]
    assert zones_df.select("port_id").distinct().count() == 2
