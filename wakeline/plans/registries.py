"""Port and vessel dimension tables, upserted from each new batch."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import identity
from wakeline.operators.cleaning import valid_pings
from wakeline.operators.ports import PORT_COLUMNS, zone_radius_km
from wakeline.operators.profiling import domain_check
from wakeline.schemas import HARBOR_SIZES, PING_SCHEMA, PORT_SCHEMA
from wakeline.sources.published import OverwriteTable, create_empty_df

log = logging.getLogger(__name__)

_LISTING_SCHEMA = "radius_km double, first_listed date, last_listed date, active boolean, changes bigint"


class PortRegistry:
    """The latest record for every port ever listed. Ports missing from the latest edition are marked inactive."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = OverwriteTable(
            spark, path, schema=f"{PORT_SCHEMA}, {_LISTING_SCHEMA}"
        )

    def read(self) -> DataFrame:
        """Read the current port table."""
        return self.table.read()

    def apply(self, ports: DataFrame, edition_date: date) -> None:
        """Upsert a full snapshot of the port list. Applying the same edition again, or an older one, is a no-op."""
        stored = self.table.read_for_update()
        edition_sql = f"DATE '{edition_date}'"
        if not stored.filter(f"last_listed > {edition_sql}").isEmpty():
            return
        if unknown_count := domain_check(ports, "harbor_size", HARBOR_SIZES).first()[
            "unknown_count"
        ]:
            log.warning(
                "The edition of %s has %d unrecognised harbor sizes",
                edition_date,
                unknown_count,
            )

        attributes_sql = f"struct({', '.join(PORT_COLUMNS[1:])})"
        existing = stored.selectExpr(
            "port_id",
            f"{attributes_sql} AS old",
            "first_listed",
            "last_listed",
            "changes",
        )
        merged = existing.join(
            ports.selectExpr("port_id", f"{attributes_sql} AS new"), "port_id", "full"
        )
        current = merged.withColumn("latest", F.coalesce("new", "old")).select(
            "*", "latest.*"
        )
        self.table.replace(
            current.withColumn("radius_km", zone_radius_km()).selectExpr(
                *PORT_COLUMNS,
                "radius_km",
                f"coalesce(first_listed, {edition_sql}) AS first_listed",
                f"if(new IS NULL, last_listed, {edition_sql}) AS last_listed",
                "new IS NOT NULL AS active",
                "coalesce(changes + coalesce(int(new != old), 0), 0) AS changes",
            )
        )


class VesselRegistry:
    """The latest known name, identifiers, type and size for each MMSI."""

    def __init__(self, spark: SparkSession, path: str):
        empty_registry = identity.get_latest_attributes(
            identity.to_registry_entries(create_empty_df(spark, PING_SCHEMA))
        )
        self.table = OverwriteTable(
            spark, path, schema=empty_registry.schema.toNullable().toDDL()
        )

    def read(self) -> DataFrame:
        """Read the current vessel table."""
        return identity.drop_attribute_timestamps(self.table.read())

    def merge(self, raw_pings: DataFrame) -> None:
        """Upsert daily files. Attributes are stored with their event times, so late and duplicate rows merge safely."""
        updates = identity.to_registry_entries(valid_pings(raw_pings))
        self.table.replace(
            identity.get_latest_attributes(
                updates.unionByName(self.table.read_for_update())
            )
        )
