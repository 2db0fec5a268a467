"""Input schemas and the sentinel values that represent unavailable data."""

from typing import NamedTuple


class SourceField(NamedTuple):
    """A column in the source ping files, with its header name, internal name and Spark type."""

    header: str
    name: str
    type: str


# The columns of a daily AIS file, in file order.
PING_FIELDS = (
    SourceField("MMSI", "mmsi", "bigint"),
    SourceField("BaseDateTime", "ts", "timestamp"),
    SourceField("LAT", "lat", "double"),
    SourceField("LON", "lon", "double"),
    SourceField("SOG", "sog", "double"),
    SourceField("COG", "cog", "double"),
    SourceField("Heading", "heading", "double"),
    SourceField("VesselName", "vessel_name", "string"),
    SourceField("IMO", "imo", "string"),
    SourceField("CallSign", "call_sign", "string"),
    SourceField("VesselType", "vessel_type", "int"),
    SourceField("Status", "status", "int"),
    SourceField("Length", "length", "double"),
    SourceField("Width", "width", "double"),
    SourceField("Draft", "draft", "double"),
    SourceField("Cargo", "cargo", "int"),
    SourceField("TransceiverClass", "transceiver_class", "string"),
)
PING_COLUMNS = tuple(field.name for field in PING_FIELDS)
PING_HEADER = ",".join(field.header for field in PING_FIELDS)

TRACK_ORDER = ("ts", "lat", "lon")
"""Sort order for a vessel's pings. Position breaks ties because a vessel can report two positions in one second."""
PING_KEY = ("mmsi", *TRACK_ORDER)

# Sentinels a transponder sends when speed, course or heading is unavailable, or no IMO number was entered.
MOTION_SENTINELS = {"sog": 102.3, "cog": 360.0, "heading": 511.0}
IMO_PLACEHOLDER = "IMO0000000"
SENTINELS = {**MOTION_SENTINELS, "imo": IMO_PLACEHOLDER}

SPARSE_FIELDS = ("status", "draft", "cargo")
QUALITY_FLAGS = (
    *(f"{name}_sentinel" for name in MOTION_SENTINELS),
    "imo_unreliable",
    *(f"{name}_missing" for name in SPARSE_FIELDS),
)
"""Data quality flag columns added during cleaning."""

# Port zone radius in kilometres for each harbor size in the port list.
HARBOR_RADIUS_KM = {"Very Small": 1.0, "Small": 2.0, "Medium": 5.0, "Large": 10.0}
HARBOR_SIZES = tuple(HARBOR_RADIUS_KM)

PING_SCHEMA = (
    ", ".join(f"{field.name} {field.type}" for field in PING_FIELDS)
    + ", file_date date"
)
PING_KEY_SCHEMA = "mmsi bigint, ts timestamp, lat double, lon double"
CLEAN_PING_SCHEMA = ", ".join(
    [PING_SCHEMA, *(f"{flag} boolean" for flag in QUALITY_FLAGS)]
)
INVALID_PING_SCHEMA = PING_SCHEMA + ", failed_rules string"
CSV_LINE_SCHEMA = "file_id bigint, line_no bigint, file_date date, line_text string"
ARCHIVE_SCHEMA = "download_id bigint, volume_id bigint, file_date date, fetched_at timestamp, http_status int, payload binary"
WEATHER_RESPONSE_SCHEMA = (
    "response_id bigint, endpoint string, latitude double, longitude double, request_date date, "
    "variable_list string, fetched_at timestamp, http_status int, body string"
)
PORT_SCHEMA = "port_id bigint, port_name string, port_lat double, port_lon double, harbor_size string"
PORT_EDITION_SCHEMA = PORT_SCHEMA + ", edition_date date"
REVIEW_SCHEMA = "review_id bigint, mmsi bigint, activity_date date, verdict string, reviewed_at timestamp"
