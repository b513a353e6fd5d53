"""Schemas, primary keys and foreign keys of all input tables. Schemas are never inferred."""

from dataclasses import dataclass

# GTFS time-of-day type: H:MM:SS in files, seconds after the service day's midnight in tables.
CLOCK = "clock"


@dataclass(frozen=True)
class Field:
    """A column definition. `kind` is a Spark type name or `CLOCK`."""

    name: str
    kind: str = "string"
    required: bool = False

    @property
    def data_type(self) -> str:
        return "int" if self.kind == CLOCK else self.kind


@dataclass(frozen=True)
class Table:
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def file_name(self) -> str:
        return f"{self.name}.txt"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that `table.column` is null or matches a primary key in `target`."""

    table: Table
    column: str
    target: Table


def _required(name: str, kind: str = "string") -> Field:
    return Field(name, kind, required=True)


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The GTFS columns that are loaded. drt_advance_book_min, peak_offpeak, boarding_type and
# departure_buffer are publishers' extensions to the standard.
AGENCY = Table(
    "agency",
    key=("agency_id",),
    fields=(
        _required("agency_id"),
        _required("agency_name"),
        _required("agency_url"),
        _required("agency_timezone"),
        Field("agency_lang"),
        Field("agency_phone"),
        Field("agency_fare_url"),
        Field("agency_email"),
    ),
)
ROUTES = Table(
    "routes",
    key=("route_id",),
    fields=(
        _required("route_id"),
        _required("agency_id"),
        Field("route_short_name"),
        Field("route_long_name"),
        _required("route_type", "int"),
        Field("route_desc"),
        Field("route_url"),
        Field("route_color"),
        Field("route_text_color"),
    ),
)
STOPS = Table(
    "stops",
    key=("stop_id",),
    fields=(
        _required("stop_id"),
        _required("stop_name"),
        _required("stop_lat", "double"),
        _required("stop_lon", "double"),
        Field("stop_code"),
        Field("stop_desc"),
        Field("zone_id"),
        Field("stop_url"),
        Field("location_type", "smallint"),
        Field("parent_station"),
        Field("wheelchair_boarding", "smallint"),
        Field("stop_timezone"),
        Field("platform_code"),
        Field("tts_stop_name"),
    ),
)
CALENDAR = Table(
    "calendar",
    key=("service_id",),
    fields=(
        _required("service_id"),
        *(_required(day, "boolean") for day in WEEKDAYS),
        _required("start_date", "date"),
        _required("end_date", "date"),
    ),
)
CALENDAR_DATES = Table(
    "calendar_dates",
    key=("service_id", "date"),
    fields=(
        _required("service_id"),
        _required("date", "date"),
        _required("exception_type", "smallint"),
    ),
)
SHAPES = Table(
    "shapes",
    key=("shape_id", "shape_pt_sequence"),
    fields=(
        _required("shape_id"),
        _required("shape_pt_sequence", "int"),
        _required("shape_pt_lat", "double"),
        _required("shape_pt_lon", "double"),
        Field("shape_dist_traveled", "double"),
    ),
)
TRIPS = Table(
    "trips",
    key=("trip_id",),
    fields=(
        _required("trip_id"),
        _required("route_id"),
        _required("service_id"),
        Field("trip_short_name"),
        Field("trip_headsign"),
        Field("direction_id", "smallint"),
        Field("block_id"),
        Field("shape_id"),
        Field("wheelchair_accessible", "smallint"),
        Field("drt_advance_book_min"),
        Field("bikes_allowed", "smallint"),
        Field("peak_offpeak"),
        Field("boarding_type"),
    ),
)
STOP_TIMES = Table(
    "stop_times",
    key=("trip_id", "stop_sequence"),
    fields=(
        _required("trip_id"),
        _required("stop_id"),
        Field("arrival_time", CLOCK),
        Field("departure_time", CLOCK),
        Field("timepoint", "smallint"),
        _required("stop_sequence", "int"),
        Field("shape_dist_traveled", "double"),
        Field("departure_buffer"),
    ),
)

SCHEDULE_TABLES = (
    AGENCY,
    ROUTES,
    STOPS,
    CALENDAR,
    CALENDAR_DATES,
    SHAPES,
    TRIPS,
    STOP_TIMES,
)
DERIVED_TABLES = ("stops_geom", "shapes_geom", "trip_stop_progress")

# trips.shape_id and trips.service_id are deliberately omitted: feeds may leave both dangling.
FOREIGN_KEYS = (
    ForeignKey(ROUTES, "agency_id", AGENCY),
    ForeignKey(STOPS, "parent_station", STOPS),
    ForeignKey(TRIPS, "route_id", ROUTES),
    ForeignKey(STOP_TIMES, "trip_id", TRIPS),
    ForeignKey(STOP_TIMES, "stop_id", STOPS),
)

# One row per ping: a single vehicle's position in a single poll.
VEHICLE_POSITIONS = Table(
    "vehicle_positions",
    key=("ping_id",),
    fields=(
        _required("ping_id", "bigint"),
        _required("received_at", "timestamp"),
        Field("feed_timestamp", "timestamp"),
        _required("vehicle_id"),
        Field("trip_id"),
        Field("route_id"),
        Field("direction_id", "smallint"),
        Field("start_date", "date"),
        _required("vehicle_lat", "double"),
        _required("vehicle_lon", "double"),
        Field("bearing", "float"),
        Field("speed", "float"),
        Field("current_status"),
        Field("current_stop_seq", "int"),
        Field("stop_id"),
        Field("vehicle_timestamp", "timestamp"),
    ),
)
# GTFS-Realtime stop statuses, ordered by protobuf enum value.
STOP_STATUSES = ("INCOMING_AT", "STOPPED_AT", "IN_TRANSIT_TO")

# One row per attempt to load a schedule snapshot.
INGEST_LOG = Table(
    "ingest_log",
    key=("ingest_id",),
    fields=(
        _required("ingest_id", "bigint"),
        _required("source_name"),
        _required("snapshot_date", "date"),
        Field("source_url"),
        Field("file_checksum"),
        _required("started_at", "timestamp"),
        Field("completed_at", "timestamp"),
        _required("status"),
        Field("row_counts"),
        Field("error_message"),
        Field("notes"),
    ),
)
LOAD_STATUSES = ("started", "completed", "failed")

# A snapshot is a publisher's full schedule as issued on a given date.
SNAPSHOT_KEY = ("source_name", "snapshot_date")
SNAPSHOT_LINES = Table(
    "snapshot_lines",
    key=(*SNAPSHOT_KEY, "file_name", "line_no"),
    fields=(
        _required("source_name"),
        _required("snapshot_date", "date"),
        _required("file_name"),
        _required("line_no", "bigint"),
        _required("line_text"),
    ),
)

# One row per poll: a request to a publisher's realtime feed. Rows may be delivered more than once.
FEED_PAYLOADS = Table(
    "feed_payloads",
    key=("poll_id",),
    fields=(
        _required("poll_id", "bigint"),
        _required("source_name"),
        _required("received_at", "timestamp"),
        Field("http_status", "int"),
        Field("payload", "binary"),
    ),
)

TABLES = {
    table.name: table
    for table in (
        *SCHEDULE_TABLES,
        VEHICLE_POSITIONS,
        INGEST_LOG,
        SNAPSHOT_LINES,
        FEED_PAYLOADS,
    )
}
