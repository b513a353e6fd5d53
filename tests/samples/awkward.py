"""A small random transit network with real-world data quality issues and other edge cases.

Times are whole seconds and positions lie on a coarse grid, so that ties and values exactly on a
threshold occur frequently.
"""

import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from punctual.schemas import WEEKDAYS
from tests.samples.corner_line import shape, stop, trip
from tests.samples.files import SNAPSHOT_LINES
from tests.support import utc

NAN, INF = float("nan"), float("inf")
GRID_STEP = 2.0**-10
# Covers both DST transitions and the default date for reachability (a Monday).
DAYS = [date(2026, 3, 8), date(2026, 10, 31), date(2026, 11, 1), date(2026, 11, 2)]


def _at(east: float, north: float) -> tuple[float, float]:
    return -120.9375 + east * GRID_STEP, 36.0625 + north * GRID_STEP


def _interpolate_path(*waypoints: tuple[int, int]) -> list[tuple[float, float]]:
    """Return a point every two grid steps along the straight segments between waypoints."""
    points = [waypoints[0]]
    for east, north in waypoints[1:]:
        while points[-1] != (east, north):
            x, y = points[-1]
            points.append(
                (x + 2 * ((east > x) - (east < x)), y + 2 * ((north > y) - (north < y)))
            )
    return [_at(*point) for point in points]


LINES = {
    "straight": _interpolate_path((-8, 0), (12, 0)),
    "loop": _interpolate_path((0, 0), (8, 0), (8, 8), (0, 8), (0, 0)),
    "there and back": _interpolate_path((4, -4), (4, 8), (4, -4)),
    "stutter": [
        point for point in _interpolate_path((0, 8), (0, 0), (-8, 0)) for _ in range(2)
    ],
    "point": [_at(0, 0)],
    "no length": [_at(4, 0)] * 3,
}


def _generate_stops() -> list[dict]:
    vertices = sorted({point for line in LINES.values() for point in line})
    parents = {
        _at(4, 0): "hub",
        _at(2, 0): "hub",
        _at(0, 0): "quay",
        _at(8, 8): "demolished",
    }
    return [
        *(
            stop(str(point), point, parent_station=parents.get(point))
            for point in vertices
        ),
        stop("hub", _at(3, 0), location_type=1),
        stop("quay", _at(0, 0), location_type=1),
        stop("twin", _at(0, 0), location_type=0, parent_station=""),
        stop("unplaced", (NAN, 36.0), parent_station="unplaced"),
        stop("off the map", (-120.9, 95.0), parent_station="ping"),
        stop("ping", (179.9997, 10.0), parent_station="pong"),
        stop("pong", (-179.9998, 10.0), parent_station="ping"),
        stop("pole", (0.0, 89.9997)),
        stop("across the pole", (180.0, 89.9997)),
        *(
            stop(
                f"chain {n}", (0.11 + 0.0008 * n, 0.0), parent_station=f"chain {n + 1}"
            )
            for n in range(40)
        ),
        stop("chain 40", (0.0, 0.0)),
    ]


def _generate_timetable(rng: random.Random) -> tuple[list[dict], list[dict]]:
    trips = [trip("no calls", "loop"), trip("no shape", None), trip("lost", "lost")]
    stop_times = []
    for trip_index in range(36):
        shape_id = list(LINES)[trip_index % 6]
        trip_id = "" if trip_index == 6 else f"t{trip_index}"
        route_id = "unlisted" if trip_index == 1 else f"r{trip_index % 4}"
        service_id = rng.choice(["daily"] * 4 + ["extra", "never"])
        trips.append(trip(trip_id, shape_id, route_id, service_id))
        time = rng.choice(
            [5400, 8400, 25200, 25200, 25800, 86100]
        ) + 60 * rng.randrange(8)
        stop_ids = [str(point) for point in LINES[shape_id][trip_index % 2 :]]
        stop_ids.insert(
            2, rng.choice(["unplaced", "unknown", "chain 40", "twin"] + stop_ids[:1])
        )
        for stop_index, stop_id in enumerate(stop_ids):
            time += rng.choice([60, 60, 60, 90, 0, -30])
            arrival = None if trip_index == 12 or rng.random() < 0.15 else time
            stop_times.append(
                {
                    "trip_id": trip_id,
                    "stop_id": stop_id,
                    "stop_sequence": 5 * stop_index - 5,
                    "arrival_time": arrival,
                    "departure_time": rng.choice([time, time + 30, None]),
                }
            )
    return trips, [
        *stop_times,
        stop_times[0] | {"trip_id": "not a trip"},
        stop_times[0] | {"trip_id": "lost"},
    ]


def _simulate_run(
    rng: random.Random, trip_fields: dict, line: list[tuple], epoch_seconds: float
) -> list[dict]:
    pings = []
    for (x0, y0), (x1, y1) in zip(line, line[1:] + line[-1:]):
        for fraction in sorted(rng.choices([0, 0, 0.0625, 0.25, 0.5, 0.75], k=2)):
            epoch_seconds += rng.choice([30] * 12 + [0, 0, 0.05, 120, 121, 600])
            lon = x0 + fraction * (x1 - x0)
            lat = y0 + fraction * (y1 - y0)
            if trip_fields["trip_id"] == "t18":
                lat += rng.choice([0, 2, 2, 3]) * GRID_STEP
            if rng.random() < 0.03:
                lon, lat = rng.choice([(0.0, 0.0), (NAN, lat), (lon, INF), (lon, 91.0)])
            received_at = utc("1970-01-01") + timedelta(seconds=epoch_seconds)
            age = rng.choice([None, -5, 0, 30, 30.000001, 90, 200])
            sent_at = None if age is None else received_at - timedelta(seconds=age)
            position = {
                "vehicle_lon": lon,
                "vehicle_lat": lat,
                "vehicle_timestamp": sent_at,
            }
            pings.append(trip_fields | position | {"received_at": received_at})
    return pings


def _generate_pings(
    rng: random.Random, trips: list[dict], stop_times: list[dict]
) -> list[dict]:
    pings = []
    for trip_row in [
        *trips,
        trip(None, "loop"),
        trip("T1", "loop"),
        trip("t1 ", "loop"),
    ]:
        times = [
            row["departure_time"]
            for row in stop_times
            if row["trip_id"] == trip_row["trip_id"]
        ]
        for day in DAYS:
            scheduled_start = datetime(
                day.year, day.month, day.day, tzinfo=ZoneInfo("America/Los_Angeles")
            )
            scheduled_start += timedelta(
                seconds=min(filter(None, times), default=30000)
            )
            trip_fields = {
                "trip_id": trip_row["trip_id"],
                "vehicle_id": rng.choice(["", "", "071", "71", "v2", "v3"]),
                "route_id": rng.choice([trip_row["route_id"], None, "", "foreign"]),
                "start_date": rng.choice([day, None]),
            }
            start = scheduled_start.timestamp() + rng.choice(
                [-120, 0, 0, 60, 300, 420, 1740, -3600]
            )
            pings += _simulate_run(
                rng, trip_fields, LINES.get(trip_row["shape_id"], LINES["loop"]), start
            )
    pings += rng.sample(pings, 60)
    for lon, lat in [(180.0, 10.0), (100.0, 89.9999)]:
        pings.append(pings[0] | {"vehicle_lon": lon, "vehicle_lat": lat})
    ids = rng.sample(range(-1000, 10**6), len(pings))
    return [ping | {"ping_id": ping_id} for ping, ping_id in zip(pings, ids)]


def _generate_ingest_log(rng: random.Random) -> list[dict]:
    # Synthetic row counts, some of them deliberately malformed.
    row_counts = [
        '{"stops": 100, "trips": 8}',
        '{"stops": 125, "trips": 11}',
        ' {"stops":0,"Trips":-4} ',
        "{}",
        '{"stops": "100"}',
        '{"stops": 1.5}',
        '{"stops": null}',
        '{"stops": {"a": 1}}',
        "{'stops': 1}",
        '{"stops": 1} and more',
        "[1]",
        "",
        None,
    ]
    entries = []
    for ingest_id in rng.sample(range(1000), 150):
        started = utc("2026-06-01") + timedelta(days=rng.randrange(40))
        ended = rng.choice(
            [None, *(started + timedelta(seconds=n) for n in (-1, 0, 7.25))]
        )
        entries.append(
            {
                "ingest_id": ingest_id,
                "source_name": rng.choice(["a", "a", "A", ""]),
                "snapshot_date": date(2026, 5, rng.randrange(1, 30)),
                "started_at": started,
                "completed_at": ended,
                "status": rng.choice(
                    ["completed"] * 5 + ["started", "failed", "Completed", ""]
                ),
                "row_counts": rng.choice(row_counts[:3] * 3 + row_counts),
            }
        )
    return entries


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trips, stop_times = _generate_timetable(rng)
    timezones = ["America/Los_Angeles", "America/Denver", "america/denver", "+02:00"]
    vertices = [row for name, line in LINES.items() for row in shape(name, line)]
    vertices += [vertices[3] | {"shape_pt_sequence": 35, "shape_pt_lat": NAN}]
    service_periods = {
        "daily": (DAYS[0], date(2027, 4, 1)),
        "never": (DAYS[3], DAYS[0]),
    }
    return {
        "agency": [
            {
                "agency_id": f"a{n}",
                "agency_name": tz,
                "agency_url": "",
                "agency_timezone": tz,
            }
            for n, tz in enumerate(timezones)
        ],
        "routes": [
            {"route_id": route_id, "agency_id": f"a{n}", "route_type": 3}
            for n, route_id in enumerate(["r0", "r1", "r2", "r3", ""])
        ],
        "stops": _generate_stops(),
        "calendar": [
            dict.fromkeys(WEEKDAYS, True)
            | {"service_id": name, "start_date": start, "end_date": end}
            for name, (start, end) in service_periods.items()
        ],
        "calendar_dates": [
            {"service_id": service_id, "date": day, "exception_type": exception_type}
            for service_id, day, exception_type in [
                ("daily", DAYS[1], 2),
                ("daily", DAYS[2], 1),
                ("daily", DAYS[3], 3),
                ("extra", DAYS[3], 1),
                ("extra", DAYS[2], 2),
            ]
        ],
        "shapes": rng.sample(vertices, len(vertices)) + shape("lost", [(INF, 0.0)]),
        "trips": trips,
        "stop_times": stop_times,
        "vehicle_positions": _generate_pings(rng, trips, stop_times),
        "ingest_log": _generate_ingest_log(rng),
        "snapshot_lines": rng.sample(SNAPSHOT_LINES, len(SNAPSHOT_LINES)),
    }
