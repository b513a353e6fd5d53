"""One L-shaped route, small enough to verify by hand. Its three vertices are also its stops."""

from datetime import date

from tests.support import utc

A = (-122.5, 47.5)
B = (-122.375, 47.5)
C = (-122.375, 47.625)


def clock(hours: int, minutes: int) -> int:
    return hours * 3600 + minutes * 60


def ping(
    ping_id: int, trip_id: str | None, point: tuple, received_at: str, **overrides
) -> dict:
    return {
        "ping_id": ping_id,
        "trip_id": trip_id,
        "vehicle_id": "V1",
        "vehicle_lon": point[0],
        "vehicle_lat": point[1],
        "received_at": utc(received_at),
    } | overrides


def shape(shape_id: str, points: list[tuple]) -> list[dict]:
    return [
        {
            "shape_id": shape_id,
            "shape_pt_sequence": 10 * n,
            "shape_pt_lon": x,
            "shape_pt_lat": y,
        }
        for n, (x, y) in enumerate(points)
    ]


def stop(stop_id: str, point: tuple, **overrides) -> dict:
    return {
        "stop_id": stop_id,
        "stop_name": stop_id,
        "stop_lon": point[0],
        "stop_lat": point[1],
    } | overrides


def trip(
    trip_id: str, shape_id: str | None, route_id: str = "R1", service: str = "all"
) -> dict:
    return {
        "trip_id": trip_id,
        "route_id": route_id,
        "service_id": service,
        "shape_id": shape_id,
    }


def calls(
    trip_id: str, stop_ids: str | list[str], times: list[int | None]
) -> list[dict]:
    return [
        {
            "trip_id": trip_id,
            "stop_sequence": n,
            "stop_id": stop_id,
            "arrival_time": time,
            "departure_time": time,
        }
        for n, (stop_id, time) in enumerate(zip(stop_ids, times), start=1)
    ]


SCHEDULE = {
    "shapes": shape("L", [A, B, C]),
    "stops": [stop("A", A), stop("B", B), stop("C", C)],
    "trips": [trip("T1", "L"), trip("T2", "L"), trip("T3", None)],
    "stop_times": calls("T1", "ABC", [clock(8, 0), clock(8, 10), clock(8, 20)])
    + calls("T2", "ABC", [clock(25, 0), None, clock(25, 20)]),
}

# Local time is seven hours behind UTC on these dates.
PINGS = [
    ping(1, "T1", A, "2026-06-24 15:00:30"),
    ping(2, "T1", (-122.4375, 47.5), "2026-06-24 15:06:00"),
    ping(3, "T1", (-122.4375, 47.515625), "2026-06-24 15:04:30"),
    ping(4, "T1", B, "2026-06-24 15:12:00"),
    ping(5, "T1", (-122.375, 47.5625), "2026-06-24 15:16:30"),
    ping(6, "T2", B, "2026-06-25 08:09:00", start_date=date(2026, 6, 24)),
    ping(7, "T2", B, "2026-06-25 08:09:00"),
    ping(8, "T1", C, "2026-06-24 15:20:00"),
    ping(9, "T1", (-122.625, 47.5), "2026-06-24 15:30:00"),
    ping(10, None, A, "2026-06-24 15:00:00"),
    ping(11, "TX", A, "2026-06-24 15:00:00"),
    ping(12, "T3", A, "2026-06-24 15:00:00"),
]

# The same schedule as raw GTFS files.
FILES = {
    "agency.txt": [
        "agency_id,agency_name,agency_url,agency_timezone",
        "1,Corner Transit,https://transit.example,America/Los_Angeles",
    ],
    "routes.txt": ["route_id,agency_id,route_type", "R1,1,3"],
    "stops.txt": [
        "stop_id,stop_name,stop_lat,stop_lon",
        "A,A,47.5,-122.5",
        "B,B,47.5,-122.375",
        "C,C,47.625,-122.375",
    ],
    "calendar.txt": [
        "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
        "all,1,1,1,1,1,1,1,20260101,20261231",
    ],
    "calendar_dates.txt": ["service_id,date,exception_type"],
    "shapes.txt": [
        "shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon",
        "L,20,47.625,-122.375",
        "L,0,47.5,-122.5",
        "L,10,47.5,-122.375",
    ],
    "trips.txt": [
        "trip_id,route_id,service_id,shape_id",
        "T1,R1,all,L",
        "T2,R1,all,L",
        "T3,R1,all,",
    ],
    "stop_times.txt": [
        "trip_id,stop_sequence,stop_id,arrival_time",
        "T1,1,A,8:00:00",
        "T1,2,B,08:10:00",
        "T1,3,C,08:20:00",
        "T2,1,A,25:00:00",
        "T2,2,B,",
        "T2,3,C,25:20:00",
    ],
}
