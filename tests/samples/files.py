"""Valid and deliberately malformed GTFS schedule files. All content is synthetic test data."""

from datetime import date
from pathlib import Path

from tests.samples.corner_line import FILES


def override_files(
    files: dict = FILES, /, **overrides: list[str] | None
) -> dict[str, list[str]]:
    """Return `files` with overrides applied, omitting any file whose override is None."""
    merged = files | {f"{name}.txt": lines for name, lines in overrides.items()}
    return {name: lines for name, lines in merged.items() if lines is not None}


def with_extra_lines(**extra_lines: list[str]) -> dict[str, list[str]]:
    return override_files(
        **{name: FILES[f"{name}.txt"] + lines for name, lines in extra_lines.items()}
    )


def make_snapshot_lines(
    source_name: str, day: int, files: dict[str, list[str]]
) -> list[dict]:
    """Build `snapshot_lines` rows for a day in June 2026. Line numbers start at -3, with gaps."""
    return [
        {
            "source_name": source_name,
            "snapshot_date": date(2026, 6, day),
            "file_name": name,
            "line_no": 3 * index - 3,
            "line_text": text,
        }
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def write_folder(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


MESSY_STOPS = [
    "\N{BOM} stop_lon ,stop_id,Stop_Desc,stop_name,\tstop_lat,parent_station,stop_id,stop_code\r",
    '-122.50,"A",x,"Main St, ""North""",47.5,S,ignored,007\r',
    ' -122.375 ,B,, Zürich \N{TRAM CAR} ,4.75e1,,,""\r',
    '-122.375,C,"' + 'long, ""quoted"" ' * 5000 + '",C,+47.625,,,\r\r',
    "-122.5,S,,Station,47.5,,,",
]

BAD_VALUES = with_extra_lines(
    stops=[
        'D,"cut,1,2',
        'E,half"quoted,1,2',
        'F,"late"quote,1,2',
        "G,too,many,1,2",
        "",
        "H,H,NaN,Infinity",
        "I,I,1e999,0x10",
        'J,J,"",1d',
        "K,K,.5,5.",
        "L,L,.,\t1",
    ],
    routes=[
        "R2,1,2147483648",
        "R3,1,-2147483648",
        "R4,1,3.0",
        "R5,1,٣",
        "R6,1, +003 ",
        "R7,1, ",
    ],
    calendar=[
        "b,true,2,01,1,1, 1 ,0,20260230,2026-06-01",
        "c,1,1,1,1,1,1,1,00000101,20240229",
    ],
    calendar_dates=["all,20261301,32768", "all,0001010,1"],
    stop_times=[
        "T1,4,A,8:00",
        "T1,5,A,8:60:00",
        "T1,6,A,1000:00:00",
        "T1,7,A,999:59:59",
        "T1,8,A,-1:00:00",
    ],
)

BAD_KEYS = with_extra_lines(
    routes=['"R1",1,3', "r1,2,3", ",1,3", ",1,3"],
    trips=["T4,R1 ,all,nowhere", 'T5,"",never,'],
    calendar_dates=["all,20260704,1", "all, 20260704,2"],
    stop_times=["T1,01,A,", "T1,+1,Z,", "T9,1,Z,", "T1,x,A,", "T1,x,A,"],
)

RETIMED_FILES = override_files(
    trips=[
        "shape_id,trip_id,route_id,service_id",
        "L,T1,R1,all",
        "L,T2,R1,sun",
        "L,T4,R1,all",
    ],
    stop_times=[
        line.replace("08:10:00", "08:12:00") for line in FILES["stop_times.txt"]
    ],
)

SNAPSHOT_LINES = [
    *make_snapshot_lines(
        "steady", 1, override_files(feed_info=["publisher", '"broken'])
    ),
    *make_snapshot_lines("steady", 3, override_files(stops=MESSY_STOPS)),
    *make_snapshot_lines("steady", 5, BAD_VALUES),
    *make_snapshot_lines("steady", 7, RETIMED_FILES),
    *make_snapshot_lines("steady", 9, override_files(stops=MESSY_STOPS)),
    *make_snapshot_lines(
        "steady",
        11,
        override_files(routes=None, shapes=None, Shapes=FILES["shapes.txt"]),
    ),
    *make_snapshot_lines("Steady", 1, FILES),
    *make_snapshot_lines("broken", 1, BAD_KEYS),
    *make_snapshot_lines(
        "broken",
        2,
        override_files(stops=["stop_id,stop_name,stop_lat", "A,,1", 'B,"",1', "C, ,1"]),
    ),
    *make_snapshot_lines("broken", 3, {"notes.txt": ["nothing else"]}),
    *make_snapshot_lines("", 1, {name: lines[:1] for name, lines in FILES.items()}),
]
