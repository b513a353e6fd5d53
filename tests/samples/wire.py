"""A minimal protobuf encoder and decoder, independent of the runtime that the library uses."""

import struct
from collections import defaultdict
from datetime import UTC, date, datetime

from punctual.schemas import STOP_STATUSES


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def encode_message(*fields: tuple[int, int | float | str | bytes | None]) -> bytes:
    """Encode (field number, value) pairs as a message. A value of None leaves the field unset."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        elif value is not None:
            body = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(body)) + body
            )
    return encoded


def feed(*entities: bytes, timestamp: int | None = None) -> bytes:
    return encode_message(
        (1, encode_message((1, "2.0"), (3, timestamp))),
        *((2, entity) for entity in entities)
    )


def encode_vehicle_entity(ping: dict) -> bytes:
    start_date = ping.get("start_date") and ping["start_date"].strftime("%Y%m%d")
    trip = (
        None
        if ping["trip_id"] is None
        else encode_message((1, ping["trip_id"]), (3, start_date))
    )
    position = encode_message((1, ping["vehicle_lat"]), (2, ping["vehicle_lon"]))
    return encode_message(
        (
            4,
            encode_message(
                (1, trip), (2, position), (8, encode_message((1, ping["vehicle_id"])))
            ),
        )
    )


def make_poll(
    poll_id: int, received_at: datetime, payload: bytes | None, **more
) -> dict:
    return {
        "poll_id": poll_id,
        "source_name": "steady",
        "received_at": received_at,
        "http_status": 200,
        "payload": payload,
    } | more


def poll_of(ping: dict, **more) -> dict:
    return (
        make_poll(
            ping["ping_id"], ping["received_at"], feed(encode_vehicle_entity(ping))
        )
        | more
    )


def _decode_fields(data: bytes) -> dict[tuple[int, int], list]:
    """Decode values keyed by field number and wire type. Raise ValueError on malformed input."""
    offset = 0

    def read_bytes(size: int) -> bytes:
        nonlocal offset
        offset += size
        if offset > len(data):
            raise ValueError("cut short")
        return data[offset - size : offset]

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 128 else byte & 127 | read_varint() << 7

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    fields = defaultdict(list)
    while offset < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if field_number == 0 or wire_type not in readers:
            raise ValueError("not a field")
        fields[field_number, wire_type].append(readers[wire_type]())
    return fields


class _Message:
    def __init__(self, data: bytes):
        self.fields = _decode_fields(data)

    def child(self, field_number: int) -> "_Message | None":
        parts = self.fields[field_number, 2]
        return _Message(b"".join(parts)) if parts else None

    def number(self, field_number: int, max_value: int) -> int | None:
        values = self.fields[field_number, 0]
        return values[-1] if values and values[-1] <= max_value else None

    def real(self, field_number: int, default: float | None = None) -> float | None:
        values = self.fields[field_number, 5]
        return struct.unpack("<f", values[-1])[0] if values else default

    def text(self, field_number: int, default: str | None = "") -> str | None:
        values = self.fields[field_number, 2]
        return values[-1].decode(errors="replace") if values else default

    def instant(self, field_number: int) -> datetime | None:
        seconds = self.number(field_number, 253402300799)
        return None if seconds is None else datetime.fromtimestamp(seconds, UTC)


def _parse_date(text: str) -> date | None:
    try:
        return date.fromisoformat(text) if text.isdigit() else None
    except ValueError:
        return None


def _decode_entity(report: _Message) -> dict:
    trip = report.child(1)
    position = report.child(2)
    vehicle = report.child(8)
    if not vehicle or not position:
        return {"reason": "no_position" if vehicle else "no_vehicle"}
    status = report.number(4, 2)
    return {
        "vehicle_id": vehicle.text(1),
        "trip_id": trip and trip.text(1),
        "route_id": trip and trip.text(5),
        "direction_id": trip and trip.number(6, 2**15 - 1),
        "start_date": trip and _parse_date(trip.text(3)),
        "vehicle_lat": position.real(1, 0.0),
        "vehicle_lon": position.real(2, 0.0),
        "bearing": position.real(3),
        "speed": position.real(5),
        "current_status": None if status is None else STOP_STATUSES[status],
        "current_stop_seq": report.number(3, 2**31 - 1),
        "stop_id": report.text(7, None),
        "vehicle_timestamp": report.instant(5),
    }


def reference_decode_polls(
    rows: list[dict],
) -> tuple[list[dict], list[dict], list[dict]]:
    """Decode `feed_payloads` rows into polls, pings (without IDs) and quarantined records."""
    polls, pings, quarantined = [], [], []
    for row in {row["poll_id"]: row for row in rows}.values():
        metadata = {
            name: row[name] for name in ("poll_id", "source_name", "received_at")
        }
        outcome = "fetch_failed"
        feed_timestamp = None
        entity_count = None
        vehicles = None
        if (row["http_status"] or 400) < 400 and row["payload"] is not None:
            try:
                body = _Message(row["payload"])
                reports = [_Message(entity).child(4) for entity in body.fields[2, 2]]
                header = body.child(1)
                vehicles = {
                    n: _decode_entity(report)
                    for n, report in enumerate(reports)
                    if report
                }
                outcome, feed_timestamp, entity_count = (
                    "ok",
                    header and header.instant(3),
                    len(reports),
                )
            except ValueError:
                outcome = "undecodable"
        polls.append(
            metadata
            | {
                "outcome": outcome,
                "feed_timestamp": feed_timestamp,
                "entities": entity_count,
            }
            | {"vehicle_entities": None if vehicles is None else len(vehicles)}
        )
        for index, entity in (
            vehicles if outcome == "ok" else {-1: {"reason": outcome}}
        ).items():
            if "reason" in entity:
                quarantined.append(metadata | {"entity_index": index} | entity)
            else:
                timestamps = {
                    "received_at": row["received_at"],
                    "feed_timestamp": feed_timestamp,
                }
                pings.append(
                    {"poll_id": row["poll_id"], "entity_index": index}
                    | timestamps
                    | entity
                )
    return polls, pings, quarantined
