"""Decode GTFS-Realtime payloads into nested Arrow values using the protobuf runtime on executors.

This module is pickled by value and shipped with its tasks, so executors do not need `punctual`
installed. It therefore must not import from the package.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The subset of the GTFS-Realtime schema to decode: field number, name and type per message.
# Other fields are skipped. Strings are read as bytes and all integers as int64, so that an
# invalid value reaches Spark unchanged instead of failing the poll or overflowing.
_MESSAGES = {
    "FeedMessage": [(1, "header", "FeedHeader"), (2, "entity", "repeated FeedEntity")],
    "FeedHeader": [(3, "timestamp", "int64")],
    "FeedEntity": [(4, "vehicle", "VehiclePosition")],
    "VehiclePosition": [
        (1, "trip", "TripDescriptor"),
        (2, "position", "Position"),
        (3, "current_stop_sequence", "int64"),
        (4, "current_status", "int64"),
        (5, "timestamp", "int64"),
        (7, "stop_id", "bytes"),
        (8, "vehicle", "VehicleDescriptor"),
    ],
    "TripDescriptor": [
        (1, "trip_id", "bytes"),
        (3, "start_date", "bytes"),
        (5, "route_id", "bytes"),
        (6, "direction_id", "int64"),
    ],
    "Position": [
        (1, "latitude", "float"),
        (2, "longitude", "float"),
        (3, "bearing", "float"),
        (5, "speed", "float"),
    ],
    "VehicleDescriptor": [(1, "id", "bytes")],
}

_TRIP_TYPE = pa.struct(
    {
        "trip_id": pa.binary(),
        "route_id": pa.binary(),
        "start_date": pa.binary(),
        "direction_id": pa.int64(),
    }
)
_POSITION_TYPE = pa.struct(
    dict.fromkeys(["latitude", "longitude", "bearing", "speed"], pa.float32())
)
_VEHICLE_TYPE = pa.struct(
    {
        "entity_index": pa.int32(),
        "vehicle_id": pa.binary(),
        "trip": _TRIP_TYPE,
        "position": _POSITION_TYPE,
        "current_status": pa.int64(),
        "current_stop_sequence": pa.int64(),
        "stop_id": pa.binary(),
        "timestamp": pa.int64(),
    }
)
FEED_TYPE = pa.struct(
    {
        "timestamp": pa.int64(),
        "entities": pa.int64(),
        "vehicles": pa.list_(_VEHICLE_TYPE),
    }
)

# Convert payloads to Arrow in batches to limit the number of Python objects held in memory.
_PAYLOAD_BATCH_SIZE = 256


def decode_payloads(payloads: pa.Array) -> pa.Array:
    """Decode each payload into a `FEED_TYPE` value. Null or malformed payloads become null."""
    from google.protobuf.message import DecodeError

    feed_class = _build_feed_message_class()

    def decode(payload: bytes | None) -> tuple | None:
        try:
            return (
                None
                if payload is None
                else _feed_to_tuple(feed_class.FromString(payload))
            )
        except DecodeError:
            return None

    batches = (
        payloads[start : start + _PAYLOAD_BATCH_SIZE].to_pylist()
        for start in range(0, len(payloads), _PAYLOAD_BATCH_SIZE)
    )
    feeds = [
        pa.array([decode(payload) for payload in batch], FEED_TYPE) for batch in batches
    ]
    return pa.chunked_array(feeds, FEED_TYPE).combine_chunks()


def _build_feed_message_class() -> type:
    """Build the FeedMessage class from `_MESSAGES`, so executors need no generated bindings."""
    from google.protobuf import descriptor_pb2, message_factory

    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto", syntax="proto2")
    for message_name, fields in _MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for number, name, declaration in fields:
            label, _, field_type = declaration.rpartition(" ")
            message.field.add(
                name=name,
                number=number,
                label=f"LABEL_{label.upper() or 'OPTIONAL'}",
                type=(
                    "TYPE_MESSAGE"
                    if field_type in _MESSAGES
                    else f"TYPE_{field_type.upper()}"
                ),
                type_name=field_type if field_type in _MESSAGES else None,
            )
    return message_factory.GetMessages([file_proto])["FeedMessage"]


def _get_optional_fields(message, *names: str) -> list:
    return [
        getattr(message, name) if message.HasField(name) else None for name in names
    ]


def _feed_to_tuple(feed) -> tuple:
    vehicles = [
        _vehicle_to_tuple(index, entity.vehicle)
        for index, entity in enumerate(feed.entity)
        if entity.HasField("vehicle")
    ]
    return (*_get_optional_fields(feed.header, "timestamp"), len(feed.entity), vehicles)


def _vehicle_to_tuple(entity_index: int, message) -> tuple:
    """Convert a VehiclePosition message to a tuple matching `_VEHICLE_TYPE`.

    Within a present submessage, unset IDs and `start_date` default to empty bytes and unset
    coordinates to 0. All other unset fields are null.
    """
    vehicle, trip, position = _get_optional_fields(
        message, "vehicle", "trip", "position"
    )
    return (
        entity_index,
        vehicle and vehicle.id,
        trip
        and (
            trip.trip_id,
            trip.route_id,
            trip.start_date,
            *_get_optional_fields(trip, "direction_id"),
        ),
        position
        and (
            position.latitude,
            position.longitude,
            *_get_optional_fields(position, "bearing", "speed"),
        ),
        *_get_optional_fields(
            message, "current_status", "current_stop_sequence", "stop_id", "timestamp"
        ),
    )
