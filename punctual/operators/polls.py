"""Decode live feed polls into flat vehicle pings, and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from punctual.functions.csv_fields import parse_gtfs_date
from punctual.operators.planning import (
    broadcast_limit,
    expand_struct_once,
    estimate_size_bytes,
    repartition_small_input,
)
from punctual.schemas import STOP_STATUSES
from punctual.scratch import stage
from punctual.sources.feed_message import FEED_TYPE, decode_payloads

POLL_COLUMNS = (
    "poll_id",
    "source_name",
    "received_at",
    "outcome",
    "feed_timestamp",
    "entities",
    "vehicle_entities",
)
ENTITY_KEY = ("poll_id", "entity_index")

_MAX_EPOCH_SECONDS = 253402300799
_SMALLINT_MAX, _INT_MAX = 2**15 - 1, 2**31 - 1
# Up to this input size, shuffling all polls is cheaper than first scanning for duplicate ids.
SHUFFLED_BYTES = 32 * 2**20


def _null_if_out_of_range(number: str, max_value: int) -> str:
    return f"if({number} BETWEEN 0 AND {max_value}, {number}, NULL)"


def _safe_timestamp_sql(seconds: str) -> str:
    return f"timestamp_seconds({_null_if_out_of_range(seconds, _MAX_EPOCH_SECONDS)})"


def _text(value: str) -> str:
    return f"make_valid_utf8(string({value}))"


def decode_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate and decode polls into `POLL_COLUMNS` and a `vehicles` array of vehicle entities.

    `outcome` is 'fetch_failed', 'undecodable' or 'ok'. An invalid poll never fails the job.
    """
    decode_udf = arrow_udf(decode_payloads, from_arrow_type(FEED_TYPE))
    fetched = polls.withColumn("payload", expr("if(http_status < 400, payload, NULL)"))
    feeds = _deduplicate_polls(fetched).select(
        "*", expand_struct_once(struct(decode_udf("payload").alias("feed")))
    )
    return feeds.selectExpr(
        "poll_id",
        "source_name",
        "received_at",
        """CASE WHEN payload IS NULL THEN 'fetch_failed'
                WHEN feed IS NULL THEN 'undecodable'
                ELSE 'ok' END AS outcome""",
        f"{_safe_timestamp_sql('feed.timestamp')} AS feed_timestamp",
        "feed.entities",
        "bigint(array_size(feed.vehicles)) AS vehicle_entities",
        "feed.vehicles",
    )


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate by `poll_id`. For large inputs, only the duplicated payloads are shuffled."""
    if estimate_size_bytes(polls) > SHUFFLED_BYTES:
        duplicate_ids = stage(
            polls.groupBy("poll_id").count().where("count > 1"), "repeated-polls"
        )
        if 16 * duplicate_ids.count() <= broadcast_limit(polls.sparkSession):
            unique_polls, duplicate_polls = (
                polls.join(broadcast(duplicate_ids), "poll_id", how)
                for how in ("anti", "semi")
            )
            return unique_polls.union(duplicate_polls.dropDuplicates(["poll_id"]))
    return repartition_small_input(polls, "poll_id").dropDuplicates(["poll_id"])


def reject_invalid_polls(decoded: DataFrame) -> DataFrame:
    """Mark a poll 'rejected' and set its `vehicles` to null if any vehicle entity is invalid.

    Adds `faulty_entities` and `first_faulty_index`. An entity is invalid if it lacks a vehicle id
    or position, or has an unparseable eight-character start date or an out-of-range number.
    """
    start_date = _text("entity.trip.start_date")
    is_invalid = f"""entity.vehicle_id IS NULL OR entity.position IS NULL
        OR length({start_date}) = 8 AND {parse_gtfs_date(start_date)} IS NULL
        OR entity.trip.direction_id > {_SMALLINT_MAX}
        OR entity.current_stop_sequence > {_INT_MAX}"""
    invalid_indices = f"filter(vehicles, entity -> {is_invalid}).entity_index AS faulty"
    return decoded.selectExpr("*", invalid_indices).selectExpr(
        "* EXCEPT (outcome, vehicles, faulty)",
        "bigint(nvl(array_size(faulty), 0)) AS faulty_entities",
        "array_min(faulty) AS first_faulty_index",
        "if(faulty_entities > 0, 'rejected', outcome) AS outcome",
        "if(faulty_entities > 0, NULL, vehicles) AS vehicles",
    )


def extract_pings(decoded: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one ping per entity with a vehicle id and position; `extra_exprs` adds SQL columns.

    The feed is not cleaned: duplicates are kept, and values that cannot be stored become null.
    """
    status_entries = ", ".join(
        f"{code}L, '{name}'" for code, name in enumerate(STOP_STATUSES)
    )
    return (
        decoded.selectExpr("* EXCEPT (vehicles)", "inline(vehicles)")
        .where("vehicle_id IS NOT NULL AND position IS NOT NULL")
        .selectExpr(
            *ENTITY_KEY,
            *extra_exprs,
            "received_at",
            "feed_timestamp",
            f"{_text('vehicle_id')} AS vehicle_id",
            f"{_text('trip.trip_id')} AS trip_id",
            f"{_text('trip.route_id')} AS route_id",
            f"smallint({_null_if_out_of_range('trip.direction_id', _SMALLINT_MAX)}) AS direction_id",
            f"{parse_gtfs_date(_text('trip.start_date'))} AS start_date",
            "double(position.latitude) AS vehicle_lat",
            "double(position.longitude) AS vehicle_lon",
            "position.bearing",
            "position.speed",
            f"map({status_entries})[current_status] AS current_status",
            f"int({_null_if_out_of_range('current_stop_sequence', _INT_MAX)}) AS current_stop_seq",
            f"{_text('stop_id')} AS stop_id",
            f"{_safe_timestamp_sql('timestamp')} AS vehicle_timestamp",
            "source_name",
        )
    )


def extract_pings_with_ids(decoded: DataFrame, after_id: int) -> DataFrame:
    """Run `extract_pings` and assign unique, non-consecutive ids greater than `after_id`.

    Pings are numbered per partition and the ids interleaved, which avoids a shuffle. `decoded`
    must come from a checkpoint so that a retried task generates the same ids.
    """
    num_partitions = decoded.rdd.getNumPartitions()
    id_offset = f"monotonically_increasing_id() % {2**33} * {num_partitions} + spark_partition_id()"
    return extract_pings(decoded, f"{after_id}L + 1 + {id_offset} AS ping_id")


def extract_quarantine_records(decoded: DataFrame) -> DataFrame:
    """Return invalid polls (`entity_index` -1) and entities that lack a vehicle id or position."""
    return (
        decoded.selectExpr("* EXCEPT (vehicles)", "inline_outer(vehicles)")
        .selectExpr(
            "poll_id",
            "nvl(entity_index, -1) AS entity_index",
            "source_name",
            "received_at",
            """CASE WHEN outcome != 'ok' THEN outcome
                    WHEN entity_index IS NULL THEN NULL
                    WHEN vehicle_id IS NULL THEN 'no_vehicle'
                    WHEN position IS NULL THEN 'no_position' END AS reason""",
        )
        .where("reason IS NOT NULL")
    )
