"""Per-route time zones, for networks that span more than one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit, split


def with_agency_timezone(
    routes: DataFrame, agency: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each route with its `agency_id` and `agency_timezone`.

    Routes are dropped unless their zone exactly matches a tz database name. Spark would also accept
    offsets and abbreviations, which ignore daylight saving, and would fail the job on other values.
    """
    java = agency.sparkSession._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    valid_agencies = agency.filter(
        array_contains(split(lit(zone_ids), ","), col("agency_timezone"))
    )
    join_key = [*scope, "agency_id"]
    return routes.select(*join_key, "route_id").join(
        valid_agencies.select(*join_key, "agency_timezone"), join_key
    )
