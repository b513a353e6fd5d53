"""Expand GTFS calendars into the dates on which services and trips are scheduled to run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, unix_date

from punctual.operators.planning import exprs, prepare_skew_join_lookup
from punctual.schemas import WEEKDAYS

# GTFS exception types in calendar_dates.
SERVICE_ADDED = 1
SERVICE_REMOVED = 2

_DAYS_PER_CHUNK = 366


def service_dates(
    calendar: DataFrame,
    calendar_dates: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return one row per `service_id` and active `service_date`, optionally within a date range.

    `is_added` marks dates added by an exception. Calendar ranges are clipped first and then
    exploded a year at a time, since publishers encode open-ended service as a date in year 9999.
    """
    range_start = lit(start_date).cast("date")
    range_end = lit(end_date).cast("date")
    weekly_dates = (
        calendar.withColumns(
            {
                "first_day": unix_date(greatest("start_date", range_start)),
                "last_day": unix_date(least("end_date", range_end)),
            }
        )
        .filter("first_day <= last_day")
        .selectExpr(
            "*", f"explode(sequence(first_day, last_day, {_DAYS_PER_CHUNK})) AS since"
        )
        .selectExpr(
            "*",
            f"explode(sequence(since, least(since + {_DAYS_PER_CHUNK - 1}, last_day))) AS day",
        )
        .selectExpr("*", "date_from_unix_date(day) AS service_date")
        .filter(f"array({', '.join(WEEKDAYS)})[weekday(service_date)]")
        .selectExpr("service_id", "service_date", "0 AS exception_type")
    )
    exceptions = calendar_dates.filter(
        col("exception_type").isin(SERVICE_ADDED, SERVICE_REMOVED)
        & col("date").between(
            coalesce(range_start, "date"), coalesce(range_end, "date")
        )
    ).selectExpr("service_id", "date AS service_date", "exception_type")
    active_dates = (
        weekly_dates.unionByName(exceptions)
        .groupBy("service_id", "service_date")
        .agg(
            *exprs(
                f"bool_or(exception_type = {SERVICE_ADDED}) AS is_added",
                f"bool_or(exception_type = {SERVICE_REMOVED}) AS is_removed",
            )
        )
        .filter("is_added OR NOT is_removed")
    )
    return prepare_skew_join_lookup(
        active_dates.drop("is_removed"), "service_id", "service_date"
    )


def expand_trips_by_date(trips: DataFrame, active_dates: DataFrame) -> DataFrame:
    """Return one row per trip and date on which it runs, given the output of `service_dates`."""
    return trips.join(active_dates, "service_id").select(
        "trip_id", "service_date", "route_id", "service_id", "is_added"
    )
