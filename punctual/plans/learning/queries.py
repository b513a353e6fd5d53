"""Forecasting and inference queries.

Forecast models are trained on the history before `cutoff`. Predictions for the remaining data are
returned alongside the actual values, so accuracy can be evaluated directly from the result.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.clock import DEFAULT_ZONE, service_date
from punctual.models.forecasts import lateness_forecasts, forecast_running_times
from punctual.models.stop_status import predict_status
from punctual.models.trip_inference import EARLIEST_SEC, LATEST_SEC, infer_trips
from punctual.operators.arrivals import observed_arrivals, build_traversals
from punctual.operators.matching import score_in_order
from punctual.operators.ordering import is_skewed
from punctual.operators.runs import with_stop_distances
from punctual.operators.scoring import score_pings, trim_outliers
from punctual.operators.service import service_dates
from punctual.sources.dataset import Data, open_dataset

CUTOFF = datetime(2026, 11, 2, 8, tzinfo=UTC)


def forecast_lateness(
    spark: SparkSession,
    data: Data,
    cutoff: datetime = CUTOFF,
    horizon_sec: int = 600,
    leeway_sec: int = 60,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return each vehicle's forecast and actual lateness `horizon_sec` after a ping."""
    data = open_dataset(spark, data)
    trimmed_pings = trim_outliers(score_pings(data.pings, data.schedule, zone))
    skewed = is_skewed(data.pings, "vehicle_id")
    return lateness_forecasts(trimmed_pings, cutoff, horizon_sec, leeway_sec, skewed)


def predict_segment_times(
    spark: SparkSession, data: Data, cutoff: datetime = CUTOFF, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return scheduled, predicted and actual running times between consecutive stops."""
    data = open_dataset(spark, data)
    traversals = build_traversals(
        observed_arrivals(data.pings, data.schedule, zone), data["stop_times"]
    )
    return forecast_running_times(traversals, cutoff, zone)


def learn_stop_status(
    spark: SparkSession, data: Data, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict a stop status for each located ping, training on vehicles that report one."""
    data = open_dataset(spark, data)
    return predict_status(with_stop_distances(data.pings, data.schedule), cutoff)


def match_pings_in_order(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Map-match and score located pings in travel order to handle loops and position jumps.

    `matched_fraction` is interpolated from neighbouring pings unless `is_anchor`, and null if the
    ping has no anchor on one side. `nearest_fraction` is the nearest-point match, for comparison.
    """
    data = open_dataset(spark, data)
    return score_in_order(data.pings, data.schedule, zone).selectExpr(
        "ping_id",
        "vehicle_id",
        "trip_id",
        "route_id",
        "received_at",
        "service_date",
        "nearest_fraction",
        "actual_fraction AS matched_fraction",
        "is_anchor",
        "prev_call.stop_sequence AS prev_sequence",
        "next_call.stop_sequence AS next_sequence",
        "lateness_sec",
    )


def infer_missing_trips(
    spark: SparkSession,
    data: Data,
    earliest_sec: int = EARLIEST_SEC,
    latest_sec: int = LATEST_SEC,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Infer the trip and lateness of each ping that has no scheduled trip id.

    Candidate trips must imply a lateness between `earliest_sec` and `latest_sec`. A wider window
    detects larger delays, but is more likely to match the preceding or following trip by mistake.
    """
    data = open_dataset(spark, data)
    start_date, end_date = data.pings.agg(
        F.min(service_date(zone)) - 1, F.max(service_date(zone))
    ).first()
    dates = service_dates(
        data["calendar"], data["calendar_dates"], start_date, end_date
    )
    return infer_trips(
        data.pings, data.schedule, dates, zone, (earliest_sec, latest_sec)
    )
