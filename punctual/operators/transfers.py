"""Count connections between routes without materialising every pair of arrivals.

Arrivals with the same route, place and scheduled second are aggregated into one *timetable entry*
with a histogram of observed arrival times. Delays are trimmed, which bounds the histogram's size.
Only entries are joined, and only within a time bucket, so the cost scales with the number of
scheduled connections rather than the number of reporting vehicles.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from punctual.operators.planning import exprs
from punctual.scratch import checkpoint

_PLACE_DATE_KEY = ("place_id", "service_date")


def count_connections(
    arrivals: DataFrame, min_wait_sec: int, max_wait_sec: int, walk_sec: int
) -> DataFrame:
    """Count scheduled `connections` and those `made`, per place and ordered pair of routes."""
    entry_sql = """struct(route_id, bigint(arrival_time) AS due, sum(count) AS arrivals,
        min(observed_sec) AS earliest, max(observed_sec) AS latest,
        collect_list(struct(observed_sec, count)) AS histogram) AS entry"""
    entries = checkpoint(
        arrivals.groupBy(*_PLACE_DATE_KEY, "route_id", "arrival_time", "observed_sec")
        .count()
        .groupBy(*_PLACE_DATE_KEY, "route_id", "arrival_time")
        .agg(expr(entry_sql))
    )

    def bucket_sql(wait_sec: int) -> str:
        return f"floor((entry.due + {wait_sec}) / {max_wait_sec - min_wait_sec + 1})"

    feeders = entries.selectExpr(
        *_PLACE_DATE_KEY,
        f"explode(sequence({bucket_sql(min_wait_sec)}, {bucket_sql(max_wait_sec)})) AS slot",
        "entry AS feeder",
    )
    onward = entries.selectExpr(
        *_PLACE_DATE_KEY, f"{bucket_sql(0)} AS slot", "entry AS onward"
    )
    return (
        feeders.join(onward, [*_PLACE_DATE_KEY, "slot"])
        .filter(
            f"""feeder.route_id != onward.route_id
                AND onward.due - feeder.due BETWEEN {min_wait_sec} AND {max_wait_sec}"""
        )
        .groupBy(
            *exprs(
                "place_id",
                "feeder.route_id AS from_route_id",
                "onward.route_id AS to_route_id",
            )
        )
        .agg(
            expr("sum(feeder.arrivals * onward.arrivals) AS connections"),
            expr(f"sum({_made_connections_sql(walk_sec)}) AS made"),
        )
    )


def _made_connections_sql(walk_sec: int) -> str:
    """Build SQL that counts the feeder/onward arrival pairs with enough walking time to transfer.

    Unless all or no pairs qualify, the two histograms are merged in time order, and each onward
    arrival adds the running total of feeder arrivals at least `walk_sec` before it.
    """
    return f"""CASE
        WHEN onward.earliest >= feeder.latest + {walk_sec} THEN feeder.arrivals * onward.arrivals
        WHEN onward.latest < feeder.earliest + {walk_sec} THEN 0
        ELSE aggregate(
            sort_array(concat(
                transform(feeder.histogram, h ->
                    struct(h.observed_sec + {walk_sec} AS second, 0L AS leaving, h.count AS ready)),
                transform(onward.histogram, h ->
                    struct(h.observed_sec AS second, h.count AS leaving, 0L AS ready))
            )),
            struct(0L AS ready, 0L AS made),
            (so_far, step) -> struct(
                so_far.ready + step.ready AS ready,
                so_far.made + so_far.ready * step.leaving AS made
            )
        ).made
    END"""
