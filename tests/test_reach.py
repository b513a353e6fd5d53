"""Test both earliest-arrival strategies against a brute-force search over all stop time pairs."""

import random

import pytest

from punctual.operators.planning import BROADCAST_LIMIT_SETTING
from punctual.operators.reach import find_earliest_arrivals

START, END = 10, 90
CALL_SCHEMA = "trip_id string, stop_sequence int, place_id string, arrival_time int, departure_time int"
SEARCH_STRATEGIES = pytest.mark.parametrize(
    "limit", [2**20, 0], ids=["broadcast", "joins"]
)


def search(spark, stop_times: list[tuple], origins: list[str]) -> list[tuple]:
    arrivals_df = find_earliest_arrivals(
        spark.createDataFrame(stop_times, CALL_SCHEMA),
        spark.createDataFrame(list(zip(origins)), "origin_id string"),
        START,
        END,
    )
    return sorted(map(tuple, arrivals_df.collect()))


def brute_force_earliest_arrivals(stop_times: list[tuple], origin: str) -> list[tuple]:
    connections = [
        (from_place, departure, to_place, arrival)
        for from_trip, from_sequence, from_place, _, departure in stop_times
        for to_trip, to_sequence, to_place, arrival, _ in stop_times
        if from_trip == to_trip
        and from_sequence < to_sequence
        and None not in (departure, arrival)
    ]
    earliest, previous = {origin: START}, None
    while earliest != previous:
        previous = dict(earliest)
        for from_place, departure, to_place, arrival in connections:
            if (
                earliest.get(from_place, END + 1)
                <= departure
                <= arrival
                < earliest.get(to_place, END + 1)
            ):
                earliest[to_place] = arrival
    return [
        (origin, place, arrival_sec)
        for place, arrival_sec in earliest.items()
        if place != origin
    ]


@SEARCH_STRATEGIES
def test_matches_brute_force_with_non_monotonic_times_nulls_and_duplicates(
    spark, settings, limit
):
    settings({BROADCAST_LIMIT_SETTING: limit})
    rng = random.Random(11)
    places = [f"p{index}" for index in range(40)]
    times = [None, *range(0, 105, 5)]
    stop_times = [
        (f"t{rng.randrange(12)}", rng.randrange(-3, 9), place, *rng.choices(times, k=2))
        for place in rng.choices(places, k=240)
    ]
    expected = sorted(
        row
        for origin in places
        for row in brute_force_earliest_arrivals(stop_times, origin)
    )
    assert len(expected) > 500
    assert (
        search(spark, stop_times + stop_times[:9], [*places, "p1", "unserved"])
        == expected
    )


@SEARCH_STRATEGIES
def test_returns_no_arrivals_without_stop_times_in_window(spark, settings, limit):
    settings({BROADCAST_LIMIT_SETTING: limit})
    assert search(spark, [("t", 1, "a", 1, 2), ("t", 2, "b", 95, 96)], ["a"]) == []
