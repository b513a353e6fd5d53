"""Test the executor-side array functions against exact or brute-force references."""

import math
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punctual.functions import polyline
from punctual.functions.monotone import match_sequences
from punctual.functions.simplify import vertices_to_keep
from punctual.functions.sql_geometry import line_length, line_locate_point

GRID_POINT = st.tuples(st.integers(-6, 6), st.integers(-6, 6))
POINT_TYPE = pa.struct({"lon": pa.float64(), "lat": pa.float64()})


def to_arrow_lines(*lines) -> pa.Array:
    return pa.array(lines, pa.list_(POINT_TYPE))


def project_onto_segment(point, a, b) -> tuple[Fraction, Fraction]:
    """Return the exact squared distance to a segment and the nearest point's fraction along it."""
    (px, py), (dx, dy) = (
        (Fraction(p[0] - a[0]), Fraction(p[1] - a[1])) for p in (point, b)
    )
    fraction = (
        min(max((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1) if a != b else 0
    )
    return (px - fraction * dx) ** 2 + (py - fraction * dy) ** 2, fraction


def exact_fraction(line, point) -> float:
    candidates, cumulative_length = [], 0.0
    for a, b in pairwise(line):
        squared_distance, fraction = project_onto_segment(point, a, b)
        candidates.append(
            (squared_distance, cumulative_length + fraction * math.dist(a, b))
        )
        cumulative_length += math.dist(a, b)
    return min(candidates)[1] / cumulative_length if cumulative_length else 0.0


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(GRID_POINT, min_size=1, max_size=30), GRID_POINT), max_size=5
    )
)
def test_line_locate_point_returns_first_nearest_point(cases):
    lines = to_arrow_lines(*(line for line, _ in cases))
    points = [point for _, point in cases]
    actual = line_locate_point(lines, pa.array(points, POINT_TYPE)).to_pylist()
    assert actual == pytest.approx([exact_fraction(*case) for case in cases], abs=1e-12)
    assert all(0 <= fraction <= 1 for fraction in actual)


def test_rounding_error_never_selects_overlapping_return_leg():
    rng = np.random.default_rng(1)
    outbound = [
        tuple(p)
        for p in (rng.uniform(0, 0.002, (40, 2)).cumsum(0) + (-120.9, 36.1)).round(6)
    ]
    points = [
        tuple(p) for p in np.array(outbound * 50) + rng.normal(0, 0.0003, (2000, 2))
    ]
    actual = line_locate_point(
        to_arrow_lines(*[outbound + outbound[::-1]] * 2000),
        pa.array(points, POINT_TYPE),
    )
    assert max(actual.to_pylist()) <= 0.5 + 1e-12


def test_point_batch_is_split_when_segments_cannot_be_pruned(monkeypatch):
    monkeypatch.setattr(polyline, "_MAX_OPEN_STRETCHES", 64)
    overlapping_line = [(0, 0), (8, 0)] * 100
    points = [(x, 1) for x in range(9)]
    actual = line_locate_point(
        to_arrow_lines(*[overlapping_line] * 9), pa.array(points, POINT_TYPE)
    )
    assert actual.to_pylist() == pytest.approx([x / 8 / 199 for x in range(9)])


def test_passes_returns_one_candidate_per_nearby_pass():
    hairpin = polyline.Polylines(
        to_arrow_lines([(0, 0), (2, 0), (2, 0), (4.5, 0), (4.5, 1), (0, 1)])
    )
    with np.errstate(all="ignore"):
        passes = hairpin.passes(
            np.zeros(2, int), np.array([2.0, 2.0]), np.array([0.4, -1]), 0.5
        )
    assert passes.to_pylist() == [pytest.approx([0.2, 0.8]), pytest.approx([0.2])]


@pytest.mark.parametrize(
    ("line", "metres"),
    [
        ([(10, 20)], 0),
        ([(0, 0), (0, 0), (1, 0)], 111319.4908),
        ([(179.5, 0), (-179.5, 0)], 111319.4908),
        ([(0, 0), (0, 90)], 10001965.7293),
        # Flinders Peak to Buninyong, the standard worked example for the geodesic formula.
        ([(144.424867889, -37.951033417), (143.926495528, -37.652821139)], 54972.271),
    ],
)
def test_lengths_match_published_geodesics(line, metres):
    assert line_length(to_arrow_lines(line, line)).to_pylist() == pytest.approx(
        [metres] * 2, abs=0.001
    )


def test_missing_or_invalid_geometry_returns_null():
    valid_line = [(0, 0), (2, 0)]
    lines = to_arrow_lines(
        None,
        [],
        [(0, math.nan), (1, 1)],
        valid_line,
        [(0, 0), None],
        valid_line,
        valid_line,
    )
    points = pa.array([(1, 1)] * 5 + [None, (math.inf, 0)], POINT_TYPE)
    assert (
        line_locate_point(lines, points).to_pylist() == [None] * 3 + [0.5] + [None] * 3
    )
    assert line_length(lines).is_valid().to_pylist() == [False] * 3 + [
        True,
        False,
        True,
        True,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(GRID_POINT, min_size=1, max_size=8), st.sampled_from([0.31, 1.51, 3.01])
)
def test_simplification_keeps_fewest_vertices_within_tolerance(line, tolerance):
    def is_valid_simplification(indices) -> bool:
        return (indices[0], indices[-1]) == (0, len(line) - 1) and all(
            project_onto_segment(line[dropped], line[a], line[b])[0] <= tolerance**2
            for a, b in pairwise(indices)
            for dropped in range(a + 1, b)
        )

    axes = (pa.array([axis], pa.list_(pa.float64())) for axis in zip(*line))
    retained_indices = sorted(vertices_to_keep(*axes, tolerance)[0].as_py())
    assert is_valid_simplification(retained_indices)
    for size in range(1, len(retained_indices)):
        assert not any(
            map(is_valid_simplification, combinations(range(len(line)), size))
        )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0.0, 0.25, 0.5, 1.0]), max_size=2), max_size=6)
)
def test_match_sequences_maximizes_monotonic_matches(candidate_lists):
    def is_monotonic(fractions) -> bool:
        non_null = [fraction for fraction in fractions if fraction is not None]
        return non_null == sorted(non_null)

    (matched,) = match_sequences(pa.array([candidate_lists])).to_pylist()
    assignments = filter(
        is_monotonic, product(*([None, *candidates] for candidates in candidate_lists))
    )
    max_matches = max(
        len(assignment) - assignment.count(None) for assignment in assignments
    )
    assert len(matched) - matched.count(None) == max_matches
    assert is_monotonic(matched)
    assert all(
        selected in [None, *candidates]
        for selected, candidates in zip(matched, candidate_lists, strict=True)
    )
