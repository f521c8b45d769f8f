import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadcast.time_range import NANOS_PER_SECOND, TimeRange

instants = st.builds(
    lambda s, ns: s * NANOS_PER_SECOND + ns, st.integers(-50, 50), st.integers(-2, 2)
)


@given(instants, instants, st.integers(-51, 51))
def test_inclusive_second_bounds_match_exclusive_nanosecond_bounds(start, end, second):
    time_range = TimeRange(start, end)
    assert (time_range.first_second <= second <= time_range.last_second) == (
        start < second * NANOS_PER_SECOND < end
    )


@given(instants, instants, st.integers(1, 30), instants)
def test_slices_cover_range_without_gaps_or_overlap(start, end, slice_seconds, instant):
    matching_slices = [
        s
        for s in TimeRange(start, end).slices(slice_seconds)
        if s.start_ns < instant < s.end_ns
    ]
    assert len(matching_slices) == (start < instant < end)


@given(instants, instants, st.integers(-51, 51), instants)
def test_split_assigns_each_instant_to_correct_side_of_cutoff(
    start, end, cutoff, instant
):
    in_splits = [
        s.start_ns < instant < s.end_ns for s in TimeRange(start, end).split_at(cutoff)
    ]
    in_range = start < instant < end
    assert in_splits == [
        in_range and instant < cutoff * NANOS_PER_SECOND,
        in_range and instant >= cutoff * NANOS_PER_SECOND,
    ]


def test_start_bound_is_exclusive_at_nanosecond_precision():
    assert TimeRange(1501758105000000000, 2 * 10**18).first_second == 1501758106
    assert TimeRange(1501758104999999999, 2 * 10**18).first_second == 1501758105


def test_float_bounds_are_rejected():
    with pytest.raises(TypeError, match="nanoseconds"):
        TimeRange(1.5e18, 2 * 10**18)
