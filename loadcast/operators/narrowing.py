"""Prune stored tables before a join to the rows that can match an incoming batch."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loadcast.functions.times import period_start
from loadcast.operators.cleaning import Telemetry
from loadcast.operators.grouping import aggregate
from loadcast.operators.joins import JOB_KEY
from loadcast.schemas import HOST_KEY
from loadcast.storage.sizes import is_small
from loadcast.time_range import HOUR, TimeRange

# Beyond this many ranges, a filter costs more in query planning than it saves.
MAX_TIME_RANGES = 32
# Maximum Bloom filter size in 64-bit words. It stays selective up to about ten keys per word.
FILTER_WORDS = 2**19


def compute_covering_ranges(
    df: DataFrame, max_ranges: int = MAX_TIME_RANGES
) -> list[TimeRange]:
    """Return up to `max_ranges` ranges that cover all timestamps and exclude the longest gaps."""
    hourly_df = aggregate(
        df, [period_start("time", HOUR)], "min(time)", "max(time)"
    ).dropna()
    intervals = sorted((first, last) for _, first, last in hourly_df.collect())
    if not intervals:
        return []
    gaps = [(before[1], after[0]) for before, after in pairwise(intervals)]
    longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = [
        intervals[0][0],
        *(time for gap in sorted(longest_gaps) for time in gap),
        intervals[-1][1],
    ]
    return [
        TimeRange.between_seconds(a - 1, b + 1)
        for a, b in zip(bounds[::2], bounds[1::2])
    ]


def flag_bloom_matches(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the rows of `probe_df` whose key may occur in `build_df`.

    The keys of `build_df` are broadcast as a bounded-size Bloom filter, so `probe_df` is not
    shuffled. Each key sets three bits in one word. A saturated filter produces more false
    positives, but never false negatives.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_expr = f"pmod({hash_expr} >> 18, {FILTER_WORDS}) AS _word"
    mask = " | ".join(
        f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = aggregate(build_df, [word_expr], f"bit_or({mask}) AS _bits")
    joined_df = probe_df.selectExpr("*", word_expr).join(
        broadcast(bloom_df), "_word", "left"
    )
    return joined_df.selectExpr(
        *probe_df.columns, f"(({mask}) & ~nvl(_bits, 0L)) = 0 AS {flag_col}"
    )


def prune_to_samples(telemetry: Telemetry) -> Telemetry:
    """Prune CPU, memory and job rows that match no sample. Expects cached or materialized samples.

    The samples' time ranges are pushed down to the scans, so a late-arriving sample adds only its
    own second rather than every hour since. Remaining rows are filtered by join key as they are
    read: with an exact semi join if the keys are small enough to broadcast, and with
    `flag_bloom_matches` otherwise.
    """
    samples, cpu, mem, jobs = telemetry
    time_filter = (
        " OR ".join(span.holds() for span in compute_covering_ranges(samples))
        or "false"
    )

    def filter_by_sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        keys_df = samples.select(*keys)
        if is_small(keys_df):
            return df.join(broadcast(keys_df), list(keys), "semi")
        return (
            flag_bloom_matches(df, keys_df, keys, "_wanted")
            .filter("_wanted")
            .drop("_wanted")
        )

    cpu, mem = (
        filter_by_sample_keys(df.filter(time_filter), HOST_KEY) for df in (cpu, mem)
    )
    return Telemetry(samples, cpu, mem, filter_by_sample_keys(jobs, JOB_KEY))
