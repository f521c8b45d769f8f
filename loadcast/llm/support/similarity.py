"""Jaccard thresholds as exact fractions, to avoid floating-point error at the boundary."""

from __future__ import annotations

from fractions import Fraction


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a float threshold to a fraction, e.g. 0.8 to 4/5."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a Jaccard threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def meets_threshold(numerator, denominator, threshold: Fraction):
    """Return whether `numerator / denominator >= threshold`, for integers, arrays or columns."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
