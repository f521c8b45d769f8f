"""Feature statistics, scaling and normalization."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from loadcast.functions.values import array_of, double_literal, text_literal
from loadcast.operators.grouping import aggregate

# Lower bound on the sum of squares in L2 normalization, to avoid division by zero.
L2_EPSILON = 1e-12


@dataclass(frozen=True)
class FixedNormalization:
    """`scale * (x - mean) / sqrt(variance + epsilon) + offset`, with hand-picked constants."""

    mean: float
    variance: float
    offset: float
    scale: float
    epsilon: float

    def of(self, value: str) -> str:
        constants = (
            self.scale,
            self.mean,
            math.sqrt(self.variance + self.epsilon),
            self.offset,
        )
        scale, mean, stddev, offset = map(double_literal, constants)
        return f"{scale} * ({value} - {mean}) / {stddev} + {offset}"


# Presets for raw telemetry ("metrics") and exported examples ("notebook").
NORMALIZATION_PRESETS = {
    "metrics": FixedNormalization(
        mean=50, variance=0.8, offset=5, scale=3, epsilon=0.005
    ),
    "notebook": FixedNormalization(
        mean=0.5, variance=0.5, offset=0.5, scale=2, epsilon=0.1
    ),
}


@dataclass(frozen=True)
class ScalingParams:
    """Per-input parameters for the transform `(x - offset) / divisor`.

    A `Decimal` offset is subtracted exactly, so long numeric IDs do not lose precision.
    """

    inputs: tuple[str, ...]
    divisors: tuple[float, ...]
    offsets: tuple[float | Decimal, ...]

    @classmethod
    def dividing(
        cls, inputs: Sequence[str], divisors: Sequence[float]
    ) -> ScalingParams:
        """Create scaling parameters with zero offsets."""
        return cls(tuple(inputs), tuple(divisors), (0.0,) * len(inputs))

    def expressions(self) -> list[str]:
        """Return SQL expressions for the scaled inputs, as doubles."""
        return [
            f"double({name} - {offset_literal(offset)}) / {double_literal(denom)}"
            for name, denom, offset in zip(
                self.inputs, self.divisors, self.offsets, strict=True
            )
        ]

    def columns(self) -> list[str]:
        """Return select expressions that scale each input and keep its column name."""
        return [
            f"{expr} AS {name}" for expr, name in zip(self.expressions(), self.inputs)
        ]

    def of(self, values: Iterable[float | Decimal]) -> list[float]:
        """Scale a single example."""
        shifted = (
            float(Decimal(x) - Decimal(offset))
            for x, offset in zip(values, self.offsets)
        )
        return [x / denom for x, denom in zip(shifted, self.divisors)]

    def followed_by(self, norm: FixedNormalization) -> ScalingParams:
        """Compose this scaling and a subsequent fixed normalization into one transform."""
        if not norm.scale or norm.variance + norm.epsilon <= 0:
            raise ValueError(
                "a normalization needs a scale and a positive variance plus epsilon"
            )
        factor = math.sqrt(norm.variance + norm.epsilon) / norm.scale
        center = norm.mean - norm.offset * factor
        offsets = (
            float(offset) + denom * center
            for offset, denom in zip(self.offsets, self.divisors)
        )
        return ScalingParams(
            self.inputs,
            tuple(denom * factor for denom in self.divisors),
            tuple(offsets),
        )


@dataclass(frozen=True)
class FeatureSummary:
    """Summary statistics per feature. For empty input, only the divisors are meaningful."""

    inputs: tuple[str, ...]
    n_rows: int
    means: tuple[float | Decimal, ...]
    minima: tuple[float | Decimal, ...]
    divisors: tuple[float, ...]

    def scaling(
        self, offsets: Mapping[str, float | Decimal] | None = None
    ) -> ScalingParams:
        """Return parameters that subtract any given `offsets`, then divide by the stddev."""
        raw_offsets = ((offsets or {}).get(name, 0.0) for name in self.inputs)
        typed_offsets = tuple(
            x if isinstance(x, Decimal) else float(x) for x in raw_offsets
        )
        return ScalingParams(self.inputs, self.divisors, typed_offsets)


def offset_literal(offset: float | Decimal) -> str:
    """Format an offset as a SQL literal without losing precision."""
    return f"{offset:f}BD" if isinstance(offset, Decimal) else double_literal(offset)


def stddev_expr(feature: str) -> str:
    """Build a SQL aggregate for the population stddev, exactly 0 for a constant feature."""
    # Merging partial aggregates adds rounding error, which can give a constant a nonzero stddev.
    return f"if(min({feature}) < max({feature}), stddev_pop({feature}), 0D)"


def divisor(feature: str) -> str:
    """Build a SQL aggregate for the feature's stddev, or 1 if it is constant or has no values."""
    return f"if({stddev_expr(feature)} > 0, stddev_pop({feature}), 1D)"


def repeatable(measure: str) -> str:
    """Round an aggregate to 12 significant digits, since the remaining ones depend on row order."""
    return f"double(format_string('%.11e', coalesce({measure}, 0D)))"


def summarize_features(
    df: DataFrame, features: Sequence[str], rounded: bool = False
) -> FeatureSummary:
    """Compute statistics for all features in one aggregation.

    If `rounded`, means and divisors are rounded with `repeatable`. Decimals can exceed double
    precision, so decimal columns are shifted by their minimum, which is computed in an extra pass.
    """
    decimal_cols = [
        name
        for name, dtype in df.dtypes
        if name in features and dtype.startswith("decimal")
    ]
    offsets = dict(
        zip(
            decimal_cols,
            (
                df.selectExpr(*map("min({})".format, decimal_cols)).first()
                if decimal_cols
                else ()
            ),
        )
    )
    offsets = [offsets.get(feature) or 0.0 for feature in features]
    shifted_exprs = [
        f"double({x} - {offset_literal(offset)})"
        for x, offset in zip(features, offsets)
    ]
    means = [f"avg({expr})" for expr in shifted_exprs]
    divisors = map(divisor, shifted_exprs)
    if rounded:
        means = map(repeatable, means)
        divisors = map(repeatable, divisors)
    minima = (f"min({expr})" for expr in shifted_exprs)
    agg_exprs = map(array_of, (means, minima, divisors))
    n_rows, means, minima, divisors = df.selectExpr("count(*)", *agg_exprs).first()

    def restore_offsets(stats: list[float]) -> tuple[float | Decimal, ...]:
        return tuple(
            Decimal(int(offset) + round(x)) if offset else x
            for offset, x in zip(offsets, stats)
        )

    return FeatureSummary(
        tuple(features),
        n_rows,
        restore_offsets(means),
        restore_offsets(minima),
        tuple(divisors),
    )


def compute_moments(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `mean` and population `stddev`, with one row per group and `feature`."""
    stats_expr = array_of(
        f"struct('{name}' AS feature, count(*) AS n_rows, avg({name}) AS mean,"
        f" {stddev_expr(name)} AS stddev)"
        for name in features
    )
    return aggregate(df, keys, f"{stats_expr} AS entries").selectExpr(
        *keys, "inline(entries)"
    )


def scale_each_split(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Divide each feature by its standard deviation within the row's split, 'train' or 'test'."""
    divisors_by_split = dict(
        aggregate(df, ["split"], array_of(map(divisor, features))).collect()
    )
    train_divs, test_divs = (
        divisors_by_split.get(split, [1.0] * len(features))
        for split in ("train", "test")
    )
    scaled_exprs = {
        name: f"{name} / if(split = 'train', {double_literal(train_div)}, {double_literal(test_div)}) AS {name}"
        for name, train_div, test_div in zip(features, train_divs, test_divs)
    }
    return df.selectExpr(*(scaled_exprs.get(column, column) for column in df.columns))


def normalize_with_presets(
    df: DataFrame,
    features: Sequence[str],
    presets: Mapping[str, FixedNormalization],
    *passthrough_cols: str,
) -> DataFrame:
    """Return one row per input row and `preset`, with an array of normalized `features`."""
    preset_structs = array_of(
        f"struct({text_literal(name)} AS preset, {array_of(map(preset.of, features))} AS features)"
        for name, preset in presets.items()
    )
    return df.selectExpr(*passthrough_cols, f"inline({preset_structs})")


def l2_normalize_batches(
    df: DataFrame, input_col: str, length: int, output_col: str
) -> DataFrame:
    """Add `output_col`, dividing each element of `input_col` by its L2 norm across the batch."""
    normalized = array_of(
        batch_l2_normalize_expr(f"{input_col}[{index}]") for index in range(length)
    )
    return df.selectExpr("*", f"{normalized} AS {output_col}")


def batch_l2_normalize_expr(value: str) -> str:
    """Build a SQL expression that divides `value` by its L2 norm within each `batch_id`."""
    sum_of_squares = f"sum({value} * {value}) OVER (PARTITION BY batch_id)"
    return f"{value} / sqrt(greatest({sum_of_squares}, {L2_EPSILON}))"
