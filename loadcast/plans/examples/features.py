"""Jobs that select features and labels for training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.values import truncate_to_integer
from loadcast.operators import examples, features
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import CPU_LABEL, FEATURES, LABELS, MEM_LABEL, SAMPLE_KEY
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def extract_label(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    target: str = CPU_LABEL,
    whole: bool = True,
) -> DataFrame:
    """Extract the target of each labelled training row, by default CPU usage in whole percent."""
    wide_df = Inputs(spark, source).wide_rows(time_range)
    return features.labelled(wide_df, target, whole).selectExpr(*SAMPLE_KEY, "label")


def features_from_metrics(
    spark: SparkSession,
    source: Source,
    time_range: TimeRange = DEFAULT_RANGE,
    keep_labels: bool = False,
) -> DataFrame:
    """Prepare the main job's twelve features, with both labels truncated to integers.

    `keep_labels` also includes the raw label columns; using them as features would leak the target.
    """
    wide_df = Inputs(spark, source).wide_rows(time_range, features.TELEMETRY_FEATURES)
    return features.labelled(wide_df, CPU_LABEL, whole=True).selectExpr(
        *SAMPLE_KEY,
        *(name for name in features.TELEMETRY_FEATURES if name not in SAMPLE_KEY),
        *(LABELS if keep_labels else ()),
        "label",
        f"{truncate_to_integer(MEM_LABEL)} AS mem_label",
    )


def assemble_features(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble each exported example into a single-precision feature vector with its CPU label."""
    validated_df = examples.validate_examples(Inputs(spark, source).feature_lines())
    examples_df = examples.usable(validated_df, *examples.EXAMPLE_COLUMNS)
    return features.as_float_vectors(examples_df, FEATURES, CPU_LABEL, "line_id")
