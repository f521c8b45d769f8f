"""Jobs that scale and normalize the features of exported examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import examples, scaling
from loadcast.operators.ordering import split_in_half_by_id
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import FEATURES
from loadcast.storage.workspace import (
    resolve_output_dir,
    create_small_dataframe,
    write_table,
)


def feature_stddev(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the population standard deviation of each feature in the train and test splits.

    Returns one row per split and feature; a large difference between splits suggests drift. The
    value -1 is treated like any other, as it is by a model.
    """
    return scaling.compute_moments(
        _load_train_test_split(spark, source), FEATURES, ["split"]
    ).drop("mean")


def scale_by_stddev(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Scale all examples by the train split's standard deviations to avoid test data leakage.

    Writes `divisors`, which must also be used to scale future examples.
    """
    split_df = _load_train_test_split(spark, source)
    params = scaling.summarize_features(
        split_df.filter("split = 'train'"), FEATURES
    ).scaling()
    divisors_df = create_small_dataframe(
        spark, zip(FEATURES, params.divisors), "feature string, divisor double"
    )
    write_table(divisors_df, resolve_output_dir(spark, output_dir) / "divisors")
    return split_df.selectExpr("line_id", "split", *params.columns(), "label")


def scale_per_split(spark: SparkSession, source: Source) -> DataFrame:
    """Scale each split independently, so every feature has unit standard deviation in both.

    Constant features are left unchanged. The splits end up on different scales, so prefer
    `scale_by_stddev` for a model that will score new data.
    """
    return scaling.scale_each_split(_load_train_test_split(spark, source), FEATURES)


def normalize_fixed(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the features with each preset of fixed constants, without computing statistics.

    Returns one row per example and preset. Each row is normalized independently.
    """
    validated_df = examples.validate_examples(Inputs(spark, source).feature_lines())
    examples_df = examples.usable(validated_df, *FEATURES)
    return scaling.normalize_with_presets(
        examples_df, FEATURES, scaling.NORMALIZATION_PRESETS, "line_id"
    )


def _load_train_test_split(spark: SparkSession, source: Source) -> DataFrame:
    lines_df = Inputs(spark, source).feature_lines()
    split_df = split_in_half_by_id(
        examples.materialize_examples(lines_df, examples.CPU_EXAMPLE_COLUMNS), "line_id"
    )
    return split_df.selectExpr("line_id", "split", *FEATURES, "label")
