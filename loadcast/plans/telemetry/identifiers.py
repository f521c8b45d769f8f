"""Jobs that list host, container and application identifiers and their numeric encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions import identifiers
from loadcast.operators.grouping import aggregate
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import NODE_MANAGER, SPARK_JVM
from loadcast.time_range import TimeRange


def normalize_host(
    spark: SparkSession, source: Source, time_range: TimeRange | None = None
) -> DataFrame:
    """Map each distinct node manager hostname to the normalized host used as a join key."""
    points_df = Inputs(spark, source).points(
        NODE_MANAGER, time_range, only_wanted=False
    )
    return aggregate(points_df, ["hostname"], "count(*) AS n_points").selectExpr(
        "hostname", f"{identifiers.extract_host('hostname')} AS host", "n_points"
    )


def container_id_to_number(
    spark: SparkSession, source: Source, time_range: TimeRange | None = None
) -> DataFrame:
    """List each container with its exact numeric ID, application ID and sample count.

    The numeric ID is null if the container ID lacks the expected prefix or exceeds 38 digits.
    """
    points_df = Inputs(spark, source).points(NODE_MANAGER, time_range)
    return aggregate(
        points_df, ["source AS container_id"], "count(*) AS n_samples"
    ).selectExpr(
        "container_id",
        f"{identifiers.container_number('container_id')} AS container_number",
        f"{identifiers.extract_application_id('container_id')} AS app_id",
        "n_samples",
    )


def app_id_from_container(
    spark: SparkSession, source: Source, time_range: TimeRange | None = None
) -> DataFrame:
    """Extract the application ID from each container ID, or null if it cannot be parsed."""
    return container_id_to_number(spark, source, time_range).select(
        "container_id", "app_id"
    )


def app_id_to_number(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each execution's application ID as an exact number, for use as a feature."""
    app_number_expr = identifiers.encode_application_id("app_id")
    executions_df = Inputs(spark, source).executions()
    return executions_df.selectExpr(
        "execution_id", "app_id", f"{app_number_expr} AS app_number"
    )


def number_to_app_id(
    spark: SparkSession, source: Source, sequence_digits: int = 4
) -> DataFrame:
    """Decode each execution's application number back into an application ID."""
    app_id_expr = identifiers.decode_application_id("app_number", sequence_digits)
    encoded_df = app_id_to_number(spark, source)
    return encoded_df.selectExpr(
        "execution_id", "app_number", f"{app_id_expr} AS restored_id"
    )


def app_id_round_trip(
    spark: SparkSession, source: Source, time_range: TimeRange | None = None
) -> DataFrame:
    """Check which application IDs round-trip through the numeric encoding.

    The encoding does not record where the sequence number starts, so sequences above 9999 do not.
    """
    inputs = Inputs(spark, source)
    jvm_app_ids_df = inputs.points(SPARK_JVM, time_range, only_wanted=False).select(
        "app_id"
    )
    return (
        jvm_app_ids_df.union(inputs.jobs().select("app_id"))
        .filter("app_id IS NOT NULL")
        .distinct()
        .selectExpr("*", f"{identifiers.encode_application_id('app_id')} AS app_number")
        .selectExpr(
            "*", f"{identifiers.decode_application_id('app_number')} AS restored_id"
        )
        .selectExpr("*", "restored_id <=> app_id AS survives")
    )
