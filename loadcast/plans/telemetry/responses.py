"""Jobs that process saved JSON responses from the metric store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import series
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import CONTAINER_METRICS, NODE_MANAGER
from loadcast.sources import responses
from loadcast.storage.workspace import materialize, resolve_output_dir, write_table


def decode_series(spark: SparkSession, source: Source) -> DataFrame:
    """Explode responses of any measurement into one row per field, without requiring a schema.

    Each row records the value's position in the body. Numbers, quoted or not, go in `number_value`
    and other values in `text_value`. Null values and malformed bodies produce no rows.
    """
    return responses.explode_point_fields(
        responses.explode_series(_load_parsed_responses(spark, source))
    )


def union_series(spark: SparkSession, source: Source) -> DataFrame:
    """Union all node manager series into one typed table, even if their schemas differ.

    Missing fields and non-numeric metrics become null.
    """
    points_df = responses.decode_points(
        responses.explode_series(_load_parsed_responses(spark, source)), NODE_MANAGER
    )
    return points_df.selectExpr(
        "response_id", "time", *NODE_MANAGER.tags, *CONTAINER_METRICS
    )


def join_series(spark: SparkSession, source: Source) -> DataFrame:
    """Join the CPU and memory series within each response.

    Only the first two series of a response are used. Their points are joined on time and host,
    never across responses.
    """
    return series.join_host_series(_load_parsed_responses(spark, source))


def validate_responses(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Classify responses as valid, empty, failed or malformed before they are loaded.

    Writes `quarantine`: the missing, malformed and failed responses with their bodies.
    """
    output_path = resolve_output_dir(spark, output_dir)
    classified_df = materialize(
        series.count_response_contents(_load_parsed_responses(spark, source), "body")
    )
    invalid_df = classified_df.filter(responses.IS_UNUSABLE).select(
        "response_id", "status", "body"
    )
    write_table(invalid_df, output_path / "quarantine")
    return classified_df.drop("body")


def response_layout_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect upstream schema drift, which would misalign features that are read by position.

    Returns one row per measurement and column list. `is_usual` marks the most frequent list;
    `n_moved` and `n_missing` count how many of its columns are moved or missing in each other list.
    """
    return series.detect_schema_drift(
        responses.explode_series(_load_parsed_responses(spark, source))
    )


def _load_parsed_responses(spark: SparkSession, source: Source) -> DataFrame:
    return responses.parse_responses(Inputs(spark, source).responses())
