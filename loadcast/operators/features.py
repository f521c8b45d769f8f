"""Feature selection and encoding for model training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from loadcast.functions.values import (
    array_of,
    is_measured,
    load_class,
    truncate_to_integer,
)
from loadcast.operators.ordering import IndexedRows, index_rows, random_order_exprs
from loadcast.operators.skew import skew_safe_join
from loadcast.schemas import CPU_LABEL, CPU_METRICS, FEATURES, SAMPLE_KEY
from loadcast.storage.sizes import is_small
from loadcast.storage.workspace import create_small_dataframe

UNKNOWN_CODE = -1

# Features for the main job: the ten defaults plus the time and the collector's encoded user name.
TELEMETRY_FEATURES = ("time", *CPU_METRICS, "user_code", *FEATURES[len(CPU_METRICS) :])
# Features used to predict a container's CPU load class.
LOAD_CLASS_FEATURES = ("nm_m39", "nm_m44", "nm_m57", "mem_avg_mb", "nm_m64")


def encode(
    df: DataFrame,
    lookup: DataFrame | Mapping[str, int],
    name_col: str = "user_name",
    code_col: str = "user_code",
    strict: bool = False,
) -> DataFrame:
    """Add `code_col` by looking up `name_col`. A lookup DataFrame must have unique names.

    Null or unknown names are encoded as -1. If `strict`, they fail the job with an error that
    includes the offending value.
    """
    if isinstance(lookup, Mapping):
        schema = f"{name_col} string, {code_col} int"
        lookup = create_small_dataframe(df.sparkSession, lookup.items(), schema)
    error_expr = f"raise_error(concat('no {code_col} for the {name_col} ', coalesce({name_col}, 'null')))"
    if is_small(lookup):
        joined_df = df.join(broadcast(lookup), name_col, "left")
    else:
        joined_df = skew_safe_join(df, lookup, [name_col], "left")
    return joined_df.selectExpr(
        *df.columns,
        f"coalesce({code_col}, {error_expr if strict else UNKNOWN_CODE}) AS {code_col}",
    )


def labelled(df: DataFrame, target: str, whole: bool = False) -> DataFrame:
    """Drop rows with a missing target and add it as `label`, truncated toward zero if `whole`."""
    label_expr = truncate_to_integer(target) if whole else target
    return df.filter(is_measured(target)).withColumn("label", expr(label_expr))


def build_load_class_examples(samples_df: DataFrame) -> DataFrame:
    """Label samples with their CPU load class, dropping those with missing CPU usage."""
    return samples_df.filter(is_measured(CPU_LABEL)).selectExpr(
        "*", f"{load_class(CPU_LABEL)} AS label"
    )


def index_by_time(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = SAMPLE_KEY
) -> IndexedRows:
    """Index labelled rows in key order, keeping only the keys, label and features.

    The label and features act as tiebreakers, making the index deterministic.
    """
    columns = list(dict.fromkeys([*keys, "label", *features]))
    return index_rows(df.selectExpr(*columns), columns)


def index_randomly(df: DataFrame, features: Sequence[str], seed: int) -> IndexedRows:
    """Index labelled rows in a reproducible random order, keeping only the features and label."""
    columns = [*features, "label"]
    return index_rows(df.selectExpr(*columns), random_order_exprs(columns, seed))


def as_float_vectors(
    df: DataFrame, features: Sequence[str], label: str, *extra_columns: str
) -> DataFrame:
    """Assemble the features into a single-precision array and cast the label to float."""
    vector_expr = array_of(f"float({feature})" for feature in features)
    return df.selectExpr(
        *extra_columns, f"{vector_expr} AS features", f"float({label}) AS label"
    )
