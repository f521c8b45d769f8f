"""Mapping of source fields to target schema columns.

A field map maps target columns to source fields by name or zero-based position. Unmapped columns
are looked up by their target name, and may be missing as long as no job uses them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from loadcast.sources.exports import MissingColumnsError

FieldMap = Mapping[str, str | int]


def resolve_field_positions(
    field_map: FieldMap,
    columns: Sequence[str],
    source_fields: Sequence[str],
    source_name: str,
) -> dict[str, int]:
    """Return the position in `source_fields` of each column found in the source.

    Duplicate names resolve to the first match. Raises if an explicitly mapped field is missing.
    """
    positions = {}
    for column in columns:
        field = field_map.get(column, column)
        if field in (
            range(len(source_fields)) if isinstance(field, int) else source_fields
        ):
            positions[column] = (
                field if isinstance(field, int) else source_fields.index(field)
            )
        elif column in field_map:
            raise MissingColumnsError(
                f"{source_name} lacks the field {field!r}, mapped to {column}"
            )
    return positions


def select_fields(
    df: DataFrame, schema: StructType, field_map: FieldMap, source_name: str
) -> DataFrame:
    """Select and cast fields to match `schema`. Evaluating a missing column fails the job."""
    positions = resolve_field_positions(
        field_map, schema.names, df.columns, source_name
    )
    positional_df = df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
    columns = {
        name: raise_error(f"{source_name} has no field for {name}")
        for name in schema.names
    }
    columns |= {name: positional_df[position] for name, position in positions.items()}
    return positional_df.select(
        [columns[f.name].cast(f.dataType).alias(f.name) for f in schema]
    )
