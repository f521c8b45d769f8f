"""Decode the metric store's JSON responses.

A body is *well-formed* if it is one JSON object whose `series`, unless absent or null, is a list of
`{"name": string, "columns": [string], "values": [[cell]]}`. A *point* is a row of `values` with one
cell per column and an integer `time`. Fields are looked up by name; a duplicate name resolves to
its first occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from loadcast.functions.hints import prevent_inlining
from loadcast.functions.values import parse_integer, parse_number, text_literal
from loadcast.schemas import Measurement, fields
from loadcast.sources.exports import MissingColumnsError
from loadcast.sources.field_maps import FieldMap

IS_UNUSABLE = "status IN ('missing', 'malformed', 'error')"

QUARANTINE_SCHEMA = StructType(
    fields(LongType(), "response_id")
    + fields(IntegerType(), "series_no", "row_no")
    + fields(StringType(), "reason", "content")
)

# `from_json` ignores trailing content, so wrap the body in an array with a null sentinel after it.
# Names are parsed as variants because a string field would accept any JSON value.
_PARSED_BODY = """from_json(
    concat('{"bodies":[', body, ',null]}'),
    'bodies array<struct<
        series: array<struct<name: variant, columns: variant, values: array<array<string>>>>,
        error: string
     >>, corrupt string',
    map('columnNameOfCorruptRecord', 'corrupt',
        'allowSingleQuotes', 'false',
        'allowNonNumericNumbers', 'false')
)"""

_WELL_FORMED = """coalesce(
    parsed.corrupt IS NULL
    AND size(parsed.bodies) = 2
    AND get(parsed.bodies, 1) IS NULL
    AND answer IS NOT NULL
    AND (answer.series IS NULL OR forall(answer.series, s ->
        schema_of_variant(s.name) = 'STRING'
        AND schema_of_variant(s.columns) IN ('ARRAY<STRING>', 'ARRAY<VOID>')
        AND forall(try_cast(s.columns AS ARRAY<STRING>), name -> name IS NOT NULL)
        AND forall(s.values, cells -> cells IS NOT NULL))),
    false
)"""

_SERIES = """coalesce(
    transform(if(well_formed, answer.series, NULL), s -> struct(
        try_cast(s.name AS STRING) AS name,
        try_cast(s.columns AS ARRAY<STRING>) AS columns,
        s.values AS values)),
    array()
)"""

_STATUS = """CASE
    WHEN body IS NULL THEN 'missing'
    WHEN NOT well_formed THEN 'malformed'
    WHEN answer.error IS NOT NULL THEN 'error'
    WHEN exists(answer.series, s -> size(s.values) > 0) THEN 'ok'
    ELSE 'empty'
END"""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add `status` and `series` columns; `series` is empty unless the body is well-formed.

    The status is the first match among missing, malformed, error, empty and ok. `body` is retained
    only for unusable responses, so that they can be quarantined.
    """
    return (
        responses_df.selectExpr("*", f"{prevent_inlining(_PARSED_BODY)} AS parsed")
        .selectExpr("*", "get(parsed.bodies, 0) AS answer")
        .selectExpr("*", f"{prevent_inlining(_WELL_FORMED)} AS well_formed")
        .selectExpr(
            *responses_df.columns, f"{_STATUS} AS status", f"{_SERIES} AS series"
        )
        .selectExpr("* EXCEPT (body)", f"if({IS_UNUSABLE}, body, NULL) AS body")
    )


def explode_series(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per series, with its `name`, `columns` and `values`."""
    return parsed_df.selectExpr(
        "response_id", "received_at", "posexplode(series) AS (series_no, one)"
    ).selectExpr("response_id", "received_at", "series_no", "one.*")


def point_time_expr(columns: str, cells: str) -> str:
    """Build a SQL expression for the time of a `values` row, or null if it is not a valid point."""
    time_expr = parse_integer(f"get({cells}, {_field_index_expr('time', columns)})")
    return f"if(size({cells}) = size({columns}), {time_expr}, NULL)"


def require_fields(
    series_df: DataFrame, measurement: Measurement, field_map: FieldMap
) -> None:
    """Raise if the measurement has series and a mapped field is missing from all of them."""
    if not field_map:
        return
    measurement_df = series_df.filter(f"name = {text_literal(measurement.series)}")
    presence_exprs = (
        f"any(get(columns, {_field_index_expr(f, 'columns')}) IS NOT NULL)"
        for f in field_map.values()
    )
    for (column, field), is_present in zip(
        field_map.items(), measurement_df.selectExpr(*presence_exprs).first()
    ):
        if is_present is False:
            raise MissingColumnsError(
                f"series {measurement.series} lacks the field {field!r}, mapped to {column}"
            )


def decode_points(
    series_df: DataFrame, measurement: Measurement, field_map: FieldMap | None = None
) -> DataFrame:
    """Decode a measurement's points into its declared schema, with `response_id` prepended.

    Missing fields and non-numeric metrics become null.
    """
    source_fields = {
        name: name for name in (*measurement.tags, *measurement.metrics)
    } | dict(field_map or {})
    index_exprs = [
        f"{_field_index_expr(field, 'columns')} AS {name}_at"
        for name, field in source_fields.items()
    ]
    values_df = _explode_values(
        series_df.filter(f"name = {text_literal(measurement.series)}"), index_exprs
    )
    return values_df.filter("time IS NOT NULL").selectExpr(
        "response_id",
        "time",
        *(f"get(cells, {tag}_at) AS {tag}" for tag in measurement.tags),
        *(
            f"{parse_number(f'get(cells, {name}_at)')} AS {name}"
            for name in measurement.metrics
        ),
        "received_at",
    )


def explode_point_fields(series_df: DataFrame) -> DataFrame:
    """Unpivot points to one row per non-null field, as a number if numeric and as text otherwise."""
    position_columns = ("response_id", "series_no", "row_no", "column_no")
    return (
        _explode_values(
            series_df, [f"{_field_index_expr('time', 'columns')} AS time_at"]
        )
        .filter("time IS NOT NULL")
        .selectExpr("*", "posexplode(cells) AS (column_no, cell)")
        .filter("cell IS NOT NULL AND column_no != time_at")
        .selectExpr("*", f"{parse_number('cell')} AS number_value")
        .selectExpr(
            *position_columns,
            "name AS measurement",
            "time",
            "get(columns, column_no) AS field",
            "number_value",
            "if(number_value IS NULL, cell, NULL) AS text_value",
        )
    )


def get_undecodable_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records to quarantine: unusable bodies and rows that are not valid points."""
    invalid_bodies_df = parsed_df.filter(IS_UNUSABLE).selectExpr(
        "response_id",
        "int(NULL) AS series_no",
        "int(NULL) AS row_no",
        "status AS reason",
        "body AS content",
    )
    invalid_rows_df = (
        _explode_values(explode_series(parsed_df))
        .filter("time IS NULL")
        .selectExpr(
            "response_id",
            "series_no",
            "row_no",
            "if(size(cells) = size(columns), 'bad_time', 'wrong_width') AS reason",
            "to_json(cells) AS content",
        )
    )
    return invalid_bodies_df.unionByName(invalid_rows_df)


def _field_index_expr(field: str | int, columns: str) -> str:
    if isinstance(field, int):
        return str(field)
    return f"int(array_position({columns}, {text_literal(field)}) - 1)"


def _explode_values(
    series_df: DataFrame, series_exprs: Sequence[str] = ()
) -> DataFrame:
    """Explode `values` into rows and add `time`. `series_exprs` are evaluated before the explode."""
    return (
        series_df.selectExpr("*", *series_exprs)
        .selectExpr("* EXCEPT (values)", "posexplode(values) AS (row_no, cells)")
        .selectExpr(
            "*", f"{prevent_inlining(point_time_expr('columns', 'cells'))} AS time"
        )
    )
