"""Helpers for reading, parsing and writing CSV exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.hints import prevent_inlining
from loadcast.storage.paths import SharedPath

# Sort keys that restore the original line order, even when a file is split across tasks.
LINE_ORDER = ("file_name", "block", "read_order")

_MAX_CELLS = 20480
_QUOTED_CELL = '(?<=^|,)"(?:[^"]++|"")*+"'

# Escape quotes by doubling, keep whitespace, and write nulls and empty strings as empty fields.
# Multiline CSV files are not splittable, so limit the number of records per file.
EXPORT_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "multiLine": "true",
    "maxRecordsPerFile": "1000000",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a `line` column, along with the `LINE_ORDER` sort columns."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )


def split_cells(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse lines into a `cells` struct of strings; `fits` flags those with one field per column."""
    schema = ", ".join(f"{name} string" for name in (*columns, "_misfit"))
    options = """map('escape', '"', 'columnNameOfCorruptRecord', '_misfit')"""
    # Exceeding the parser's column limit would fail the job, so substitute a short malformed line.
    delimiter_count = f"regexp_count(regexp_replace(line, r'{_QUOTED_CELL}', ''), ',')"
    is_too_wide = (
        f"octet_length(line) >= {_MAX_CELLS} AND {delimiter_count} >= {len(columns)}"
    )
    line_expr = f"if({is_too_wide}, repeat(',', {len(columns)}), line)"
    parse_expr = prevent_inlining(f"from_csv({line_expr}, '{schema}', {options})")
    return lines_df.selectExpr("*", f"{parse_expr} AS cells").selectExpr(
        "*", "coalesce(line != '' AND cells._misfit IS NULL, false) AS fits"
    )


def export_csv(df: DataFrame, base_dir: SharedPath, name: str) -> DataFrame:
    """Write `df` as headerless CSV to the plain directory `base_dir`/`name`, and read it back.

    Files are staged in a sibling directory, so a failed write leaves the previous export intact.
    That export is then moved to `replaced`/`name`-<id>; delete it once no reader needs it.
    """
    target = base_dir / name
    run_id = f"{name}-{uuid.uuid4().hex}"
    df.write.options(**EXPORT_OPTIONS).csv(str(base_dir / f"unfinished-{run_id}"))
    if target.exists():
        (base_dir / "replaced").make_folder()
        target.move_to(base_dir / "replaced" / run_id)
    (base_dir / f"unfinished-{run_id}").move_to(target)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**EXPORT_OPTIONS)
        .csv(str(target))
    )
