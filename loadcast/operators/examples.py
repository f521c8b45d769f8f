"""Parse CSV export lines into numeric training examples.

The `validate_` functions keep every line and add a rejection `reason`, which is null for valid
lines. This lets training, the quarantine and the per-file report share the same rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from loadcast.functions.hints import prevent_inlining
from loadcast.functions.identifiers import encode_application_id, container_number
from loadcast.functions.values import is_measured, parse_number
from loadcast.operators.grouping import aggregate
from loadcast.operators.ordering import IndexedRows, index_sorted_rows, sort_rows
from loadcast.schemas import (
    CPU_LABEL,
    FEATURE_CSV_CELLS,
    FEATURES,
    LABELS,
    LEGACY_CSV_CELLS,
)
from loadcast.sources.csv_files import split_cells
from loadcast.storage.paths import SharedPath
from loadcast.storage.workspace import materialize, write_table

EXAMPLE_COLUMNS = (*FEATURES, *LABELS)
CPU_EXAMPLE_COLUMNS = (*FEATURES, f"{CPU_LABEL} AS label")
REJECTION_REASONS = ("edge", "wrong_width", "not_numeric", "unlabelled")

_LEGACY_IDS = {"container_id": "container_number", "app_id": "app_number"}
LEGACY_FEATURES = tuple(
    _LEGACY_IDS.get(cell, cell) for cell in LEGACY_CSV_CELLS if cell != CPU_LABEL
)


def validate_cell_counts(flagged_lines_df: DataFrame) -> DataFrame:
    """Split feature export lines into string columns, flagging boundary and wrong-width lines."""
    split_df = split_cells(flagged_lines_df, FEATURE_CSV_CELLS)
    cells_df = split_df.selectExpr(
        "*", *(f"cells.{name}" for name in FEATURE_CSV_CELLS)
    )
    return _with_rejection_reason(cells_df, edge="is_edge", wrong_width="NOT fits")


def validate_examples(flagged_lines_df: DataFrame) -> DataFrame:
    """Parse and validate the ten features and both labels in feature export lines."""
    split_df = split_cells(flagged_lines_df, FEATURE_CSV_CELLS)
    return _with_rejection_reason(
        split_df.selectExpr("*", *_parse_number_exprs(EXAMPLE_COLUMNS)),
        edge="is_edge",
        wrong_width="NOT fits",
        not_numeric=_any_null(EXAMPLE_COLUMNS),
        unlabelled=" OR ".join(f"NOT {is_measured(label)}" for label in LABELS),
    )


def validate_legacy_examples(
    lines_df: DataFrame, require_label: bool = False
) -> DataFrame:
    """Parse and validate legacy exports, encoding container and application IDs as numbers."""
    numeric_cols = [cell for cell in LEGACY_CSV_CELLS if cell not in _LEGACY_IDS]
    parsed_df = split_cells(lines_df, LEGACY_CSV_CELLS).selectExpr(
        "*",
        *_parse_number_exprs(numeric_cols),
        f"{container_number('cells.container_id')} AS container_number",
        f"{encode_application_id('cells.app_id')} AS app_number",
    )
    validated_df = _with_rejection_reason(
        parsed_df,
        wrong_width="NOT fits",
        not_numeric=_any_null(numeric_cols),
        bad_id=_any_null(_LEGACY_IDS.values()),
        unlabelled=f"{require_label} AND NOT {is_measured(CPU_LABEL)}",
    )
    return validated_df.withColumnRenamed(CPU_LABEL, "label")


def usable(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Select `line_id` and the given columns from lines that passed validation."""
    return validated_df.filter("reason IS NULL").selectExpr("line_id", *columns)


def quarantine_invalid_lines(
    validated_df: DataFrame, quarantine_path: SharedPath, *columns: str
) -> DataFrame:
    """Quarantine invalid lines with their source location and reason, and return the valid ones.

    The validation result is materialized first so that no line is parsed twice.
    """
    select_exprs = dict.fromkeys(["file_name", "line_id", "reason", *columns])
    materialized_df = materialize(
        validated_df.selectExpr(*select_exprs, "if(reason IS NULL, NULL, line) AS line")
    )
    rejected_df = materialized_df.filter("reason IS NOT NULL")
    write_table(
        rejected_df.selectExpr("file_name", "line_id", "reason", "line"),
        quarantine_path,
    )
    return usable(materialized_df, *columns)


def materialize_examples(
    flagged_lines_df: DataFrame, columns: Sequence[str] = EXAMPLE_COLUMNS
) -> DataFrame:
    """Materialize valid examples from feature exports so multi-pass jobs parse them only once."""
    return materialize(usable(validate_examples(flagged_lines_df), *columns))


def index_examples(
    flagged_lines_df: DataFrame,
    order_by: Sequence[str] = ("line_id",),
    columns: Sequence[str] = EXAMPLE_COLUMNS,
) -> IndexedRows:
    """Index valid examples from feature exports. `order_by` must order the lines without ties."""
    # Sorting reads its input twice (once to sample it), so sort the raw lines to parse only once.
    return index_sorted_rows(
        usable(validate_examples(sort_rows(flagged_lines_df, order_by)), *columns)
    )


def count_lines_by_reason(validated_df: DataFrame) -> DataFrame:
    """Count each file's total lines, rejected lines by reason, and valid lines."""
    return aggregate(
        validated_df,
        ["file_name"],
        "count(*) AS n_lines",
        *(
            f"count_if(reason = '{reason}') AS n_{reason}"
            for reason in REJECTION_REASONS
        ),
        "count_if(reason IS NULL) AS n_usable",
    )


def _parse_number_exprs(cells: Iterable[str]) -> list[str]:
    return [f"{parse_number(f'cells.{cell}')} AS {cell}" for cell in cells]


def _any_null(columns: Iterable[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)


def _with_rejection_reason(lines_df: DataFrame, **conditions: str) -> DataFrame:
    """Add a `reason` column with the name of the first matching condition, or null if none."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return lines_df.selectExpr(
        "*", f"{prevent_inlining(f'CASE {cases} END')} AS reason"
    )
