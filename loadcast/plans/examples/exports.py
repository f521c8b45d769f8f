"""Jobs that read CSV exports from earlier clusters.

Jobs that take an `output_dir` write every rejected line to `quarantine`, along with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import examples
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import FEATURE_CSV_CELLS
from loadcast.storage.workspace import resolve_output_dir


def trim_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Drop each export's first line (usually a header) and last line (often truncated)."""
    return Inputs(spark, source).feature_lines().filter("NOT is_edge").drop("is_edge")


def scan_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse feature exports into 19 raw string columns, skipping each file's first and last line."""
    validated_df = examples.validate_cell_counts(Inputs(spark, source).feature_lines())
    quarantine_path = resolve_output_dir(spark, output_dir) / "quarantine"
    return examples.quarantine_invalid_lines(
        validated_df, quarantine_path, "file_name", *FEATURE_CSV_CELLS
    )


def validate_csv_files(spark: SparkSession, source: Source) -> DataFrame:
    """Count each export's lines by status: trimmed, malformed, unlabelled or valid for training.

    Returns one row per file. Each line is counted under the first reason that applies, so the
    counts add up to `n_lines`.
    """
    return examples.count_lines_by_reason(
        examples.validate_examples(Inputs(spark, source).feature_lines())
    )


def features_notebook(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Prepare examples from feature exports: the ten default features and both labels.

    These examples are used for interactive work and by every other job on feature exports. A line
    is valid if it is not the first or last in its file, it has 19 fields, all twelve values are
    numeric, and neither label is -1.
    """
    validated_df = examples.validate_examples(Inputs(spark, source).feature_lines())
    quarantine_path = resolve_output_dir(spark, output_dir) / "quarantine"
    return examples.quarantine_invalid_lines(
        validated_df, quarantine_path, *examples.EXAMPLE_COLUMNS
    )


def features_with_ids(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Prepare examples from legacy exports, with numeric container and application IDs.

    These files have no header, so any line with 15 fields is valid if all of them parse. The label
    is CPU usage, and -1 values are kept.
    """
    validated_df = examples.validate_legacy_examples(
        Inputs(spark, source).legacy_lines()
    )
    quarantine_path = resolve_output_dir(spark, output_dir) / "quarantine"
    return examples.quarantine_invalid_lines(
        validated_df, quarantine_path, *examples.LEGACY_FEATURES, "label"
    )
