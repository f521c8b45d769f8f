"""Jobs that shuffle, split and batch examples, with exact split and batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import ordering
from loadcast.operators.examples import EXAMPLE_COLUMNS, index_examples
from loadcast.plans.inputs import Inputs, Source
from loadcast.schemas import LABELS, SAMPLE_KEY
from loadcast.time_range import DEFAULT_RANGE, TimeRange


def split_train_test(
    spark: SparkSession, source: Source, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Split the training table chronologically into train (earlier half) and test (later half).

    Evaluating on later samples shows how a model performs on future data. If the row count is odd,
    the test split gets the extra row.
    """
    columns = [*SAMPLE_KEY, *LABELS]
    df = Inputs(spark, source).wide_rows(time_range).selectExpr(*columns)
    return (
        ordering.index_rows(df, columns)
        .halves()
        .selectExpr("ordinal", *columns, "split")
    )


def assign_batches(
    spark: SparkSession, source: Source, batch_size: int = ordering.BATCH_SIZE
) -> DataFrame:
    """Assign exported examples to mini-batches within each split, dropping incomplete batches.

    Examples are ordered by line across files, and batch IDs start at 0 in each split.
    """
    split_df = index_examples(
        Inputs(spark, source).feature_lines(), columns=()
    ).halves()
    batched_df = ordering.assign_complete_batches(split_df, batch_size)
    return batched_df.selectExpr("line_id", "split", "batch_id", "slot")


def shuffle_rows(
    spark: SparkSession, source: Source, seed: int = ordering.SEED
) -> DataFrame:
    """Shuffle the exported examples into an order that depends only on the data and the seed.

    `ordinal` is a contiguous, zero-based index. Adjacent lines come from the same host and
    minute, so unshuffled batches would be highly correlated.
    """
    lines_df = Inputs(spark, source).feature_lines()
    shuffled = index_examples(lines_df, ordering.random_order_exprs(["line_id"], seed))
    return shuffled.rows.selectExpr("line_id", "ordinal", *EXAMPLE_COLUMNS)
