import numpy as np
import pytest

from loadcast.operators import ordering
from loadcast.plans.examples.ordering import shuffle_rows
from loadcast.storage import sizes
from loadcast.storage.workspace import materialize
from tests.comparison import assert_same_rows, expected, to_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_numbered_rows(spark, size: int) -> ordering.IndexedRows:
    return ordering.index_rows(spark.range(size), ["id"])


def test_ordinals_follow_sort_order_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(0, 5000, 1, 7).selectExpr("nullif(id * 7919 % 613, 0) AS value")
    result = ordering.index_rows(df, ["value"])
    actual = to_sorted_rows(result.rows.select("ordinal", "value"))
    assert result.size == 5000
    assert actual == [(n, value) for n, (value,) in enumerate(to_sorted_rows(df))]


def test_duplicates_in_one_file_are_distributed_across_partitions(spark):
    duplicates_df = materialize(
        spark.range(0, 8000, 1, 1).selectExpr("'same' AS value")
    )
    result = ordering.index_rows(duplicates_df, ["value"]).rows
    rows_per_file = (
        result.selectExpr("input_file_name() AS file").groupBy("file").count().collect()
    )
    assert max(count for _, count in rows_per_file) <= 1500
    assert to_sorted_rows(result.select("ordinal")) == [(n,) for n in range(8000)]


def test_odd_row_count_puts_extra_row_in_test_split(spark):
    split_df = (
        make_numbered_rows(spark, 5)
        .halves()
        .select("id", "split", "position", "split_rows")
    )
    assert to_sorted_rows(split_df) == [
        (0, "train", 0, 2),
        (1, "train", 1, 2),
        (2, "test", 0, 3),
        (3, "test", 1, 3),
        (4, "test", 2, 3),
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 9001])
def test_split_in_half_by_id_handles_unsorted_skewed_ids(spark, size):
    df = spark.range(size).selectExpr("if(id % 9 = 0, xxhash64(id), id * id) AS id")
    splits = [
        split for _, split in to_sorted_rows(ordering.split_in_half_by_id(df, "id"))
    ]
    assert splits == ["train"] * (size // 2) + ["test"] * (size - size // 2)


def test_incomplete_last_batch_is_dropped(spark):
    batches_df = (
        make_numbered_rows(spark, 25).batches().select("id", "batch_id", "slot")
    )
    assert to_sorted_rows(batches_df) == [(n, n // 10, n % 10) for n in range(20)]


def test_pages_are_split_independently(spark):
    counts_df = (
        make_numbered_rows(spark, 23)
        .halves_per_page(10)
        .groupBy("page", "split")
        .count()
    )
    assert [count for *_, count in to_sorted_rows(counts_df)] == [5, 5, 5, 5, 2, 1]


def test_groups_are_split_independently_regardless_of_size(spark):
    df = spark.range(200_001).selectExpr("id", "if(id % 4 = 0, 'a', 'hot') AS name")
    split_pdf = (
        ordering.index_rows(df, ["name", "id"]).halves_per_group("name").toPandas()
    )
    for _, group in split_pdf.sort_values("id").groupby("name"):
        assert group.ordinal.tolist() == list(range(len(group)))
        assert ((group.split == "train") == (group.ordinal < len(group) // 2)).all()


@pytest.mark.parametrize("small_bytes", [0, sizes.SMALL_BYTES])
@pytest.mark.parametrize("offset", [0, 3, 99_999, 119_998, 500_000])
def test_page_returns_sorted_slice_at_any_offset(
    spark, monkeypatch, offset, small_bytes
):
    monkeypatch.setattr(sizes, "SMALL_BYTES", small_bytes)
    df = (
        spark.range(120_000)
        .selectExpr("119999 - id AS id")
        .selectExpr("*", "id div 6 AS sixth")
    )
    result = ordering.page(df, ["nullif(sixth, 0)", "id"], offset, 5)
    assert [row.id for row in result.collect()] == list(range(120_000))[
        offset : offset + 5
    ]


def test_shuffle_is_random_permutation_determined_by_seed(spark, built_dir, configure):
    result = shuffle_rows(spark, built_dir).toArrow().sort_by("line_id")
    assert_same_rows(
        result.drop_columns("ordinal"), expected(built_dir, "features_notebook")
    )
    ordinals = result["ordinal"].to_numpy()
    n = len(result)
    assert sorted(ordinals) == list(range(n))
    assert abs(np.corrcoef(ordinals, np.arange(n))[0, 1]) < 5 / n**0.5
    assert abs(np.corrcoef(ordinals[:-1], ordinals[1:])[0, 1]) < 5 / n**0.5

    configure({**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "5"})
    assert to_sorted_rows(shuffle_rows(spark, built_dir)) == to_sorted_rows(result)
    assert to_sorted_rows(shuffle_rows(spark, built_dir, seed=4)) != to_sorted_rows(
        result
    )
