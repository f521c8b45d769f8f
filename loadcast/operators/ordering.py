"""Distributed row indexing, train/test splits, batching, pagination and boundary row detection.

An unpartitioned window would move every row to a single task. Instead, rows are sorted across the
cluster, indexed within each partition, and offset by the sizes of the preceding partitions. The
sorted rows are materialized once, so indexes stay stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadcast.operators.grouping import aggregate
from loadcast.operators.skew import SALT_SEED_COLUMN, with_salt_seed
from loadcast.session import get_shuffle_partitions
from loadcast.storage.sizes import is_small
from loadcast.storage.workspace import materialize

BATCH_SIZE = 10
PAGE_SIZE = 10000
SEED = 3

# `monotonically_increasing_id` stores the partition ID above the lowest 33 bits.
_ROW_BITS = 33
# Maximum rows per chunk when spreading a group across tasks for a join with per-group values.
_CHUNK_ROWS = 65536
# A page that ends within this many distinct values of the first sort key avoids a full sort.
_HEAD_KEY_LIMIT = 10000
# The median ID search counts 2 ** _RANGE_BITS buckets per pass.
_RANGE_BITS = 12


@dataclass(frozen=True)
class IndexedRows:
    """A DataFrame with an `ordinal` column running from 0 to `size` - 1."""

    rows: DataFrame
    size: int

    def halves(self) -> DataFrame:
        """Split the rows in order into train and test halves; see `split_in_half`."""
        return split_in_half(self.rows, "ordinal", f"{self.size}L")

    def whole(self) -> DataFrame:
        """Assign all rows to the train split."""
        return self.rows.selectExpr(
            "*",
            "'train' AS split",
            "ordinal AS position",
            f"{self.size}L AS split_rows",
        )

    def batches(self, batch_size: int = BATCH_SIZE) -> DataFrame:
        """Assign the rows to fixed-size batches; see `assign_complete_batches`."""
        return assign_complete_batches(self.whole(), batch_size)

    def per_group(self, key: str) -> DataFrame:
        """Restart the `ordinal` in each group, and add the group's size as `group_rows`.

        `key` must be non-null and the leading sort key.
        """
        groups_df = aggregate(
            self.rows, [key], "min(ordinal) AS _first", "count(*) AS group_rows"
        )
        groups_df = materialize(groups_df)
        joined_df = join_per_group(
            self.rows, groups_df, key, "ordinal", "_first", "group_rows"
        )
        return joined_df.selectExpr(
            "* EXCEPT (ordinal, _first)", "ordinal - _first AS ordinal"
        )

    def halves_per_group(self, key: str) -> DataFrame:
        """Split each group into train and test halves; see `per_group`."""
        return split_in_half(self.per_group(key), "ordinal", "group_rows")

    def rolling_splits(self, key: str, step: int) -> DataFrame:
        """Use each group as the test split for its `key` and the train split for `key` + `step`."""
        df = self.per_group(key).withColumnsRenamed(
            {"ordinal": "position", "group_rows": "split_rows"}
        )
        splits_expr = (
            f"stack(2, 'test', {key}, 'train', {key} + {step}) AS (split, {key})"
        )
        return df.selectExpr(f"* EXCEPT ({key})", splits_expr)

    def halves_per_page(self, page_size: int = PAGE_SIZE) -> DataFrame:
        """Add a `page` column and split each page into train and test halves."""
        paged_df = self.rows.selectExpr("*", f"ordinal div {page_size} AS page")
        size_expr = f"least({page_size}, {self.size} - page * {page_size})"
        return split_in_half(paged_df, f"ordinal % {page_size}", size_expr)


def index_rows(df: DataFrame, order_by: Sequence[str]) -> IndexedRows:
    """Index rows in ascending `order_by` order; tied rows get consecutive indexes."""
    # Use the salt seed as a tiebreaker so that tied rows do not all land in one partition.
    return index_sorted_rows(
        sort_rows(with_salt_seed(df, order_by), [*order_by, SALT_SEED_COLUMN]).drop(
            SALT_SEED_COLUMN
        )
    )


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into range partitions with roughly equal row counts.

    With `orderBy`, Spark would coalesce partitions of duplicates, which compress to almost nothing.
    """
    sort_keys = [expr(expression) for expression in order_by]
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def index_sorted_rows(df: DataFrame) -> IndexedRows:
    """Index the output of `sort_rows`. Only filters and projections may be applied in between."""
    materialized_df = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_expr = f"shiftright(_id, {_ROW_BITS})"
    sizes = dict(aggregate(materialized_df, [partition_expr], "count(*)").collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    # Pass the offsets as a string so they take one plan node regardless of the partition count.
    offsets_csv = ",".join(map(str, accumulate(ordered_sizes, initial=0)))
    offsets_expr = f"CAST(split('{offsets_csv}', ',') AS ARRAY<BIGINT>)"
    ordinal_expr = f"{offsets_expr}[int({partition_expr})] + (_id & {2**_ROW_BITS - 1})"
    return IndexedRows(
        materialized_df.selectExpr("* EXCEPT (_id)", f"{ordinal_expr} AS ordinal"),
        sum(sizes.values()),
    )


def split_in_half_by_id(materialized_df: DataFrame, id_col: str) -> DataFrame:
    """Add the `split` that `IndexedRows.halves` would assign when ordered by a unique integer ID.

    Avoids sorting the rows: each pass counts IDs per bucket and narrows to the median's bucket.
    """
    n_rows, low, high = materialized_df.selectExpr(
        "count(*)", f"min({id_col})", f"max({id_col})"
    ).first()
    median_rank = n_rows // 2
    while n_rows and low < high:
        shift = max((high - low).bit_length() - _RANGE_BITS, 0)
        candidates_df = materialized_df.filter(f"{id_col} BETWEEN {low}L AND {high}L")
        agg_exprs = (f"min({id_col})", f"max({id_col})", "count(*)")
        for _, low, high, count in sorted(
            aggregate(candidates_df, [f"{id_col} >> {shift}"], *agg_exprs).collect()
        ):
            if median_rank < count:
                break
            median_rank -= count
    return materialized_df.selectExpr(
        "*", f"if({id_col} < {low or 0}L, 'train', 'test') AS split"
    )


def join_per_group(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    index_col: str,
    start_expr: str,
    count_expr: str,
) -> DataFrame:
    """Left-join indexed rows with one row per group, spreading large groups across tasks.

    `start_expr` and `count_expr` are evaluated on `groups_df` and must cover each group's range of
    `index_col` values.
    """
    chunks_expr = f"sequence(({start_expr}) div {_CHUNK_ROWS}, ({start_expr} + {count_expr}) div {_CHUNK_ROWS})"
    return (
        df.selectExpr("*", f"{index_col} div {_CHUNK_ROWS} AS _chunk")
        .join(
            groups_df.selectExpr("*", f"explode({chunks_expr}) AS _chunk"),
            [key, "_chunk"],
            "left",
        )
        .drop("_chunk")
    )


def random_order_exprs(keys: Sequence[str], seed: int = SEED) -> list[str]:
    """Return sort expressions for a pseudorandom order that depends only on the keys and seed."""
    return [f"xxhash64({seed}L, {', '.join(keys)})", *keys]


def split_in_half(df: DataFrame, ordinal_expr: str, size_expr: str) -> DataFrame:
    """Add `split`, the row's `position` within its split, and the split's size as `split_rows`.

    The first half of the `size_expr` rows, rounded down, is 'train' and the rest is 'test'.
    """
    train_size = f"(({size_expr}) div 2)"
    is_train = f"({ordinal_expr}) < {train_size}"
    return df.selectExpr(
        "*",
        f"if({is_train}, 'train', 'test') AS split",
        f"({ordinal_expr}) - if({is_train}, 0, {train_size}) AS position",
        f"if({is_train}, {train_size}, ({size_expr}) - {train_size}) AS split_rows",
    )


def assign_complete_batches(
    split_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add `batch_id` and `slot` within each split, dropping the last batch if it is incomplete."""
    return split_df.filter(
        f"position < split_rows - split_rows % {batch_size}"
    ).selectExpr(
        "*",
        f"position div {batch_size} AS batch_id",
        f"int(position % {batch_size}) AS slot",
    )


def page(df: DataFrame, order_by: Sequence[str], offset: int, limit: int) -> DataFrame:
    """Sort by `order_by`, skip the first `offset` rows and return the next `limit`.

    A plain top-k sends k rows from every partition to one task, so it is used only on small inputs.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit cannot be negative")
    if is_small(df):
        return df.orderBy(*map(expr, order_by)).offset(offset).limit(limit)
    indexed_df = index_rows(
        _prefilter_lowest(df, order_by[0], offset + limit), order_by
    ).rows
    page_df = indexed_df.filter(f"ordinal >= {offset} AND ordinal < {offset + limit}")
    return page_df.orderBy("ordinal").drop("ordinal")


def _prefilter_lowest(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Apply a pushdown filter that keeps at least the `n_rows` rows with the lowest `key`."""
    counts_df = aggregate(df, [f"{key} AS key"], "count(*)").orderBy("key")
    cumulative_count = 0
    for value, count in counts_df.take(_HEAD_KEY_LIMIT):
        cumulative_count += count
        if cumulative_count >= n_rows:
            return df.filter(expr(key).isNull() | (expr(key) <= value))
    return df


def flag_boundary_rows(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Add `is_edge`, true for the rows with the lowest and highest `id_col` in each group.

    `id_col` must be unique across the table. Joining on it alone avoids skew from large groups.
    """
    bounds_df = aggregate(
        df, [group_col], f"array_distinct(array(min({id_col}), max({id_col}))) AS ids"
    )
    boundary_ids_df = bounds_df.selectExpr(f"explode(ids) AS {id_col}", "true AS _edge")
    joined_df = df.join(materialize(boundary_ids_df), id_col, "left")
    return joined_df.selectExpr("* EXCEPT (_edge)", "_edge IS NOT NULL AS is_edge")
