"""Grouped operations for skewed data, where one group may contain a large fraction of all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loadcast.llm.support.arrays import run_starts
from loadcast.llm.support.tables import fits_broadcast
from loadcast.session import get_shuffle_partitions
from loadcast.storage.workspace import materialize

# Number of salt buckets that a salted join spreads each group across.
SALTS = 1024
SALT = "salt"

TILE_KEY = ("left_block", "right_block")

# Takes a batch of complete groups and the offsets of those groups.
GroupMapFunction = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def with_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a `salt` column derived from `hash_cols`, so it is deterministic across task retries."""
    return df.withColumn(SALT, pmod(xxhash64(*hash_cols), SALTS).cast("short"))


def collect_salts() -> Column:
    """Aggregate the distinct salts in a group, as required by `salted_join`."""
    return collect_set(SALT).alias(SALT)


def salted_join(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a salted DataFrame to one row per group, replicated once for each salt in the group.

    This spreads a skewed group across many tasks without creating more replicas than it has rows.
    """
    return df.join(groups_df.withColumn(SALT, explode(SALT)), [*keys, SALT], how).drop(
        SALT
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, having: str = "true"
) -> DataFrame:
    """Add group aggregates to a DataFrame salted by `with_salt`.

    Unlike a window function, this does not force each group into a single task. Groups that do not
    satisfy `having` are dropped. Keys must not be null.
    """
    totals = df.groupBy(*keys).agg(*agg_exprs, collect_salts())
    return salted_join(df, totals.filter(having), keys)


def with_materialized_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, having: str = "true"
) -> DataFrame:
    """Like `with_group_totals`, but broadcast small totals to avoid shuffling wide rows."""
    totals = materialize(
        df.groupBy(*keys).agg(*agg_exprs, collect_salts()).filter(having)
    )
    if fits_broadcast(totals):
        return df.drop(SALT).join(broadcast(totals.drop(SALT)), list(keys))
    return salted_join(df, totals, keys)


def replicate_to_tiles(
    df: DataFrame,
    is_inner: Column,
    inner_blocks: Column,
    outer_blocks: Column,
    row_hash: Column,
) -> DataFrame:
    """Replicate a group's rows into tiles (block pairs), adding `block` and the `TILE_KEY` columns.

    Each inner row is paired with every other row in exactly one tile; outer rows are never paired
    with each other. A tile's `left_block` is always an inner block and may equal its `right_block`.
    """
    block = when(is_inner, pmod(row_hash, inner_blocks)).otherwise(
        inner_blocks + pmod(row_hash, outer_blocks)
    )
    n_replicas = when(is_inner, inner_blocks + outer_blocks).otherwise(inner_blocks)
    replicated = df.withColumns(
        {"block": block, "partner_block": explode(sequence(lit(0), n_replicas - 1))}
    )
    block_cols = ("block", "partner_block")
    tile_cols = dict(zip(TILE_KEY, (least(*block_cols), greatest(*block_cols))))
    return replicated.withColumns(tile_cols).drop("partner_block")


def iter_tile_blocks(
    tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of each tile's left and right blocks, unless either is empty."""
    block_ids = tiles["block"].to_numpy()
    side_masks = [block_ids == tiles[name].to_numpy() for name in TILE_KEY]
    for start, stop in zip(offsets[:-1], offsets[1:]):
        left, right = (start + np.flatnonzero(mask[start:stop]) for mask in side_masks)
        if left.size and right.size:
            yield left, right


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupMapFunction, schema: str
) -> DataFrame:
    """Like `applyInArrow`, but batch many groups per call to reduce the overhead of small groups.

    Keys must be integers, and the caller must bound the group size.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys):
            yield from func(
                batch, np.append(_group_starts(batch, keys), batch.num_rows)
            )

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(map_partition, schema)


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_starts(*(batch[key].to_numpy() for key in keys))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        if last_start := int(_group_starts(combined, keys).max(initial=0)):
            yield combined[:last_start]
        pending = combined[last_start:]
    if pending:
        yield pending
