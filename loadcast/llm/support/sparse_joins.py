"""Selective joins, where only a few rows of a wide DataFrame match a materialized lookup table.

A small lookup table is broadcast. For a larger one, a blocked Bloom filter (Putze et al., 2007) is
broadcast instead to drop most non-matching rows before the shuffle. The filter is capped at 32 MB:
its false positive rate is about 2% with 25 million keys and reaches 100% with billions. False
positives affect only the shuffle size, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from loadcast.llm.support.tables import (
    fits_broadcast,
    alias_columns,
    unique_column_name,
)
from loadcast.storage.workspace import materialize

# The filter is a table of 2 ** _ROW_BITS rows, each with 2 ** _BLOCK_BITS blocks of 64 bits.
_ROW_BITS, _BLOCK_BITS = 16, 6
# Each key sets four bits in one block, selected by the 6-bit hash slices at these offsets.
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)
# Number of keys at which the false positive rate reaches 50%.
_SATURATING_KEYS = 120_000_000


def join_sparse(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Inner- or semi-join to a materialized table. Join key types must match on both sides."""
    if how not in ("inner", "semi"):
        raise ValueError(f"a sparse join is 'inner' or 'semi', not {how!r}")
    if fits_broadcast(lookup_df, payload_bytes):
        return df.join(broadcast(lookup_df), list(keys), how)
    return _probe_bloom_filter(df, _build_bloom_filter(lookup_df, keys), keys).join(
        lookup_df, list(keys), how
    )


def likely_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` against a materialized table without shuffling `df`.

    The result contains every matching row and may include false positives.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df.select(*keys)), list(keys), "semi")
    return _probe_bloom_filter(df, _build_bloom_filter(lookup_df, keys), keys)


def anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows of `df` with no match in a materialized table, with columns unchanged.

    `keys` maps columns of `lookup_df` to expressions on `df`; matching is null-safe. The Bloom
    filter path scans `df` twice: once for definite non-matches and once for candidate matches. Only
    the candidates are shuffled. The filter is skipped if the table would saturate it, since the
    second scan would not pay off.
    """
    key = unique_column_name(df, "key")
    keyed = df.withColumn(key, struct(*alias_columns(keys)))
    excluded_keys = lookup_df.select(struct(*keys).alias(key))
    if fits_broadcast(lookup_df):
        return keyed.join(broadcast(excluded_keys), key, "anti").drop(key)
    if lookup_df.count() > _SATURATING_KEYS:
        return keyed.join(excluded_keys, key, "anti").drop(key)
    bloom = materialize(_build_bloom_filter(excluded_keys, [key]))
    unmatched, candidates = (
        _probe_bloom_filter(keyed, bloom, [key], how) for how in ("anti", "semi")
    )
    return unmatched.drop(key).union(
        candidates.join(excluded_keys, key, "anti").drop(key)
    )


def _build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row, block, mask = _bloom_filter_position(keys)
    blocks = df.groupBy(row.alias("filter_row"), block.alias("block")).agg(
        bit_or(mask).alias("bits")
    )
    sparse_rows = blocks.groupBy("filter_row").agg(
        map_from_entries(collect_list(struct("block", "bits"))).alias("filled")
    )
    block_indices = sequence(lit(0), lit(2**_BLOCK_BITS - 1))
    dense_blocks = transform(
        block_indices, lambda i: coalesce(col("filled")[i], lit(0))
    )
    return sparse_rows.select("filter_row", dense_blocks.alias("filter_blocks"))


def _probe_bloom_filter(
    df: DataFrame, bloom: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the candidate matches, or the definite non-matches if `how` is "anti"."""
    row, block, mask = _bloom_filter_position(keys)
    has_all_bits = get(bloom["filter_blocks"], block).bitwiseAND(mask) == mask
    return df.join(broadcast(bloom), (row == bloom["filter_row"]) & has_all_bits, how)


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column, Column]:
    """Return a key's filter row, block index within that row, and bitmask within that block."""

    def hash_bits(shift: int, n_bits: int) -> Column:
        return shiftright(xxhash64(*keys), shift).bitwiseAND(2**n_bits - 1).cast("int")

    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, hash_bits(shift, 6))
        for shift in _BLOOM_HASH_SHIFTS
    )
    row = hash_bits(_BLOCK_BITS, _ROW_BITS)
    block = hash_bits(0, _BLOCK_BITS)
    return row, block, reduce(Column.bitwiseOR, bits)
