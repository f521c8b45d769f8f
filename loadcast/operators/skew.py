"""Salted joins that handle key skew on either side.

Adaptive query execution (AQE) detects skew by compressed size, so it misses a point duplicated
millions of times. This module detects hot keys by row count and salts them: a hot key's rows are
distributed across tasks, and matching rows on the other side are replicated to each. The choice of
hot keys affects only how work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadcast.functions.values import array_of
from loadcast.operators.grouping import aggregate, union_all
from loadcast.session import get_shuffle_partitions
from loadcast.storage.sizes import is_small

# Maps each hot key's hash to its estimated row count.
HotKeys = Mapping[int, int]
NO_HOT_KEYS: HotKeys = MappingProxyType({})

SALT_SEED_COLUMN = "_origin"

SAMPLE_FRACTION = 0.001
HOT_KEY_ROWS = 100_000
# Number of salt buckets a hot key gets per `HOT_KEY_ROWS` rows.
SALTS_PER_HOT_KEY = 4
# Limit per key set. Any further hot key holds only a small share of the rows and is left
# to AQE.
MAX_HOT_KEYS = 256


class KeyProfile(NamedTuple):
    """A table's exact row count and estimated hot keys.

    A heavily duplicated row creates a hot key in every key set; only then is `may_be_flooded` true.
    """

    n_rows: int
    hot: HotKeys
    may_be_flooded: bool


def with_salt_seed(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Add a salt seed that spreads duplicate rows across tasks, even those from the same file.

    The seed is a hash of the row's position in its partition. Partitions are sorted first, by
    `order_by` and then by all columns, so a retried task assigns the same seeds even if its input
    arrives in a different order.
    """
    sorted_df = df.sortWithinPartitions(
        *map(expr, dict.fromkeys([*order_by, *df.columns]))
    )
    return sorted_df.selectExpr(
        "*", f"xxhash64(monotonically_increasing_id()) AS {SALT_SEED_COLUMN}"
    )


def with_hash_salt_seed(df: DataFrame) -> DataFrame:
    """Like `with_salt_seed` but without a sort, for data that has no heavily duplicated rows."""
    return df.selectExpr("*", f"xxhash64(*) AS {SALT_SEED_COLUMN}")


def estimate_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
    """Estimate the hot keys of several key sets in one pass over their columns."""
    return NO_HOT_KEYS if is_small(df) else profile_keys((df, key_sets))[0].hot


def profile_keys(
    *tables: tuple[DataFrame, Sequence[Sequence[str]]]
) -> list[KeyProfile]:
    """Count each table's rows and sample its key sets for hot keys, all in a single pass."""
    tagged_df = union_all(
        df.selectExpr(
            f"{table_index} AS table",
            f"posexplode_outer(if(rand(0) < {SAMPLE_FRACTION}, {array_of(map(_hash, key_sets))},"
            " NULL)) AS (key_set, key)",
        )
        for table_index, (df, key_sets) in enumerate(tables)
    )
    counts_df = aggregate(tagged_df, ["table", "key_set", "key"], "count(*) AS n")
    hot_key_expr = f"if(n >= {HOT_KEY_ROWS * SAMPLE_FRACTION}, key, NULL) AS key"
    ranked_df = aggregate(
        counts_df, ["table", "key_set", hot_key_expr], "sum(n) AS n"
    ).selectExpr(
        "*",
        "sum(if(key_set > 0, 0, n)) OVER (PARTITION BY table) AS n_rows",
        "row_number() OVER (PARTITION BY table, key_set ORDER BY key IS NULL, n DESC) AS rank",
    )
    top_rows = ranked_df.filter(f"rank <= {MAX_HOT_KEYS}").collect()
    row_counts = {row.table: row.n_rows for row in top_rows}
    profiles = []
    for table_index, (_, key_sets) in enumerate(tables):
        hot_rows = [
            row for row in top_rows if row.table == table_index and row.key is not None
        ]
        hot_keys = {row.key: round(row.n / SAMPLE_FRACTION) for row in hot_rows}
        all_key_sets_hot = len({row.key_set for row in hot_rows}) == len(key_sets)
        profiles.append(
            KeyProfile(row_counts.get(table_index, 0), hot_keys, all_key_sets_hot)
        )
    return profiles


def estimate_join_hot_keys(left: HotKeys, right: HotKeys) -> HotKeys:
    """Estimate the hot keys after a join on those keys by multiplying both sides' row counts."""
    return {
        key: left.get(key, 1) * right.get(key, 1) for key in left.keys() | right.keys()
    }


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left join with hot keys salted, estimating them for a side if not provided.

    The key hash is added as an extra join key even when nothing is salted. Otherwise Spark would
    reuse the partitioning from an upstream join or aggregation and not split any skewed key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot_left = estimate_hot_keys(left, keys) if hot_left is None else hot_left
    hot_right = (
        estimate_hot_keys(right.dropna(subset=list(keys)), keys)
        if hot_right is None
        else hot_right
    )
    if how == "left" and hot_right:
        # A replicated left row may match in only some buckets, so find unmatched rows separately.
        matched_df = skew_safe_join(left, right, keys, "inner", hot_left, hot_right)
        return union_all([matched_df, skew_safe_anti_join(left, right, keys, hot_left)])

    left, right = (
        side.selectExpr("*", f"{_hash(keys)} AS _hash") for side in (left, right)
    )
    helper_cols = ["_hash"]
    if hot_left:
        left, right = _salt_join_inputs(left, right, hot_left, "_left_salt")
        helper_cols.append("_left_salt")
    if hot_right:
        # Drop the left salt seed, which is no longer unique once left rows are replicated.
        right, left = _salt_join_inputs(
            right, left.drop(SALT_SEED_COLUMN), hot_right, "_right_salt"
        )
        helper_cols.append("_right_salt")
    joined_df = left.join(right, [*helper_cols, *keys], how)
    if hot_left or hot_right:
        joined_df = _prevent_partition_coalescing(joined_df, [*helper_cols, *keys])
    return joined_df.drop(*helper_cols)


def skew_safe_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_left: HotKeys | None = None,
) -> DataFrame:
    """Return the left rows whose join key has no match on the right."""
    right_keys_df = right.selectExpr(*keys, "true AS _present").distinct()
    joined_df = skew_safe_join(left, right_keys_df, keys, "left", hot_left, NO_HOT_KEYS)
    return joined_df.filter("_present IS NULL").drop("_present")


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _prevent_partition_coalescing(
    joined_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prevent AQE from coalescing the salted partitions because of their small byte size.

    The join output already has this partitioning, so the repartition adds no shuffle.
    """
    return joined_df.repartition(get_shuffle_partitions(joined_df.sparkSession), *keys)


def _salt_join_inputs(
    skewed_df: DataFrame, replicated_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    n_partitions = get_shuffle_partitions(skewed_df.sparkSession)
    salt_counts = {
        f"{key}L": min(
            math.ceil(SALTS_PER_HOT_KEY * n_rows / HOT_KEY_ROWS), n_partitions
        )
        for key, n_rows in sorted(hot_keys.items())
    }
    lookup_expr = f"map({', '.join(f'{key}, {count}' for key, count in salt_counts.items())})[_hash]"
    # `IN` is a hash lookup while map access is a linear scan, so use the map only for hot keys.
    n_salts_expr = f"if(_hash IN ({', '.join(salt_counts)}), {lookup_expr}, 1)"
    seeded_df = (
        skewed_df
        if SALT_SEED_COLUMN in skewed_df.columns
        else with_salt_seed(skewed_df)
    )
    return (
        seeded_df.selectExpr(
            *skewed_df.columns,
            f"int(pmod({SALT_SEED_COLUMN}, {n_salts_expr})) AS {salt_col}",
        ),
        replicated_df.selectExpr(
            "*", f"explode(sequence(0, {n_salts_expr} - 1)) AS {salt_col}"
        ),
    )
