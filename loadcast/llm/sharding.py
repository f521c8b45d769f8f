"""Assign documents to shards with a consistent-hash lookup table, using only DataFrame operations.

The table is built with Maglev hashing (Eisenbud et al., 2016): each shard has its own permutation
of the slots, and shards claim their first free slot in round-robin order. Slot counts differ by at
most one between shards, and adding or removing a shard reassigns few unrelated documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    when,
    xxhash64,
)

from loadcast.llm.support.tables import lookup_join
from loadcast.storage.paths import SharedPath
from loadcast.storage.workspace import write_table

SHARDS = 64
# With at least 100 slots per shard, slot counts differ by at most 1%.
TABLE_SIZE = 65_537
# Limits the size of the broadcast lookup table.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Map each slot to a shard. `size` must be prime and stay the same when the shards change."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % k == 0 for k in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shards) <= size:
        raise ValueError(
            f"a table of {size} slots serves 1 to {size} shards, not {len(shards)}"
        )
    table = [None] * size
    round_robin = cycle([(shard, preference_order(shard, size)) for shard in shards])
    for shard, preferred_slots in islice(round_robin, size):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def preference_order(shard: int, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. Because `size` is prime, any stride covers every slot."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = digest % size
    stride = digest // size % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def assign_shards(
    docs: DataFrame, shards: Iterable[int] = range(SHARDS), table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add a `shard` column without a shuffle.

    The shard key is `doc_id`, so rows that share an id are co-located, and a document keeps its
    shard when its text or the rest of the corpus changes. Rows with a null id are sharded by a hash
    of their text.
    """
    # As a string literal, the table is a single plan node and needs no Python worker to read it.
    shard_ids = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    )
    slots = docs.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_ids.cast("array<int>")).alias("slot", "shard")
    )
    doc_id = col("doc_id").cast("long")
    key_hash = when(doc_id.isNull(), xxhash64("text")).otherwise(xxhash64(doc_id))
    slot = pmod(key_hash, table_size).cast("int")
    return lookup_join(
        docs, broadcast(slots), {"slot": slot}, lambda match: {"shard": match.shard}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new directory, partitioned by `shard`, and read them back.

    Oversized shards are split across multiple write tasks.
    """
    target = SharedPath(sharded_df.sparkSession, output_dir)
    return write_table(sharded_df.hint("rebalance", "shard"), target, ["shard"])
