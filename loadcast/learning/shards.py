"""Partition examples into shards of bounded size and aggregate per-shard results.

Examples are rows with a `split`, a `position` within it and the split size `split_rows`. Batches
are assigned to shards round-robin, so the shards are evenly sized and each spans the whole split.
Shard assignment depends only on the positions, never on the cluster or the storage layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from loadcast.functions.values import array_of
from loadcast.operators.grouping import aggregate
from loadcast.operators.ordering import BATCH_SIZE

# Maximum number of shards, and their maximum total bytes, that a task processes at once.
LANES, LANE_BYTES = 256, 384 * 2**20
# Maximum number of partial results summed at one node of the aggregation tree.
FAN_IN = 512

# Train rows per task: fewer than the minimum are not worth a task; more than the maximum overload it.
MIN_TASK_ROWS, MAX_TASK_ROWS = 8000, 4_000_000
# Shards are assembled from chunks of this many rows, since individual rows use far more heap.
CHUNK_ROWS = 1000


@dataclass(frozen=True)
class Sharding:
    """Settings for dividing a split into shards, each processed by one model replica per epoch.

    Averaging many replicas does not compensate for the updates each one misses, so both shard count
    and shard size grow with the data: n rows give sqrt(n / `shard_rows`) shards, until the shards
    reach `max_shard_rows`. An incomplete last batch is dropped unless `short_last_batch` is set.
    """

    shard_rows: int = 2000
    batch_size: int = BATCH_SIZE
    max_shard_rows: int = 250_000
    short_last_batch: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.batch_size <= self.shard_rows <= self.max_shard_rows:
            raise ValueError(
                "it must hold that 1 <= batch_size <= shard_rows <= max_shard_rows"
            )

    def count(self, split_rows: int) -> int:
        return max(
            1,
            math.isqrt(split_rows // self.shard_rows),
            split_rows // self.max_shard_rows,
        )

    def count_expression(self, split_rows: str) -> str:
        sqrt_expr = f"bigint(sqrt({split_rows} div {self.shard_rows}))"
        return f"greatest(1, {sqrt_expr}, {split_rows} div {self.max_shard_rows})"


@dataclass(frozen=True)
class Shards:
    """One row per shard: `keys`, `task`, `split`, `shard`, its `share` of the split, `examples`.

    `keys` identify independent models; `per_model` is the maximum train shard count of any model.
    """

    table: DataFrame
    keys: tuple[str, ...]
    width: int
    sharding: Sharding
    per_model: int
    tasks: int

    @contextmanager
    def cached(self, divisors_df: DataFrame | None = None) -> Iterator[Shards]:
        """Cache the shards on the executors; partitions on a lost executor are recomputed.

        `examples` is serialized to bytes so a task receives it in one copy, not value by value. If
        given, `divisors_df` scales the inputs by each model's `divisors`. It must have the form
        that `join` expects.
        """
        df = self.table if divisors_df is None else self.join(divisors_df)
        packed = _pack_examples(
            "examples", "array()" if divisors_df is None else "divisors", self.width
        )
        packed_df = df.withColumn("examples", packed).select(self.table.columns)
        if self.keys:
            # Spark loses partitioning information after a Python UDF, so `join` would shuffle.
            packed_df = packed_df.repartitionById(self.tasks, F.expr("task"))
        packed_df.persist()
        try:
            yield replace(self, table=packed_df)
        finally:
            packed_df.unpersist()

    @cached_property
    def train_table(self) -> DataFrame:
        """The train shards, with only the columns that a task needs."""
        return self.table.filter("split = 'train'").selectExpr(
            "shard", "share", "examples"
        )

    def join(self, models_df: DataFrame) -> DataFrame:
        """Join each shard to its model's row, whose `largest_split` bounds the size of both splits.

        The model's row is replicated to each task that holds its shards, to avoid shuffling them.
        """
        n_replicas = (
            f"least({self.sharding.count_expression('largest_split')}, {self.tasks})"
        )
        replicas_df = models_df.selectExpr(
            "*", f"explode(sequence(0, {n_replicas} - 1)) AS shard"
        )
        partitioned_df = _partition_shards(replicas_df, self.keys, self.tasks).drop(
            "shard"
        )
        return self.table.join(
            partitioned_df.hint("shuffle_hash"), ["task", *self.keys]
        )


def build_shards(
    df: DataFrame,
    value_exprs: Sequence[str],
    train_rows: int,
    sharding: Sharding = Sharding(),
    keys: Sequence[str] = (),
    largest_model_rows: int | None = None,
    together: str | None = None,
    concurrency: int = 1,
) -> Shards:
    """Pack `value_exprs`, each example's inputs followed by its label, into shards.

    If `together` is set, rows are hash-partitioned on that column instead of assigned by batch.
    Rows with the same value are then contiguous in one shard, and positions need only order them.

    `concurrency` is the number of training runs sharing the cores. Each run gets fewer tasks with
    more shards per task, which reduces the total work and produces the same models.
    """
    cores = math.ceil(
        df.sparkSession.sparkContext.defaultParallelism / max(concurrency, 1)
    )
    shards_per_model = sharding.count(largest_model_rows or train_rows)
    target_tasks = min(
        cores if keys else shards_per_model, cores, train_rows // MIN_TASK_ROWS
    )
    min_tasks = math.ceil(train_rows / MAX_TASK_ROWS)
    # A last wave of only a few tasks would leave the other cores idle in every epoch.
    n_tasks = (
        math.ceil(min_tasks / cores) * cores
        if min_tasks > cores
        else max(target_tasks, min_tasks, 2)
    )
    shard_key = (
        f"xxhash64({together})" if together else f"position div {sharding.batch_size}"
    )
    n_shards = sharding.count_expression("split_rows")
    chunk_id = (
        f"{shard_key} >> 58"
        if together
        else f"position div ({n_shards} * {CHUNK_ROWS})"
    )
    assigned_df = df.selectExpr(
        *keys,
        "split",
        f"pmod({shard_key}, {n_shards}) AS shard",
        f"{chunk_id} AS piece",
        "split_rows",
        (
            f"struct({shard_key}, {together}, position) AS position"
            if together
            else "position"
        ),
        f"{array_of(f'double({expr})' for expr in value_exprs)} AS example",
    )
    shard_cols = ["task", *keys, "split", "shard"]
    chunks_df = aggregate(
        _partition_shards(assigned_df, keys, n_tasks),
        ["piece", *shard_cols],
        "count(*) AS n_rows",
        "max(split_rows) AS split_rows",
        "flatten(sort_array(collect_list(struct(position, example))).example) AS examples",
    )
    shards_df = aggregate(
        chunks_df,
        shard_cols,
        "sum(n_rows) / max(split_rows) AS share",
        "flatten(sort_array(collect_list(struct(piece, examples))).examples) AS examples",
    )
    return Shards(
        shards_df, tuple(keys), len(value_exprs), sharding, shards_per_model, n_tasks
    )


def _partition_shards(df: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Assign each model's shards to tasks round-robin, offset by the hash of its key."""
    task_expr = (
        f"int(pmod(hash({', '.join(['0', *keys])}) + bigint(shard), {n_tasks})) AS task"
    )
    return df.selectExpr("*", task_expr).repartitionById(n_tasks, F.expr("task"))


def vectors(column: pa.Array) -> list[np.ndarray]:
    """Convert an Arrow list column to a list of NumPy arrays."""
    return [cell.values.to_numpy(zero_copy_only=False) for cell in column]


def _pack_examples(examples_col: str, divisors_expr: str, width: int) -> Column:
    """Divide the examples' leading columns by the divisors and serialize; nulls become NaN."""

    @arrow_udf("binary")
    def pack(examples: pa.Array, divisors: pa.Array) -> pa.Array:
        padded = (
            np.append(scale, np.ones(width - len(scale))) for scale in vectors(divisors)
        )
        scaled = (
            flat.reshape(-1, width) / scale
            for flat, scale in zip(vectors(examples), padded)
        )
        return pa.array([matrix.tobytes() for matrix in scaled], pa.binary())

    return pack(
        examples_col, F.expr(f"transform({divisors_expr}, by -> coalesce(by, 1D))")
    )


def _rebatch_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch shards up to the `LANES` and `LANE_BYTES` limits, without copying them.

    An update costs nearly as much for one shard as for ten. Spark limits its batches by byte size,
    so larger shards would otherwise mean fewer shards per batch.
    """
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for index in range(len(batch)):
            shard = batch.slice(index, 1)
            if buffer and (
                len(buffer) == LANES or buffer_bytes + shard.nbytes > LANE_BYTES
            ):
                yield pa.Table.from_batches(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(shard)
            buffer_bytes += shard.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_shards(
    df: DataFrame,
    width: int,
    keep_cols: Sequence[str],
    func: Callable[[list[np.ndarray], pa.RecordBatch], Iterable[np.ndarray]],
) -> DataFrame:
    """Compute one `vector` per cached shard, passing `keep_cols` through.

    `func` receives several shards per call: their example matrices and their remaining columns.
    """

    def process_batch(shard_batch: pa.Table) -> pa.RecordBatch:
        flat_arrays = (
            np.frombuffer(cell.as_buffer()) for cell in shard_batch["examples"]
        )
        matrices = [flat.reshape(-1, width) for flat in flat_arrays]
        [shard_rows] = (
            shard_batch.drop_columns("examples").combine_chunks().to_batches()
        )
        results = pa.array(list(func(matrices, shard_rows)), pa.list_(pa.float64()))
        return shard_rows.select(keep_cols).append_column("vector", results)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(process_batch, _rebatch_shards(batches))

    fields = [
        *(df.schema[name] for name in keep_cols),
        StructField("vector", ArrayType(DoubleType())),
    ]
    return df.mapInArrow(process_partition, StructType(fields))


def tree_sum(
    df: DataFrame, keys: Sequence[str], n_shards: int, until: int = 1
) -> DataFrame:
    """Tree-aggregate the `vector`s of up to `n_shards` shards per key into at most `until` sums.

    Vectors are added in shard order for determinism. A plain `sum` would round differently from
    run to run, and training amplifies such differences.
    """
    while n_shards > until:
        grouped_df = aggregate(
            df,
            [*keys, f"shard div {FAN_IN} AS shard"],
            "sort_array(collect_list(struct(shard, vector))).vector AS terms",
        )
        tail = "slice(terms, 2, size(terms))"
        add = "(a, b) -> zip_with(a, b, (x, y) -> x + y)"
        df = grouped_df.selectExpr(
            *keys, "shard", f"reduce({tail}, terms[0], {add}) AS vector"
        )
        n_shards = math.ceil(n_shards / FAN_IN)
    return df


def sum_over_train_shards(
    shards: Shards,
    func: Callable[[list[np.ndarray], pa.RecordBatch], Iterable[np.ndarray]],
) -> np.ndarray:
    """Apply `func` to the train shards of a single model and sum the results."""
    vectors_df = map_shards(shards.train_table, shards.width, ["shard"], func)
    partial_sums = tree_sum(vectors_df, (), shards.per_model, until=FAN_IN).collect()
    return np.sum([vector for _, vector in sorted(partial_sums)], axis=0)
