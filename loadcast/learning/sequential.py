"""Strictly sequential mini-batch training, one model per group, without model averaging.

Use this when learning curves must be reproduced update by update. Groups train in parallel, but
within a group each update depends on the previous one. Each group is therefore split into segments
of bounded length (the `leg` column). A single-segment group runs all its epochs in one task. Longer
groups take one Spark job per epoch, in which a task streams through the segments, holding one in
memory at a time, and saves the final state.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadcast.functions.values import array_of
from loadcast.learning.descent import ShardTrainer, Optimizer, init_state, split_state
from loadcast.learning.model import Model
from loadcast.operators.ordering import BATCH_SIZE, IndexedRows
from loadcast.storage.workspace import (
    computed,
    new_scratch_dir,
    create_small_dataframe,
    write_table,
)

# Task output for one segment: the state to resume from and the metrics at each checkpoint.
_SEGMENT_RESULT_SCHEMA = """name string, state array<double>, checkpoints array<struct<
    epoch: int, step: bigint, split: string, loss: double, accuracy: int>>"""


@dataclass(frozen=True)
class _CheckpointInterval:
    """The batches from one checkpoint up to the next, for the groups with data in that range."""

    lanes: np.ndarray
    first_batch_number: int
    first_batch: ShardTrainer
    other_batches: ShardTrainer
    judged: dict[str, np.ndarray]


@dataclass(frozen=True)
class SequentialRun:
    """A training run from a stored initial model, without dropout.

    After every batch whose index is a multiple of `checkpoint_batches`, the model is evaluated on
    that train batch and on the test batch with the same index.
    """

    start: Model
    epochs: int = 50
    optimizer: Optimizer = Optimizer()
    batch_size: int = BATCH_SIZE
    checkpoint_batches: int = 5000
    checkpoints_per_leg: int = 10

    def checkpoints(self, examples: IndexedRows, key: str, label: str) -> DataFrame:
        """Return one row of metrics per group, checkpoint and split.

        `examples` must be sorted first by the string column `key`.
        """
        segments_df = self._legs(examples.halves_per_group(key), key, label)
        rows_per_segment = self.batch_size * self._leg_batches
        n_cores = segments_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_cores, examples.size // rows_per_segment)
        # Groups that fill only a fraction of a segment share a task and are trained together.
        is_short = f"train_batches <= {self.checkpoint_batches}"
        task_exprs = (
            f"pmod(hash(name), {n_tasks}) AS task",
            f"if({is_short}, NULL, name) AS alone",
        )
        results_df = (
            segments_df.where("is_only_leg")
            .selectExpr("*", *task_exprs)
            .repartitionById(n_tasks, expr("task"))
            .groupBy("task", "alone")
            .applyInPandas(
                lambda pdf: self._train(pdf, {}, range(self.epochs)),
                _SEGMENT_RESULT_SCHEMA,
            )
        )
        if examples.size > 2 * rows_per_segment:
            long_groups_df = segments_df.where("NOT is_only_leg")
            if not long_groups_df.isEmpty():
                results_df = results_df.unionByName(
                    self._epoch_by_epoch(long_groups_df, n_tasks)
                )
        return results_df.selectExpr(f"name AS {key}", "inline(checkpoints)")

    @property
    def _leg_batches(self) -> int:
        return self.checkpoint_batches * self.checkpoints_per_leg

    def _legs(self, split_df: DataFrame, key: str, label: str) -> DataFrame:
        """Assign complete train batches and the test batches at checkpoints to segments."""
        batched_df = split_df.selectExpr(
            f"{key} AS name",
            "split",
            "position",
            f"position div {self.batch_size} AS batch",
            f"group_rows div 2 div {self.batch_size} AS train_batches",
            f"{array_of([*self.start.scaling.expressions(), label])} AS example",
        )
        is_needed = f"split = 'train' OR batch % {self.checkpoint_batches} = 0"
        return batched_df.where(f"batch < train_batches AND ({is_needed})").selectExpr(
            "*",
            f"batch div {self._leg_batches} AS leg",
            f"train_batches <= {self._leg_batches} AS is_only_leg",
        )

    def _epoch_by_epoch(self, df: DataFrame, n_tasks: int) -> DataFrame:
        """Run one job per epoch. Examples are shuffled and sorted once; then only states move."""
        spark = df.sparkSession
        state_dir = new_scratch_dir(spark)
        states_df = create_small_dataframe(spark, [], _SEGMENT_RESULT_SCHEMA)
        is_first_in_group = expr("name = owner AND split = 'train' AND position = 0")
        with computed(
            df.repartition(n_tasks, "name").sortWithinPartitions("name", "leg")
        ) as sorted_df:
            for epoch in range(self.epochs):
                initial_df = states_df.selectExpr("name AS owner", "state").repartition(
                    n_tasks, "owner"
                )
                joined_df = sorted_df.join(
                    initial_df.hint("shuffle_hash"), is_first_in_group, "left"
                )
                trained_df = joined_df.sortWithinPartitions("name", "leg").mapInPandas(
                    partial(self._stream_legs, epoch), _SEGMENT_RESULT_SCHEMA
                )
                states_df = write_table(trained_df, state_dir / str(epoch))
        return spark.read.schema(_SEGMENT_RESULT_SCHEMA).parquet(
            str(state_dir), recursiveFileLookup=True
        )

    def _stream_legs(
        self, epoch: int, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        chunks = (
            chunk
            for batch in batches
            for chunk in batch.groupby(["name", "leg"], sort=False)
        )
        for name, group_chunks in groupby(chunks, lambda chunk: chunk[0][0]):
            states, metrics = {}, []
            for _, segment_chunks in groupby(group_chunks, lambda chunk: chunk[0]):
                segment = pd.concat(
                    [pdf for _, pdf in segment_chunks], ignore_index=True
                )
                states |= {name: state for state in segment["state"].dropna()}
                [(_, state, new_metrics)] = self._train(
                    segment, states, range(epoch, epoch + 1)
                ).values
                states = {name: state}
                metrics = metrics + new_metrics
            yield pd.DataFrame(
                {"name": [name], "state": [states[name]], "checkpoints": [metrics]}
            )

    def _train(
        self,
        segments: pd.DataFrame,
        prev_states: Mapping[str, np.ndarray],
        epochs: range,
    ) -> pd.DataFrame:
        """Train on one segment per group within a task, resuming from `prev_states` if present."""
        train_batches = segments.groupby("name")["train_batches"].first()
        names = train_batches.index
        network = self.start.network
        states = np.array(
            [prev_states.get(name, init_state(self.start.parameters)) for name in names]
        )
        metrics = [[] for _ in names]
        for epoch, interval in product(epochs, self._sections(segments, names)):
            lane_states = states[interval.lanes]
            interval.first_batch.run_epoch(network, self.optimizer, lane_states)
            steps = (
                epoch * train_batches.iloc[interval.lanes] + interval.first_batch_number
            )
            for split, batches in interval.judged.items():
                for lane, step, *scores in zip(
                    interval.lanes, steps, *self._judge(lane_states, batches)
                ):
                    metrics[lane].append((epoch, step, split, *scores))
            interval.other_batches.run_epoch(network, self.optimizer, lane_states)
            states[interval.lanes] = lane_states
        return pd.DataFrame(
            {"name": names, "state": list(states), "checkpoints": metrics}
        )

    def _sections(
        self, segments: pd.DataFrame, names: pd.Index
    ) -> Iterator[_CheckpointInterval]:
        batch_size = self.batch_size
        sorted_pdf = segments.sort_values("position")
        for index, pdf in sorted_pdf.groupby(
            sorted_pdf["batch"] // self.checkpoint_batches
        ):
            by_group = pdf.groupby(["split", "name"])["example"]
            matrices = {key: np.stack(examples) for key, examples in by_group}
            groups = pdf["name"].unique()
            train, test = (
                [matrices[split, name] for name in groups]
                for split in ("train", "test")
            )
            first_batches = [examples[:batch_size] for examples in train]
            yield _CheckpointInterval(
                lanes=names.get_indexer(groups),
                first_batch_number=int(index) * self.checkpoint_batches,
                first_batch=ShardTrainer(first_batches, batch_size),
                other_batches=ShardTrainer(
                    [examples[batch_size:] for examples in train], batch_size
                ),
                judged={"train": np.stack(first_batches), "test": np.stack(test)},
            )

    def _judge(
        self, states: np.ndarray, batches: np.ndarray
    ) -> tuple[list[float], list[int]]:
        """Return each state's loss on its batch and whether it predicts the peak's position."""
        network = self.start.network
        labels = batches[..., -1]
        layers = network.unpack(split_state(states)[0])
        predictions = network.predict(layers, batches[..., :-1])[..., 0]
        losses = np.square(predictions - labels).mean(axis=1) / 2
        peak_matches = predictions.argmax(axis=1) == labels.argmax(axis=1)
        return losses.tolist(), peak_matches.astype(int).tolist()
