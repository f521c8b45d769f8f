"""Incremental training of a single model on each incoming batch."""

from __future__ import annotations

import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from loadcast.learning.averaging import Progress, Schedule, train
from loadcast.learning.descent import init_state
from loadcast.learning.model import Model, save_models
from loadcast.learning.shards import Sharding, build_shards
from loadcast.operators.features import index_randomly
from loadcast.storage.journal import CommitLog
from loadcast.storage.paths import SharedPath

# An input batch is never reread, so train on its final partial mini-batch instead of dropping it.
PER_DELIVERY_SCHEDULE = Schedule(epochs=20, sharding=Sharding(short_last_batch=True))


class ContinualLearner:
    """Checkpoints a model and its optimizer state in `base_dir`; earlier batches are never reread."""

    def __init__(
        self,
        base_dir: SharedPath,
        start: Model,
        schedule: Schedule = PER_DELIVERY_SCHEDULE,
    ) -> None:
        self._folder = base_dir
        self._start = start
        self._schedule = schedule
        self._journal = CommitLog(base_dir / "optimizer_state")

    @property
    def model(self) -> Model:
        """The model as of the latest non-empty batch."""
        return replace(self._start, parameters=self._progress.parameters)

    def learn(self, train_df: DataFrame, batch_id: str) -> None:
        """Update the model from rows with a `label`; a no-op if `batch_id` was the last committed."""
        if self._journal.latest and self._journal.latest["delivery"] == batch_id:
            return
        scaling = self._start.scaling
        schedule = self._schedule
        shuffled = index_randomly(train_df, scaling.inputs, schedule.seed)
        if not shuffled.size:
            return
        exprs = [*scaling.expressions(), "label"]
        with build_shards(
            shuffled.whole(), exprs, shuffled.size, schedule.sharding
        ).cached() as shards:
            progress = train(shards, self._start.network, schedule, self._progress)
        path = self._folder / "models" / f"{batch_id}-{uuid.uuid4().hex}"
        save_models([replace(self._start, parameters=progress.parameters)], path)
        self._journal.record(
            {"delivery": batch_id, "model": str(path), "state": progress.state.tolist()}
        )

    @property
    def _progress(self) -> Progress:
        if latest_commit := self._journal.latest:
            return Progress(np.array(latest_commit["state"]))
        return Progress(init_state(self._start.parameters))
