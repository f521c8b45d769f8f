"""Resumable training that produces the same model as an uninterrupted run."""

from __future__ import annotations

import numpy as np
from pyspark.sql.types import StructType

from loadcast.learning.averaging import Progress, Schedule, train_stepwise
from loadcast.learning.fitting import TrainingSet
from loadcast.learning.history import HISTORY_LAYOUT, loss_history
from loadcast.learning.network import Network
from loadcast.storage.journal import CommitLog
from loadcast.storage.paths import SharedPath
from loadcast.storage.versioned import VersionedTable


def get_history_table(run_dir: SharedPath) -> VersionedTable:
    """Return the loss history table for the run in `run_dir`."""
    return VersionedTable(run_dir / "history", StructType.fromDDL(HISTORY_LAYOUT))


def train_with_checkpoints(
    data: TrainingSet,
    network: Network,
    schedule: Schedule,
    run_dir: SharedPath,
    stop_after: int | None = None,
) -> Progress:
    """Start or resume the run in `run_dir`, writing a checkpoint after each training round.

    If `stop_after` is set, return at the first checkpoint with at least that many epochs. On
    return, the `history` table holds the losses of all completed epochs, without duplicates.
    """
    commit_log = CommitLog(run_dir / "checkpoints")
    run_config = {
        "settings": repr((network, schedule)),
        "train_rows": data.summary.n_rows,
    }
    divisors = data.scaling.divisors
    if stored := commit_log.latest:
        if stored["run"] != run_config or not np.allclose(
            stored["divisors"], divisors, 1e-9, 0
        ):
            raise ValueError(
                f"the checkpoint in {run_dir} is of other examples or settings"
            )
        progress = Progress(np.array(stored["state"]), tuple(np.array(stored["trail"])))
    else:
        progress = data.start(network, schedule.seed)

    training_rounds = train_stepwise(data.shards, network, schedule, progress)
    while len(progress.trail) < min(stop_after or schedule.epochs, schedule.epochs):
        progress = next(training_rounds)
        commit_log.record(
            {
                "run": run_config,
                "divisors": divisors,
                "epochs": len(progress.trail),
                "state": progress.state.tolist(),
                "trail": np.array(progress.trail).tolist(),
            }
        )
    get_history_table(run_dir).replace(
        loss_history(data.shards, network, progress.trail)
    )
    return progress
