"""A durable commit log for tracking job progress."""

from __future__ import annotations

import json
import uuid
from typing import Any

from loadcast.storage.paths import SharedPath


class CommitLog:
    """A directory of sequentially numbered JSON entries; the latest holds the current state.

    Each entry is written to a temporary file and then renamed, so a crash never leaves a partial
    entry. Only one writer is supported at a time. A second writer fails on a sequence number
    conflict, but this is guaranteed only on file systems with atomic rename; see
    `SharedPath.move_to`.
    """

    def __init__(self, log_dir: SharedPath) -> None:
        self._folder = log_dir
        entries = [name for name in log_dir.names() if name.endswith(".json")]
        self._number = int(entries[-1].removesuffix(".json")) if entries else 0
        self.latest: dict[str, Any] | None = (
            json.loads((log_dir / entries[-1]).read_text()) if entries else None
        )

    def record(self, entry: dict[str, Any]) -> None:
        """Commit `entry` as the latest log entry."""
        temp_path = self._folder / f"{uuid.uuid4().hex}.draft"
        temp_path.create_text(json.dumps(entry))
        temp_path.move_to(self._folder / f"{self._number + 1:010d}.json")
        self._number += 1
        self.latest = entry


def record_or_validate_settings(state_dir: SharedPath, **settings: int | str) -> None:
    """Record the settings a job's stored state depends on, or raise if they changed on resume."""
    commit_log = CommitLog(state_dir / "_settings")
    if commit_log.latest is None:
        commit_log.record(settings)
    elif commit_log.latest != settings:
        raise ValueError(
            f"the run in {state_dir} began with {commit_log.latest} and cannot resume with {settings}"
        )
