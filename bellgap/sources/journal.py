"""Metadata that jobs store alongside their output: progress, metrics and table versions."""

import logging
from collections.abc import Callable
from typing import Any

from bellgap.sources.locations import Location

log = logging.getLogger(__name__)


class Journal:
    """Atomically updated state. Each version is a new numbered file, and the latest is current."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def read(self) -> dict[str, Any]:
        """Return the current state, or an empty dict before the first write."""
        return self.read_numbered()[1]

    def read_numbered(self) -> tuple[int, dict[str, Any]]:
        """Return the current version and state. The version is 0 before the first write."""
        name = self._folder.last_name("*.json")
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), (self._folder / name).read_json()

    def write(self, version: int, state: dict[str, Any]) -> None:
        """Commit `state` as `version`. Raises `FileExistsError` if another writer already did."""
        (self._folder / f"{version:010d}.json").write_json(state)

    def update(self, changes: dict[str, Any]) -> None:
        """Merge `changes` into the current state and commit it as the next version."""
        version, state = self.read_numbered()
        self.write(version + 1, {**state, **changes})


class ProgressTracker:
    """Tracks a job's completed steps so that it can resume after an interruption."""

    def __init__(self, job_folder: Location) -> None:
        self._journal = Journal(job_folder / "progress")

    def run(self, step: str, action: Callable[[], object], settings: str = "") -> None:
        """Run a step, unless it has already completed with the same `settings`.

        The completion marker is cleared before a rerun, so partially overwritten output is never
        treated as complete.
        """
        previous_settings = self._journal.read().get(step)
        if previous_settings == settings:
            log.info("step %s is already finished", step)
            return
        if previous_settings is not None:
            self._journal.update({step: None})
        action()
        self._journal.update({step: settings})


def report_metrics(job_folder: Location, metrics: dict[str, Any]) -> None:
    """Log a run's metrics and save them in the job's `figures` folder."""
    log.info("%s: %s", job_folder.uri, metrics)
    Journal(job_folder / "figures").update(metrics)


def read_metrics(job_folder: Location) -> dict[str, Any]:
    """Return the latest metrics reported by a job."""
    return Journal(job_folder / "figures").read()
