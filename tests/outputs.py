"""Helpers for inspecting job output files and injecting failures."""

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Inject a crash on the `call`-th call to `owner.function` and expect the block to raise."""
    original = getattr(owner, function)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, function, crash_on_nth_call)
        yield


def read_csv_records(folder: Path) -> list[list[list[str]]]:
    """Return the records of each CSV file under `folder`, ordered by file path."""
    contents = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


def data_files(folder: Path) -> set[Path]:
    """Return the part files under `folder`. Spark never reuses names, so a rewrite changes them."""
    return set(folder.rglob("part-*"))
