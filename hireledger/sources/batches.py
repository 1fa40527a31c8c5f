"""Atomic writes on plain files.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode duplicates
rows when an interrupted run is restarted. Each write therefore goes to a new subfolder, a *batch*, which
becomes visible only once its commit marker exists::

    hired_employees/batch=000001.replace.first/       _batch=000001.replace.first.done
    hired_employees/batch=000002.append.monday/       (interrupted: no marker, never read)
    hired_employees/batch=000003.append.monday/       _batch=000003.append.monday.done

To commit, a writer first claims the next commit slot by creating a file such as ``_turn=000002``.
Only one writer can create it, so the second of two concurrent writers fails. The slot file contains
all of the marker's metadata and serves as a fallback if the writer stops before creating the marker.

Committed files are never moved, modified or deleted, so a running query reads a consistent snapshot.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field
from enum import Enum
from typing import Any

from pyspark.sql import SparkSession

from hireledger.errors import ConcurrentWriteError
from hireledger.locations import Location

_FOLDER_PATTERN = re.compile(r"batch=(\d+\.(?:append|replace|patch|merge)\.[\w-]+)")
_MARKER_PATTERN = re.compile(rf"_{_FOLDER_PATTERN.pattern}\.done")
_COMMIT_SLOT_PATTERN = re.compile(r"_turn=(\d+)")


class WriteMode(str, Enum):
    """How a batch is applied: append, overwrite all rows, overwrite the years in its metadata, or upsert by ID."""

    APPEND = "append"
    REPLACE = "replace"
    PATCH = "patch"
    MERGE = "merge"


@dataclass(frozen=True, order=True)
class Batch:
    """A single write. Its label identifies the source run or delivery, so a restarted job can detect it."""

    number: int
    mode: WriteMode
    label: str

    @classmethod
    def named(cls, name: str) -> Batch:
        number, mode, label = name.split(".")
        return cls(int(number), WriteMode(mode), label)

    @property
    def name(self) -> str:
        return f"{self.number:06d}.{self.mode.value}.{self.label}"


@dataclass
class StagedBatch:
    """An uncommitted batch, with the ``history`` it is based on and its commit metadata (``notes``)."""

    folder: BatchFolder
    batch: Batch
    history: list[Batch]
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return self.folder.path_of(self.batch)

    def commit(self, **notes: Any) -> dict[str, Any]:
        """Commit the batch unless the folder's pre-commit hook raises, and return its full metadata."""
        self.notes.update(notes)
        if self.folder.gate:
            self.folder.gate(self)
        self.folder.take_turn(self)
        return self.notes


# Runs after a batch is written and before it is committed. Raising leaves the output unchanged.
PreCommitHook = Callable[[StagedBatch], None]


class BatchFolder:
    """Manages the batches of the output ``name`` under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        gate: PreCommitHook | None = None,
    ) -> None:
        self.name = name
        self.gate = gate
        self.location = Location(spark, f"{root.rstrip('/')}/{name}")

    def history(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        return self._history(self.location.names())

    def current(self) -> list[Batch]:
        """Return the batches in the current snapshot: the latest full overwrite and all later batches."""
        history = self.history()
        return history[
            max(
                (
                    i
                    for i, batch in enumerate(history)
                    if batch.mode is WriteMode.REPLACE
                ),
                default=0,
            ) :
        ]

    def notes_of(self, batch: Batch) -> dict[str, Any]:
        if (marker := self._marker_of(batch)).exists():
            return json.loads(marker.read_text())
        return json.loads(self._turn(self.history().index(batch) + 1).read_text())[
            "notes"
        ]

    def receipt(self, label: str | None) -> dict[str, Any] | None:
        """Return the metadata of the batch committed with this label, or ``None`` if there is none."""
        if label is None:
            return None
        return next(
            (
                self.notes_of(batch)
                for batch in self.history()
                if batch.label == _escape_label(label)
            ),
            None,
        )

    def begin(self, mode: WriteMode, label: str | None = None) -> StagedBatch:
        """Stage the next batch. The caller writes to its path, then commits it."""
        names = self.location.names()
        history = self._history(names)
        number = 1 + max(
            (
                batch.number
                for batch in [*history, *_parse_batches(names, _FOLDER_PATTERN)]
            ),
            default=0,
        )
        return StagedBatch(
            self, Batch(number, mode, _escape_label(label or uuid.uuid4().hex)), history
        )

    def take_turn(self, staged: StagedBatch) -> None:
        """Commit the staged batch, failing if another batch has been committed since it was staged."""
        slot = self._turn(len(staged.history) + 1)
        try:
            slot.create_text(
                json.dumps({"batch": staged.batch.name, "notes": staged.notes})
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.location.path} changed while {staged.batch.name} was written"
            ) from None
        self._marker_of(staged.batch).create_text(json.dumps(staged.notes))

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded and abandoned batches, which a retention policy may delete."""
        current = self.current()
        latest_number = current[-1].number if current else 0
        unused = set(_parse_batches(self.location.names(), _FOLDER_PATTERN)) - set(
            current
        )
        return [
            self.path_of(batch)
            for batch in sorted(unused)
            if batch.number < latest_number
        ]

    def path_of(self, batch: Batch) -> str:
        return f"{self.location.path}/batch={batch.name}"

    def _marker_of(self, batch: Batch) -> Location:
        return self.location / f"_batch={batch.name}.done"

    def _turn(self, slot_number: int) -> Location:
        return self.location / f"_turn={slot_number:06d}"

    def _history(self, names: list[str]) -> list[Batch]:
        """Build the commit history from marker names, reading slot files only when markers are missing."""
        history = _parse_batches(names, _MARKER_PATTERN)
        num_commits = max(
            (
                int(match[1])
                for match in map(_COMMIT_SLOT_PATTERN.fullmatch, names)
                if match
            ),
            default=0,
        )

        def read_batch_at(index: int) -> Batch | None:
            slot = self._turn(index + 1)
            return (
                Batch.named(json.loads(slot.read_text())["batch"])
                if slot.exists()
                else None
            )

        while len(history) < num_commits:
            gap = bisect_left(
                range(len(history)),
                True,
                key=lambda i: read_batch_at(i) not in (None, history[i]),
            )
            history.insert(gap, read_batch_at(gap))
        return history


def _parse_batches(names: list[str], pattern: re.Pattern[str]) -> list[Batch]:
    return sorted(
        Batch.named(match[1]) for match in map(pattern.fullmatch, names) if match
    )


def _escape_label(label: str) -> str:
    return re.sub("[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", label)
