"""Job result types. Skipped work is reported as an outcome; failures raise exceptions."""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum


class Status(str, Enum):
    """The job status for one table, or for a call that ended before processing any table."""

    LOADED = "loaded"
    PARTLY_LOADED = "partly_loaded"
    BACKED_UP = "backed_up"
    RESTORED = "restored"
    PUBLISHED = "published"
    COMPACTED = "compacted"
    ALREADY_DONE = "already_done"
    SOURCE_UNREACHABLE = "source_unreachable"
    NO_FILES = "no_files"
    NO_TABLE = "no_table"
    NO_BACKUP = "no_backup"
    NOT_REQUESTED = "not_requested"
    UNKNOWN_ACTION = "unknown_action"


@dataclass(frozen=True)
class Outcome:
    """A job status and its record counts."""

    table: str | None
    status: Status
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def wrote(self) -> bool:
        """Whether this call wrote a table, backup or report in full."""
        return self.status in (
            Status.LOADED,
            Status.BACKED_UP,
            Status.RESTORED,
            Status.PUBLISHED,
            Status.COMPACTED,
        )


def build_load_outcome(
    table_name: str, counts: dict[str, int], hidden_file_count: int
) -> Outcome:
    """Build a load outcome, marked as partly loaded if any hidden files were skipped."""
    if hidden_file_count:
        return Outcome(
            table_name, Status.PARTLY_LOADED, counts | {"hidden": hidden_file_count}
        )
    return Outcome(table_name, Status.LOADED, counts)


def run_label(job: str, run_id: str | None) -> str | None:
    """Return the label for a run's writes. It includes the job name, as a scheduler may reuse an id across jobs."""
    return f"{job}-{run_id}" if run_id else None
