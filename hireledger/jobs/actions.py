"""Single entry point for schedulers, which runs an action on the given folders."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from hireledger.jobs.backup import back_up
from hireledger.jobs.load import load
from hireledger.jobs.outcomes import Outcome, Status
from hireledger.jobs.restore import restore
from hireledger.operators.validation import RecordValidator, validate_records
from hireledger.sources.backups import BackupStore
from hireledger.sources.landing import LandingFolder
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRING_TABLES

log = logging.getLogger(__name__)


def run_action(
    warehouse: Warehouse,
    side_files: SideFiles,
    action: str,
    tables: Sequence[str] = (),
    source_folder: str | None = None,
    backup_folder: str | None = None,
    run_id: str | None = None,
    *,
    check: RecordValidator = validate_records,
    recursive: bool = False,
) -> list[Outcome]:
    """Run ``LOAD``, ``BACKUP`` or ``RESTORE`` and return the outcome for each table.

    If ``tables`` is empty, LOAD and BACKUP default to all hiring tables. RESTORE discards existing
    rows, so it only runs on tables that are listed explicitly.

    Args:
        check: Record validator for LOAD, such as ``check_records_detecting_times``.
        recursive: Whether LOAD also searches subfolders for ``<table>.csv``.
    """
    if action.upper() == "LOAD":
        landing = LandingFolder(warehouse.spark, source_folder, recursive)
        outcomes = load(
            warehouse,
            side_files,
            landing,
            tables or HIRING_TABLES,
            run_id=run_id,
            check=check,
        )
    else:
        outcomes = _run_backup_action(
            warehouse, side_files, action.upper(), tables, backup_folder, run_id
        )
    for outcome in outcomes:
        level = logging.INFO if outcome.wrote else logging.WARNING
        log.log(
            level,
            "%s %s: %s %s",
            action,
            outcome.table or "-",
            outcome.status.value,
            outcome.counts or "",
        )
    return outcomes


def _run_backup_action(
    warehouse: Warehouse,
    side_files: SideFiles,
    action: str,
    tables: Sequence[str],
    backup_folder: str | None,
    run_id: str | None,
) -> list[Outcome]:
    if action not in ("BACKUP", "RESTORE"):
        return [Outcome(None, Status.UNKNOWN_ACTION)]
    if not backup_folder:
        raise ValueError(f"{action} needs a backup folder")
    backups = BackupStore(warehouse.spark, backup_folder)
    if action == "BACKUP":
        return back_up(warehouse, backups, tables or HIRING_TABLES, run_id=run_id)
    return restore(warehouse, side_files, backups, tables, run_id=run_id) or [
        Outcome(None, Status.NOT_REQUESTED)
    ]
