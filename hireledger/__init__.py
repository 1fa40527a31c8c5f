"""Validate, load, back up, restore and report on hiring data with Apache Spark."""

from hireledger.jobs.actions import run_action
from hireledger.jobs.outcomes import Outcome, Status
from hireledger.sources.backups import BackupStore
from hireledger.sources.landing import LandingFolder
from hireledger.sources.side_files import SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import DEPARTMENTS, HIRES, JOBS, Field, Table

__all__ = [
    "DEPARTMENTS",
    "HIRES",
    "JOBS",
    "BackupStore",
    "Field",
    "LandingFolder",
    "Outcome",
    "SideFiles",
    "Status",
    "Table",
    "Warehouse",
    "run_action",
]
