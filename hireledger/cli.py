"""Command-line interface. Every command prints one JSON object per line."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from hireledger.jobs import merge
from hireledger.jobs.backup import back_up, back_up_changes
from hireledger.jobs.load import load
from hireledger.jobs.new_files import load_new_files
from hireledger.jobs.outcomes import Outcome, Status, build_load_outcome
from hireledger.jobs.publish import publish_reports
from hireledger.jobs.restore import restore, restore_with_changes, restore_year
from hireledger.locations import Location
from hireledger.operators.reports import REPORT_YEAR
from hireledger.operators.time_detection import check_records_detecting_times
from hireledger.operators.validation import RecordValidator, validate_records
from hireledger.session import build_session
from hireledger.sources.backups import BackupStore
from hireledger.sources.batches import BatchFolder
from hireledger.sources.json_reports import JsonReports
from hireledger.sources.landing import Delivery, LandingFolder, warn_hidden_files
from hireledger.sources.side_files import RejectFolder, SideFiles
from hireledger.sources.warehouse import Warehouse
from hireledger.tables import HIRING_TABLES, Table, resolve_tables

# Exit code for a run that had no failures but skipped a hidden file or a table with no source or backup.
SKIPPED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Exceptions propagate to the caller."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hireledger").setLevel(logging.INFO)
    spark = build_session()
    outcomes = args.command(
        args, Warehouse(spark, f"{args.home}/tables"), SideFiles(spark, args.home)
    )
    for outcome in outcomes:
        print(json.dumps(asdict(outcome)))
    return (
        0
        if all(
            outcome.wrote or outcome.status is Status.ALREADY_DONE
            for outcome in outcomes
        )
        else SKIPPED
    )


def _run_load(
    args: argparse.Namespace, warehouse: Warehouse, side_files: SideFiles
) -> list[Outcome]:
    landing = LandingFolder(warehouse.spark, args.source, args.recursive)
    validator = _get_validator(args)
    return load(
        warehouse,
        side_files,
        landing,
        args.tables,
        replace=args.replace,
        run_id=args.run_id,
        check=validator,
    )


def _run_load_new_files(
    args: argparse.Namespace, warehouse: Warehouse, side_files: SideFiles
) -> list[Outcome]:
    def load_delivery(table: Table, delivery: Delivery) -> dict[str, int]:
        return {
            "files": load_new_files(
                warehouse, side_files, table, delivery, check=_get_validator(args)
            )
        }

    return _for_each_delivery(args, warehouse, load_delivery)


def _run_merge(
    args: argparse.Namespace, warehouse: Warehouse, side_files: SideFiles
) -> list[Outcome]:
    def merge_delivery(table: Table, delivery: Delivery) -> dict[str, int]:
        validated_df = _get_validator(args)(delivery.records(), table)
        if args.new_ids_only:
            return {
                "inserted": merge.insert_new_ids(
                    warehouse, side_files, table, validated_df
                )
            }
        return merge.upsert(warehouse, side_files, table, validated_df)

    return _for_each_delivery(args, warehouse, merge_delivery)


def _run_backup(
    args: argparse.Namespace, warehouse: Warehouse, _side_files: SideFiles
) -> list[Outcome]:
    backups = BackupStore(warehouse.spark, args.backups)
    if args.changes:
        return [
            back_up_changes(warehouse, backups, table)
            for table in resolve_tables(args.tables)
        ]
    return back_up(
        warehouse, backups, args.tables, native=args.native, run_id=args.run_id
    )


def _run_restore(
    args: argparse.Namespace, warehouse: Warehouse, side_files: SideFiles
) -> list[Outcome]:
    backups = BackupStore(warehouse.spark, args.backups)
    tables = resolve_tables(args.tables)
    if args.year is not None:
        return [
            restore_year(warehouse, side_files, backups, table, args.year)
            for table in tables
        ]
    if args.changes:
        return [
            restore_with_changes(warehouse, side_files, backups, table)
            for table in tables
        ]
    return restore(warehouse, side_files, backups, tables, run_id=args.run_id)


def _run_publish(
    args: argparse.Namespace, warehouse: Warehouse, _side_files: SideFiles
) -> list[Outcome]:
    counts = publish_reports(
        warehouse,
        JsonReports(warehouse.spark, f"{args.home}/reports"),
        args.year,
        args.arrays,
    )
    return [
        Outcome(name, Status.PUBLISHED, {"rows": row_count})
        for name, row_count in counts.items()
    ]


def _run_compact(
    args: argparse.Namespace, warehouse: Warehouse, _side_files: SideFiles
) -> list[Outcome]:
    return [
        (
            Outcome(
                table.name, Status.COMPACTED, {"rows": merge.compact(warehouse, table)}
            )
            if warehouse.exists(table)
            else Outcome(table.name, Status.NO_TABLE)
        )
        for table in resolve_tables(args.tables)
    ]


def _run_list_unused(
    args: argparse.Namespace, warehouse: Warehouse, _side_files: SideFiles
) -> list[Outcome]:
    subfolders = (
        "tables",
        "clean",
        *(folder.value for folder in RejectFolder),
        "unrestorable",
        "reports",
    )
    roots = [f"{args.home}/{subfolder}" for subfolder in subfolders]
    for root in filter(None, [*roots, args.backups]):
        for name in sorted(Location(warehouse.spark, root).names()):
            for path in BatchFolder(warehouse.spark, root, name).unused_paths():
                print(json.dumps({"table": name, "unused": path}))
    return []


def _get_validator(args: argparse.Namespace) -> RecordValidator:
    return check_records_detecting_times if args.detect_times else validate_records


def _for_each_delivery(
    args: argparse.Namespace,
    warehouse: Warehouse,
    handler: Callable[[Table, Delivery], dict[str, int]],
) -> list[Outcome]:
    landing = LandingFolder(warehouse.spark, args.source, args.recursive)

    def process_table(table: Table) -> Outcome:
        if not landing.is_reachable():
            return Outcome(table.name, Status.SOURCE_UNREACHABLE)
        delivery = landing.delivery(table)
        if delivery is None:
            return Outcome(table.name, Status.NO_FILES)
        return build_load_outcome(
            table.name, handler(table, delivery), warn_hidden_files(delivery)
        )

    return [process_table(table) for table in resolve_tables(args.tables)]


def _parser() -> argparse.ArgumentParser:
    table_names = [table.name for table in HIRING_TABLES]
    parser = argparse.ArgumentParser(
        prog="hireledger",
        description="Load, back up, restore and report on hiring data.",
    )
    parser.add_argument(
        "--home",
        required=True,
        help="folder for the tables, side files and published reports",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(
        name: str, run: Callable[..., list[Outcome]], summary: str, *options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=run)
        if "tables" in options:
            sub.add_argument(
                "--tables",
                nargs="+",
                choices=table_names,
                default=table_names,
                help="default: all",
            )
        if "source" in options:
            sub.add_argument("--source", required=True, help="the landing folder")
            sub.add_argument(
                "--recursive",
                action="store_true",
                help="look for <table>.csv in sub-folders too",
            )
            sub.add_argument(
                "--detect-times",
                action="store_true",
                help="accept times in any common spelling",
            )
        if "backups" in options:
            sub.add_argument("--backups", required=True, help="the backup folder")
        if "run_id" in options:
            sub.add_argument(
                "--run-id", help="names the run; repeat it to finish a stopped run"
            )
        return sub

    sub = add_cmd(
        "load",
        _run_load,
        "validate deliveries and append them",
        "source",
        "tables",
        "run_id",
    )
    sub.add_argument(
        "--replace", action="store_true", help="replace the tables' contents"
    )

    add_cmd(
        "load-new-files",
        _run_load_new_files,
        "append the files that no earlier run took",
        "source",
        "tables",
    )

    sub = add_cmd(
        "merge",
        _run_merge,
        "merge deliveries by id, the latest record winning",
        "source",
        "tables",
    )
    sub.add_argument(
        "--new-ids-only",
        action="store_true",
        help="add new ids and leave stored ones alone",
    )

    sub = add_cmd(
        "backup", _run_backup, "back tables up to Avro", "backups", "tables", "run_id"
    )
    mode_group = sub.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--native",
        action="store_true",
        help="keep column types, times to the microsecond",
    )
    mode_group.add_argument(
        "--changes",
        action="store_true",
        help="write only the changes since the full backup",
    )

    sub = add_cmd(
        "restore",
        _run_restore,
        "replace the named tables with their backups",
        "backups",
        "run_id",
    )
    sub.add_argument("--tables", nargs="+", choices=table_names, required=True)
    mode_group = sub.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--year", type=int, help="roll back only this year of the hires"
    )
    mode_group.add_argument(
        "--changes", action="store_true", help="also apply the differential backup"
    )

    sub = add_cmd("publish", _run_publish, "publish both reports as JSON")
    sub.add_argument("--year", type=int, default=REPORT_YEAR)
    sub.add_argument(
        "--arrays", action="store_true", help="also write each report as one JSON array"
    )

    add_cmd("compact", _run_compact, "rewrite tables as few, large files", "tables")

    sub = add_cmd(
        "list-unused",
        _run_list_unused,
        "list the folders of replaced and abandoned writes; delete nothing",
    )
    sub.add_argument("--backups", help="also list this folder's replaced backups")
    return parser
