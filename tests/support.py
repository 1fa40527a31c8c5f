"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hireledger.operators.validation import validate_records
from hireledger.sources.batches import StagedBatch, PreCommitHook
from hireledger.tables import HIRES, RECORDS, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stop(Exception):
    """Raised to simulate a failure partway through a job."""


def fail_before_commit(name: str) -> PreCommitHook:
    """Return a pre-commit hook that raises ``Stop`` just before the output ``name`` is committed."""

    def hook(staged_batch: StagedBatch) -> None:
        if staged_batch.folder.name == name:
            raise Stop(name)

    return hook


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def make_hire(
    id: int,
    hired_at: str = "2021-05-01",
    department_id: int = 1,
    job_id: int = 1,
    name: str = "Ana",
) -> tuple:
    return (id, name, at(hired_at), department_id, job_id)


def records(
    spark: SparkSession,
    texts: Iterable[str],
    file_name: str = "a.csv",
    delivered_at: str = "2021-06-01",
    first_id: int = 1,
) -> DataFrame:
    """Build a DataFrame of raw records for a single delivered file."""
    return frame(
        spark,
        RECORDS,
        [
            (n, file_name, at(delivered_at), text)
            for n, text in enumerate(texts, first_id)
        ],
    )


def checked(
    spark: SparkSession, texts: Iterable[str], table: Table = HIRES
) -> DataFrame:
    return validate_records(records(spark, texts), table)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, in order. Uses Arrow so timestamps are unaffected by the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(rows(result))


def sorted_column_values(df: DataFrame, name: str) -> list:
    """Return the sorted values of one column."""
    return sorted(value for (value,) in rows(df.select(name)))


def run_sql(folder: Path, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the folder's Parquet files as views."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
