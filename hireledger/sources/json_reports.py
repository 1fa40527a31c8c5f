"""Published reports, stored as JSON files whose file name order preserves the report's row order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hireledger.functions.sql import string_literal
from hireledger.scaling.measures import write_with_metrics
from hireledger.sources.batches import BatchFolder, WriteMode

# Small enough for a client to fetch one file as one page, and for a task to read it as one value.
OBJECTS_PER_FILE = 50_000


@dataclass(frozen=True)
class JsonReports:
    """Reads and writes JSON reports under ``root``, with one folder per report."""

    spark: SparkSession
    root: str
    objects_per_file: int = OBJECTS_PER_FILE

    def folder(self, name: str) -> BatchFolder:
        return BatchFolder(self.spark, self.root, name)

    def write(self, name: str, sorted_df: DataFrame) -> int:
        """Overwrite the report with one flat JSON object per line. Empty input produces an empty file."""
        staged_batch = self.folder(name).begin(WriteMode.REPLACE)
        options = {
            "ignoreNullFields": False,
            "maxRecordsPerFile": self.objects_per_file,
        }
        metrics = write_with_metrics(
            sorted_df, lambda writer: writer.save(staged_batch.path, "json", **options)
        )
        return staged_batch.commit(**metrics)["rows"]

    def write_array(self, name: str, numbered_df: DataFrame) -> int:
        """Overwrite the report with a single JSON array, ordered by the 1-based ``row_no`` column.

        Empty input produces ``[]``. A typical report is a single file; a very large one is written by
        multiple tasks, as part files that must be concatenated in file name order.
        """
        json_expr = (
            "to_json(struct(* EXCEPT (row_no)), map('ignoreNullFields', 'false'))"
        )
        elements_df = numbered_df.selectExpr(
            "row_no", f"concat(if(row_no = 1, '[', ','), {json_expr}) AS text"
        )
        footer_df = numbered_df.selectExpr(
            "count(*) + 1", "if(count(*) = 0, '[]', ']')"
        )
        staged_batch = self.folder(name).begin(WriteMode.REPLACE)
        metrics = write_with_metrics(
            elements_df.union(footer_df).orderBy("row_no").drop("row_no"),
            lambda writer: writer.text(staged_batch.path),
        )
        return staged_batch.commit(rows=metrics["rows"] - 1)["rows"]

    def path(self, name: str) -> str:
        """Return the path of the folder containing the report's current files."""
        folder = self.folder(name)
        batches = folder.current()
        if not batches:
            raise FileNotFoundError(
                f"report {name} has not been published in {self.root}"
            )
        return folder.path_of(batches[-1])

    def read(self, name: str, ddl: str) -> DataFrame:
        """Read the report with the schema ``ddl``, adding each row's position as ``row_no``."""
        files_df = self.spark.read.text(self.path(name), wholetext=True).selectExpr(
            "substring_index(_metadata.file_path, '/part-', 1) AS folder",
            "int(regexp_extract(_metadata.file_name, '^part-([0-9]+)')) AS task",
            "int(regexp_extract(_metadata.file_name, '-c([0-9]+)[.]')) AS page",
            r"array_remove(split(value, '\n'), '') AS objects",
        )
        # The window runs over per-file row counts only, not the JSON objects themselves.
        window_spec = "PARTITION BY folder ORDER BY task, page"
        offsets_df = files_df.selectExpr(
            "folder", "task", "page", "size(objects) AS held"
        ).selectExpr(
            "task", "page", f"1 + sum(held) OVER ({window_spec}) - held AS first_row_no"
        )
        return (
            files_df.join(offsets_df, ["task", "page"])
            .selectExpr("first_row_no", "posexplode(objects) AS (place, object)")
            .selectExpr(
                "first_row_no + place AS row_no",
                f"from_json(object, {string_literal(ddl)}, map('mode', 'FAILFAST')) AS parsed",
            )
            .selectExpr("row_no", "parsed.*")
        )
