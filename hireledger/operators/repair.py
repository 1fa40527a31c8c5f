"""Repair delimiter errors in rejected hire records. Field values are never imputed or modified."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import string_literal
from hireledger.operators.validation import validate_fields, split_fields
from hireledger.tables import HIRES

# An id, a name with at least one comma, and three more fields.
_COMMA_IN_NAME_PATTERN = string_literal(
    r"(?s)\A([^,]*+),([^,]*+,.*),([^,]*+,[^,]*+,[^,]*+)\z"
)

# At most one repair can succeed, and the raw text determines which: semicolons are delimiters only
# if there are no commas, and a trailing comma leaves the last field empty under any other repair.
# Records with quotes are skipped, because their delimiters may be part of a value.
_REPAIR_TYPE_EXPR = f"""
    CASE WHEN contains(raw_text, '"') THEN NULL
         WHEN NOT contains(raw_text, ',') THEN 'semicolons'
         WHEN endswith(raw_text, ',') THEN 'trailing_commas'
         WHEN raw_text RLIKE {_COMMA_IN_NAME_PATTERN} THEN 'comma_in_name'
    END"""
_REPAIRED_TEXT_EXPR = f"""
    CASE repair
        WHEN 'semicolons' THEN replace(raw_text, ';', ',')
        WHEN 'trailing_commas' THEN trim(TRAILING ',' FROM raw_text)
        WHEN 'comma_in_name' THEN regexp_replace(raw_text, {_COMMA_IN_NAME_PATTERN}, '$1,"$2",$3')
    END"""


def repair_hires(rejects: DataFrame) -> DataFrame:
    """Apply the matching repair to each rejected hire record and revalidate it.

    The result has the columns of ``validate_records`` plus ``repair``. Repaired records have the repair
    type and a null ``reason``; all others keep their original reason and have a null ``repair``.
    """
    metadata_columns = ["record_id", "file_name", "delivered_at"]
    candidates = rejects.selectExpr("*", f"{_REPAIR_TYPE_EXPR} AS repair").selectExpr(
        *metadata_columns,
        "raw_text AS first_text",
        "reason AS first_reason",
        "repair",
        f"{_REPAIRED_TEXT_EXPR} AS raw_text",
    )
    return validate_fields(split_fields(candidates, HIRES), HIRES).selectExpr(
        *metadata_columns,
        "first_text AS raw_text",
        "if(reason IS NULL, NULL, first_reason) AS reason",
        *HIRES.columns,
        "if(reason IS NULL, repair, NULL) AS repair",
    )
