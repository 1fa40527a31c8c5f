"""Suggest a department for hires that were delivered without one.

The model is naive Bayes: a department's score is its hire count for the job multiplied by the share
of its hires that fall in the quarter. Training only requires counts, which stay in DataFrames, so
there is no limit on the number of departments or jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.joins import lookup_join
from hireledger.scaling.measures import fixed_width_bytes
from hireledger.scaling.parallel import map_concurrently

# Additive smoothing: a pseudocount per department and quarter, so an empty quarter does not zero the score.
_PRIOR_HIRES = 0.1

_QUARTER_NO_EXPR = "year(hired_at) * 4 + quarter(hired_at) AS quarter_no"
_BEST_DEPARTMENT_EXPR = """
    named_struct(
        'department_id', min(struct(-score, department_id)).department_id,
        'confidence', max(score) / sum(score)
    )"""


def filter_missing_only_department(validated_hires: DataFrame) -> DataFrame:
    """Return the validated records whose department is missing and whose other fields are all valid."""
    other_fields_valid = " AND ".join(
        f"{name} IS NOT NULL" for name in ("id", "name", "hired_at", "job_id")
    )
    return validated_hires.filter(f"reason = 'missing' AND {other_fields_valid}")


def suggest_departments(hires: DataFrame, records: DataFrame) -> DataFrame:
    """Predict each record's most likely department, and its probability, from ``job_id`` and ``hired_at``.

    The model is trained on ``hires``. Unseen jobs fall back to the department with the most hires in
    that quarter or, if the quarter is also unseen, the most hires overall.
    """
    inputs, job_counts, quarter_counts = map_concurrently(
        hires.sparkSession,
        checkpoint,
        [
            records.selectExpr("record_id", "id", "job_id", _QUARTER_NO_EXPR),
            hires.groupBy("department_id", "job_id").agg(*exprs("count(*) AS for_job")),
            _count_hires_per_quarter(hires),
        ],
    )
    distinct_features = inputs.frame.selectExpr("job_id", "quarter_no").distinct()
    department_totals = quarter_counts.frame.selectExpr(
        "department_id", "in_total"
    ).distinct()
    job_predictions = (
        distinct_features.join(
            job_counts.frame.join(department_totals, "department_id"), "job_id"
        )
        .join(
            quarter_counts.frame.drop("in_total"),
            ["department_id", "quarter_no"],
            "left",
        )
        .selectExpr(
            "*",
            f"for_job * (coalesce(in_quarter, 0) + {_PRIOR_HIRES}D) / in_total AS score",
        )
        .groupBy("job_id", "quarter_no")
        .agg(*exprs(f"{_BEST_DEPARTMENT_EXPR} AS for_job"))
    )
    quarter_fallbacks = (
        quarter_counts.frame.selectExpr("*", "double(in_quarter) AS score")
        .groupBy("quarter_no")
        .agg(*exprs(f"{_BEST_DEPARTMENT_EXPR} AS for_quarter"))
    )
    global_fallback = (
        department_totals.selectExpr("department_id", "double(in_total) AS score")
        .selectExpr(_BEST_DEPARTMENT_EXPR)
        .scalar()
    )
    predictions = (
        distinct_features.join(job_predictions, ["job_id", "quarter_no"], "left")
        .join(quarter_fallbacks, "quarter_no", "left")
        .withColumn("overall", global_fallback)
        .selectExpr(
            "job_id", "quarter_no", "coalesce(for_job, for_quarter, overall) AS best"
        )
        .selectExpr(
            "job_id",
            "quarter_no",
            "best.department_id AS suggested_department_id",
            "best.confidence",
        )
    )
    return lookup_join(
        inputs.frame,
        predictions,
        ["job_id", "quarter_no"],
        "left",
        fixed_width_bytes(inputs.rows, 4),
    ).selectExpr("record_id", "id", "job_id", "suggested_department_id", "confidence")


def _count_hires_per_quarter(hires: DataFrame) -> DataFrame:
    return (
        hires.groupBy(*exprs("department_id", _QUARTER_NO_EXPR))
        .agg(*exprs("count(*) AS in_quarter"))
        .selectExpr(
            "*", "sum(in_quarter) OVER (PARTITION BY department_id) AS in_total"
        )
    )
