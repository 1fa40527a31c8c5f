"""Department and job name history as a slowly changing dimension (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.functions.times import EPOCH
from hireledger.scaling.checkpoints import checkpoint
from hireledger.scaling.joins import lookup_join
from hireledger.tables import Lookup

_PERIODS = 32


def build_name_history(accepted_records: DataFrame, name_column: str) -> DataFrame:
    """Return one row per version of each id's name, with ``version_no``, ``valid_from`` and ``valid_to``.

    Ties on id and ``delivered_at`` resolve to the highest ``record_id``. Changes are detected per
    month and then merged across months, so the records of a heavily redelivered id are never all
    sorted in one task.
    """
    within_month_window = "PARTITION BY id, month ORDER BY delivered_at"
    cross_month_window = "PARTITION BY id ORDER BY month"
    deliveries = (
        accepted_records.groupBy("id", "delivered_at")
        .agg(*exprs(f"max_by({name_column}, record_id) AS name"))
        .selectExpr("*", "trunc(CAST(delivered_at AS date), 'MONTH') AS month")
    )
    # Keep each month's first delivery for now; it is compared with the previous month's last name below.
    candidate_changes = checkpoint(
        deliveries.selectExpr(
            "*", f"lag(name) OVER ({within_month_window}) AS previous"
        )
        .filter("NOT name <=> previous")
        .selectExpr(
            "id",
            "month",
            "name",
            "delivered_at",
            f"row_number() OVER ({within_month_window}) AS place",
            f"lead(delivered_at) OVER ({within_month_window}) AS next_in_month",
        )
    ).frame
    monthly_summary = (
        candidate_changes.groupBy("id", "month")
        .agg(
            *exprs(
                "count(*) AS starts",
                "min_by(struct(name, delivered_at, next_in_month), place) AS first",
                "max_by(name, place) AS last_name",
            )
        )
        .selectExpr(
            "*",
            f"int(first.name <=> lag(last_name) OVER ({cross_month_window})) AS continued",
        )
        .selectExpr(
            "id",
            "month",
            "continued",
            "starts - continued AS versions",
            "if(continued = 1, first.next_in_month, first.delivered_at) AS first_change",
        )
        .selectExpr(
            "id",
            "month",
            "continued",
            f"sum(versions) OVER ({cross_month_window}) - versions AS versions_before",
            f"min(first_change) OVER ({cross_month_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            " AS next_change",
        )
    )
    return (
        candidate_changes.join(monthly_summary, ["id", "month"])
        .filter("place > continued")
        .selectExpr(
            "id",
            "int(versions_before + place - continued) AS version_no",
            "name",
            "delivered_at AS valid_from",
            "coalesce(next_in_month, next_change) AS valid_to",
        )
    )


def with_name_at_hire_time(
    hires: DataFrame, history: DataFrame, lookup: Lookup
) -> DataFrame:
    """Add the name and version as of ``hired_at``, using a point-in-time join to ``build_name_history`` output.

    Hires that predate an id's first version use that version. Ids with no history yield nulls.

    The history's time range is split into buckets, and each version is exploded into those it overlaps.
    A hire joins only to the versions in its own bucket, which limits fan-out for frequently renamed ids.
    """

    def epoch_seconds_expr(column: str) -> str:
        return f"timestampdiff(SECOND, {EPOCH}, {column})"

    start = epoch_seconds_expr("valid_from")
    min_start, max_start = history.selectExpr(
        f"coalesce(min({start}), 0)", f"coalesce(max({start}), 0)"
    ).first()

    def bucket_expr(column: str) -> str:
        return f"width_bucket({epoch_seconds_expr(column)}, {min_start}D, {max_start + 1}D, {_PERIODS})"

    name_column = lookup.name_column
    version_column = f"{lookup.name_column}_version"
    buckets = f"sequence(coalesce({bucket_expr('_from')}, 0), coalesce({bucket_expr('_to')}, {_PERIODS + 1}))"
    bucketed_versions = history.selectExpr(
        f"id AS {lookup.key}",
        f"name AS {name_column}",
        f"version_no AS {version_column}",
        "if(version_no > 1, valid_from, NULL) AS _from",
        "valid_to AS _to",
    ).selectExpr("*", f"explode({buckets}) AS _period")
    bucketed_hires = hires.selectExpr("*", f"{bucket_expr('hired_at')} AS _period")
    return (
        lookup_join(bucketed_hires, bucketed_versions, [lookup.key, "_period"], "left")
        .filter("(hired_at < _from OR hired_at >= _to) IS NOT TRUE")
        .select(*hires.columns, name_column, version_column)
    )
