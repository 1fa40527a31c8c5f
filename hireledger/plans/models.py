"""Plans that fit models to the stored hires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import forecast, peers, suggestions
from hireledger.operators.validation import validate_records
from hireledger.sources.extract import Extract
from hireledger.tables import HIRES


def cluster_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group departments into up to eight clusters with a similar job mix."""
    return peers.cluster_departments(Extract(spark, data_dir).stored(HIRES))


def forecast_quarterly_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hires per department for each quarter of 2022."""
    return forecast.forecast_quarterly_hires(Extract(spark, data_dir).stored(HIRES))


def suggest_missing_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the department for each record rejected only because its department is missing."""
    extract = Extract(spark, data_dir)
    records = suggestions.filter_missing_only_department(
        validate_records(extract.delivered(HIRES), HIRES)
    )
    return suggestions.suggest_departments(extract.stored(HIRES), records)
