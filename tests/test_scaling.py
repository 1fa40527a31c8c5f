"""Tests for cluster scalability: efficient query plans, skew handling and checkpoints on shared storage."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from hireledger.jobs.load import load_validated
from hireledger.locations import Location
from hireledger.operators.rejects import sample_rejects
from hireledger.operators.validation import select_accepted, validate_records
from hireledger.plans import deliveries, integrity, reporting
from hireledger.scaling.checkpoints import (
    checkpoint,
    create_scratch_folder,
    scratch_scope,
)
from hireledger.scaling.joins import BROADCAST_LIMIT_CONF, distinct_keys, lookup_join
from hireledger.scaling.ordering import with_exclusive_prefix_sum
from hireledger.scaling.parallel import run_concurrently
from hireledger.sources.extract import Extract
from hireledger.tables import HIRES, JOBS
from tests.support import Stop, row_multiset, get_query_plan, rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical, and a lookup missing some of its keys."""
    skewed_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "if(pmod(id, 3) = 0, 7, id) AS key", "'same' AS payload"
    )
    return skewed_df, spark.range(100_000).selectExpr(
        "int(id) AS key", "string(id) AS found"
    )


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_LIMIT_CONF, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, no_broadcasts, how):
    skewed_df, lookup_df = skewed

    salted_df = lookup_join(skewed_df, lookup_df, "key", how)

    assert "Broadcast" not in get_query_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(skewed, no_broadcasts):
    counts_df = (
        lookup_join(*skewed, "key", "left")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )

    assert max(count for _, count in rows(counts_df)) < 30_000


def test_lookup_within_size_limit_is_broadcast(skewed, no_broadcasts, configure):
    configure(BROADCAST_LIMIT_CONF, 4_000_000)

    assert "BroadcastHashJoin" in get_query_plan(lookup_join(*skewed, "key"))


def test_distinct_keys_prefilters_only_with_known_small_dataframe(
    skewed, no_broadcasts
):
    skewed_df, lookup_df = skewed
    small_lookup_df = lookup_df.where("key BETWEEN 6 AND 8")

    assert sorted(rows(distinct_keys(skewed_df, "key", small_lookup_df, 3))) == [
        (7,),
        (8,),
    ]
    assert "Broadcast" not in get_query_plan(
        distinct_keys(skewed_df, "key", lookup_df, 100_000)
    )


@pytest.mark.parametrize(
    "report", [reporting.hires_by_quarter, reporting.departments_above_mean]
)
def test_reports_scan_hires_once_with_predicate_pushdown_and_column_pruning(
    spark, data_dir, report
):
    result = report(spark, data_dir)
    result.collect()
    plan = get_query_plan(result)

    assert (
        "GreaterThanOrEqual(hired_at,2021-01-01T00:00), LessThan(hired_at,2022-01-01T00:00)"
        in plan
    )
    assert "name:string" not in plan
    scan_ids = re.findall(r"\((\d+)\) Scan parquet \nOutput \[\d\]: \[hired_at", plan)
    final_plan = "".join(
        re.findall(r"== Final Plan ==.*?== Initial Plan ==", plan, re.S)
    )
    assert (
        sum(final_plan.count(f"Scan parquet  ({scan_id})") for scan_id in scan_ids) == 1
    )


def test_validation_splits_each_record_once_and_never_shuffles(spark, data_dir):
    hires_df = select_accepted(
        validate_records(Extract(spark, data_dir).delivered(HIRES), HIRES), HIRES
    )

    plan = get_query_plan(hires_df.where("year(hired_at) = 2021 AND id > 0"))

    assert plan.count("split(") == 1
    assert "Exchange" not in plan


def test_sampling_applies_partial_window_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 50, Partial",
        get_query_plan(deliveries.sample_rejects_for_review(spark, data_dir)),
    )


def test_large_multistage_sample_is_superset_of_small_sample(spark):
    rejects_df = spark.range(5000).selectExpr(
        "id AS record_id", "'bad' AS reason", "'a' AS file_name", "'' AS raw_text"
    )

    small_sample, large_sample = (
        set(rows(sample_rejects(rejects_df, size).select("record_id")))
        for size in (1000, 1500)
    )

    assert small_sample < large_sample
    assert len(large_sample) == 1500


@pytest.mark.parametrize(
    "plan",
    [
        reporting.departments_above_mean,
        reporting.hires_per_department,
        reporting.departments_above_mean_all_years,
        reporting.monthly_hiring_trend,
        reporting.hiring_spikes,
        deliveries.field_profile,
        deliveries.reject_summary,
        integrity.duplicate_ids,
        integrity.orphan_keys,
    ],
)
def test_query_plans_have_no_python_udfs_or_cross_joins(spark, data_dir, plan):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_query_plan(plan(spark, data_dir))
    )


def test_checkpoint_collects_metrics_and_writes_to_configured_directory(spark):
    result = checkpoint(
        spark.range(5).selectExpr("id", "repeat('ñ', id) AS text"), largest="max(id)"
    )

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in result.frame.inputFiles()
    )
    assert (result.rows, result.size, result.aggregates) == (
        5,
        5 * 32 + 20,
        {"largest": 4},
    )


def test_scratch_scope_removes_only_its_own_checkpoints_across_threads(spark):
    outer = checkpoint(spark.range(1))
    with scratch_scope():
        inner = [
            checkpoint(outer.frame),
            *run_concurrently(spark, lambda: checkpoint(outer.frame)),
        ]

    assert [Location(spark, ckpt.folder.path).exists() for ckpt in (outer, *inner)] == [
        True,
        False,
        False,
    ]


def test_cluster_without_checkpoint_directory_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_task_retries_do_not_affect_rows_or_counts(spark, warehouse, side_files):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    raw_df = spark.range(0, 60_000, 1, 3).selectExpr(
        "id AS record_id",
        "'jobs.csv' AS file_name",
        "TIMESTAMP_NTZ '2021-01-01' AS delivered_at",
        "concat(id, if(id < 100, ',', ',Clerk')) AS raw_text",
    )
    validated_df = validate_records(
        raw_df.mapInArrow(fail_first_attempt, raw_df.schema), JOBS
    )

    outcome = load_validated(warehouse, side_files, JOBS, validated_df)

    assert outcome.counts == {
        "records": 60_000,
        "rejected": 100,
        "rows": 59_900,
        "too_long": 0,
    }
    assert warehouse.append(JOBS, select_accepted(validated_df, JOBS)) == 59_900
    assert warehouse.read(JOBS).count() == 2 * 59_900


def test_exclusive_prefix_sum_spans_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    totals_df = with_exclusive_prefix_sum(
        spark.range(1000).repartition(3), ["id"], "id", "before"
    )

    assert sorted(rows(totals_df)) == [(n, n * (n - 1) // 2) for n in range(1000)]


def test_concurrent_steps_finish_when_one_fails(spark):
    finished = []

    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, fail, lambda: finished.append(spark.range(10).count()))
    assert finished == [10]
