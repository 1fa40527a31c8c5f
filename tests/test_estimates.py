"""Tests for approximate counts, quantiles and samples against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

from hireledger.operators.integrity import estimate_distinct_employees
from hireledger.operators.rejects import sample_rejects
from hireledger.plans import deliveries, deliveries_sql, integrity, integrity_sql
from tests.support import row_multiset, checked, sorted_column_values, rows, run_sql


def test_approx_distinct_employees_is_within_tolerance(spark, data_root):
    folder = data_root / "sf0.1"
    exact = sorted(rows(run_sql(folder, integrity_sql.EXACT_EMPLOYEES)))
    estimated = sorted(rows(integrity.approx_distinct_employees(spark, str(folder))))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    errors = [
        (abs(estimated_row[3] - exact_row[3]), exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    ]
    assert all(error <= max(5, 0.1 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(2, 0.03 * exact_count) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_duplicate_rows_do_not_inflate_distinct_estimate(spark):
    hires = spark.range(900_000).selectExpr(
        "id DIV 3 AS id",
        "7L AS department_id",
        "TIMESTAMP_NTZ '2021-01-01' AS hired_at",
    )

    [(_, _, row_count, distinct_estimate)] = rows(estimate_distinct_employees(hires))

    assert row_count == 900_000
    assert abs(distinct_estimate - 300_000) < 9_000


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_root):
    folder = data_root / "sf0.1"
    lags = defaultdict(list)
    for month, days in rows(run_sql(folder, deliveries_sql.DELIVERY_LAGS)):
        lags[month].append(days)

    result = rows(deliveries.approx_delivery_lag(spark, str(folder)))

    assert {month: count for month, count, *_ in result} == {
        month: len(days) for month, days in lags.items()
    }
    for month, count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in lags[month]
            assert (
                sum(days < value for days in lags[month]) / count <= probability + 0.005
            )
            assert (
                sum(days <= value for days in lags[month]) / count
                >= probability - 0.005
            )


def test_stratified_sample_contains_up_to_fifty_rejects_per_reason(spark, data_root):
    folder = data_root / "sf0.01"
    rejects = {
        (row[1], row[0], row[-1])
        for row in rows(run_sql(folder, deliveries_sql.HIRE_VALIDATION_RESULTS))
        if row[1]
    }
    counts_by_reason = Counter(reason for reason, _, _ in rejects)

    sample = sorted(rows(deliveries.sample_rejects_for_review(spark, str(folder))))

    assert min(counts_by_reason.values()) < 50 < max(counts_by_reason.values())
    assert [
        (reason, draw_no, population) for reason, draw_no, *_, population in sample
    ] == [
        (reason, n + 1, size)
        for reason, size in sorted(counts_by_reason.items())
        for n in range(min(size, 50))
    ]
    sampled_rejects = [
        (reason, record_id, text) for reason, _, record_id, _, text, _ in sample
    ]
    assert sampled_rejects == sorted(set(sampled_rejects) & rejects)


def test_sample_is_uniform_and_depends_on_seed_but_not_partitioning(spark):
    rejects = checked(spark, ["incomplete"] * 10_000)

    sample = sample_rejects(rejects, 1000, seed=1)

    assert row_multiset(
        sample_rejects(rejects.repartition(7), 1000, seed=1)
    ) == row_multiset(sample)
    assert row_multiset(sample_rejects(rejects, 1000, seed=2)) != row_multiset(sample)
    decile_counts = Counter(
        (record_id - 1) // 1000
        for record_id in sorted_column_values(sample, "record_id")
    )
    assert len(decile_counts) == 10
    assert all(65 < count < 135 for count in decile_counts.values())
