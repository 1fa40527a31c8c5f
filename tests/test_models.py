"""Tests for department clustering, forecasts and suggestions, using recomputed results and held-out data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hireledger.operators.forecast import forecast_quarterly_hires
from hireledger.operators.peers import cluster_departments
from hireledger.operators.suggestions import (
    filter_missing_only_department,
    suggest_departments,
)
from hireledger.operators.validation import select_accepted, validate_records
from hireledger.plans import models
from hireledger.sources.extract import Extract
from hireledger.tables import HIRES
from tests.support import checked, frame, make_hire, rows


@pytest.fixture(scope="module")
def extract(spark, data_root):
    return Extract(spark, str(data_root / "sf0.1"))


def assert_stable_groups(hires, assignments: list[tuple]) -> float:
    """Check cluster assignments against dense profiles and return the within-cluster to total sum of squares ratio."""
    counts = hires.groupBy("department_id", "job_id").count().toPandas()
    count_matrix = counts.pivot(
        index="department_id", columns="job_id", values="count"
    ).fillna(0)
    profiles = count_matrix.div(count_matrix.sum(axis=1), axis=0).to_numpy()
    departments, totals, labels, distances = map(np.array, zip(*sorted(assignments)))
    centroid_distances = {
        label: ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }

    assert list(departments) == list(count_matrix.index)
    assert list(totals) == list(count_matrix.sum(axis=1))
    assert len(centroid_distances) <= 8
    assert all(
        label == departments[labels == label].min() for label in centroid_distances
    )
    assert distances == pytest.approx(
        [centroid_distances[label][i] for i, label in enumerate(labels)], abs=1e-12
    )
    assert (distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-8).all()
    return distances.sum() / max(((profiles - profiles.mean(axis=0)) ** 2).sum(), 1e-12)


def test_department_clusters_are_converged_compact_and_deterministic(spark, extract):
    hires = extract.stored(HIRES)

    assignments = rows(models.cluster_departments(spark, extract.path))

    assert assert_stable_groups(hires, assignments) < 0.65
    repartitioned_assignments = rows(cluster_departments(hires.repartition(5)))
    assert sorted(row[:3] for row in repartitioned_assignments) == sorted(
        row[:3] for row in assignments
    )


@pytest.mark.parametrize(
    "jobs_per_department", [[[1]], [[1, 2]] * 3, [[1], [1, 1], [2], [2, 2, 2, 3]]]
)
def test_clustering_handles_few_or_identical_departments(spark, jobs_per_department):
    pairs = [
        (department_id, job_id)
        for department_id, jobs in enumerate(jobs_per_department, -1)
        for job_id in jobs
    ]
    hires = frame(spark, HIRES, [make_hire(1, "2021-01-01", *pair) for pair in pairs])

    assert_stable_groups(hires, rows(cluster_departments(hires)))


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, extract):
    hires = extract.stored(HIRES)
    counts = Counter(
        rows(hires.selectExpr("department_id", "year(hired_at)", "quarter(hired_at)"))
    )

    result = sorted(rows(models.forecast_quarterly_hires(spark, extract.path)))

    departments = sorted(
        {department for department, year, _ in counts if 2018 <= year <= 2021}
    )
    assert [(d, q, actual, prior_year) for d, q, _, actual, prior_year in result] == [
        (d, q, counts[d, 2022, q], counts[d, 2021, q])
        for d in departments
        for q in (1, 2, 3, 4)
    ]
    _, _, forecast, actual, prior_year = map(np.array, zip(*result))
    assert (forecast >= 0).all()
    assert abs(forecast - actual).sum() < 0.85 * abs(prior_year - actual).sum()
    training_only_forecast = forecast_quarterly_hires(
        hires.where("year(hired_at) BETWEEN 2018 AND 2021").repartition(3)
    )
    assert [row[2] for row in sorted(rows(training_only_forecast))] == list(forecast)


def test_forecast_ignores_spikes_and_tracks_new_and_closed_departments(spark):
    def make_steady_hires(department_id, years, months=range(1, 13)):
        dates = [
            f"{year}-{month:02d}-{day}"
            for year in years
            for month in months
            for day in range(10, 20)
        ]
        return [make_hire(1, date, department_id) for date in dates]

    hires = (
        make_steady_hires(1, range(2018, 2022)) + [make_hire(1, "2021-02-02", 1)] * 500
    )
    hires += (
        make_steady_hires(2, range(2018, 2021))
        + make_steady_hires(3, [2021], range(7, 13))
        + make_steady_hires(4, [2017, 2022])
    )

    result = rows(forecast_quarterly_hires(frame(spark, HIRES, hires)))

    assert len(result) == 12
    for department_id, _, forecast, _, _ in result:
        assert forecast == pytest.approx({1: 30, 2: 0, 3: 30}[department_id], abs=1)


def test_forecast_is_independent_of_day_of_month(extract):
    hires = extract.stored(HIRES)
    month_start_hires = hires.selectExpr(
        "department_id",
        "CAST(trunc(date(hired_at), 'MONTH') AS timestamp_ntz) AS hired_at",
    )

    assert sorted(rows(forecast_quarterly_hires(month_start_hires))) == sorted(
        rows(forecast_quarterly_hires(hires))
    )


@pytest.mark.parametrize(
    ("months", "expected"),
    [(range(1, 13), [300] * 4), ([9], [0, 0, 100, 0]), ([2], [100, 0, 0, 0])],
)
def test_forecast_preserves_recurring_hiring_patterns(spark, months, expected):
    hires = [
        make_hire(1, f"{year}-{month:02d}-01")
        for year in range(2018, 2022)
        for month in months
    ] * 100

    result = sorted(rows(forecast_quarterly_hires(frame(spark, HIRES, hires))))

    assert [row[2] for row in result] == pytest.approx(expected, abs=1)


def test_suggestions_beat_majority_class_baseline_on_corrected_records(spark, extract):
    accepted = select_accepted(validate_records(extract.delivered(HIRES), HIRES), HIRES)
    labels = dict(
        row[2:]
        for row in sorted(
            rows(accepted.select("delivered_at", "record_id", "id", "department_id"))
        )
    )
    ((majority_class,), _), *_ = Counter(
        rows(extract.stored(HIRES).select("department_id"))
    ).most_common(1)

    result = [
        row
        for row in rows(models.suggest_missing_department(spark, extract.path))
        if row[1] in labels
    ]

    assert len(result) >= 200
    assert sum(row[3] == labels[row[1]] for row in result) >= 2 * sum(
        majority_class == labels[row[1]] for row in result
    )


def test_suggestions_are_accurate_and_calibrated_on_held_out_hires(extract):
    hires = extract.stored(HIRES)
    held_out = select_accepted(
        validate_records(extract.delivered(HIRES), HIRES), HIRES
    ).join(hires, "id", "left_anti")
    labels = dict(rows(held_out.select("record_id", "department_id")))

    result = rows(suggest_departments(hires, held_out.drop("department_id")))

    assert len(result) == len(labels)
    accuracy = np.mean(
        [labels[record_id] == suggested for record_id, _, _, suggested, _ in result]
    )
    assert accuracy > 2.5 * Counter(labels.values()).most_common(1)[0][1] / len(labels)
    assert np.mean([row[-1] for row in result]) == pytest.approx(accuracy, abs=0.05)


def test_suggestions_use_job_and_hire_date_and_handle_unseen_values(spark):
    training_hires = [make_hire(1, "2019-01-01", 10, 1)] * 6 + [
        make_hire(1, "2021-01-01", 20, 1)
    ] * 3
    training_hires += [make_hire(1, "2021-01-01", 30, 2)] * 4
    texts = [
        "1,Ana,2019-02-01,,1",
        "2,Ana,2021-02-01,NA,1",
        "3,Ana,2030-01-01,,2.0",
        "4,Ana,2021-02-01,,99",
        "5,Ana,2030-01-01,,99",
        "6,Ana,2021-02-01,x,1",
        "7,,2021-02-01,,1",
        "8,Ana,2021-02-30,,1",
        "9,Ana,2021-02-01,1,1",
    ]
    records = filter_missing_only_department(checked(spark, texts))

    result = sorted(
        rows(suggest_departments(frame(spark, HIRES, training_hires), records))
    )

    assert [(row[1], row[3]) for row in result] == [
        (1, 10),
        (2, 20),
        (3, 30),
        (4, 30),
        (5, 10),
    ]
    assert [row[4] for row in result[2:]] == pytest.approx([1, 4 / 7, 6 / 13])
    assert [
        row[3:] for row in rows(suggest_departments(frame(spark, HIRES, []), records))
    ] == [(None, None)] * 5
