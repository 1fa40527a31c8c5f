"""Tests for employee record linkage against a pure-Python union-find reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hireledger.operators import linkage
from hireledger.plans import integrity
from hireledger.scaling.joins import BROADCAST_LIMIT_CONF
from hireledger.sources.extract import Extract
from hireledger.tables import HIRES, Table
from tests.support import frame, make_hire, rows


def expected_person_clusters(hires: list[tuple]) -> list[tuple]:
    parent = {row[0]: row[0] for row in hires}

    def find_root(id):
        while parent[id] != id:
            parent[id] = id = parent[parent[id]]
        return id

    first_id_by_match_key = {}
    for id, name, hired_at, department_id, _ in hires:
        if normalized_name := " ".join(filter(None, name.split(" "))).lower():
            matched_id = first_id_by_match_key.setdefault(
                (normalized_name, hired_at.date(), department_id), id
            )
            low, high = sorted((find_root(id), find_root(matched_id)))
            parent[high] = low
    cluster_sizes = Counter(map(find_root, parent))
    return sorted((id, find_root(id), cluster_sizes[find_root(id)]) for id in parent)


def test_extract_clusters_match_union_find(spark, data_root):
    folder = str(data_root / "sf0.01")
    expected = expected_person_clusters(rows(Extract(spark, folder).stored(HIRES)))

    assert sorted(rows(integrity.link_employee_ids(spark, folder))) == expected
    assert max(size for _, _, size in expected) > 2


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_handles_name_variants_transitive_links_and_skewed_key(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_CONF, broadcast_bytes)
    rng = random.Random(1)
    names = ["Ana Bo", " ANA   bo ", "Ana\tBo", "Ana\xa0Bo", "", "  "]
    names += ["Ána Bo", "ÁNA BO", "Ána Bo", "ΟΔΟΣ", "οδος", "İ"]
    timestamps = [
        f"2021-01-{day} {hour}:00" for day in range(10, 29) for hour in (10, 23)
    ]
    hires = [
        make_hire(
            rng.randrange(-300, 300),
            rng.choice(timestamps),
            n // 150,
            1,
            rng.choice(names),
        )
        for n in range(900)
    ]
    hires += [make_hire(1000 + n, name="Test Person") for n in range(60_000)] + [
        make_hire(2**63 - 1, name="test person")
    ] * 3

    assert sorted(
        rows(linkage.link_employee_ids(frame(spark, HIRES, hires)))
    ) == expected_person_clusters(hires)


def test_long_chains_converge_quickly_for_any_id_order(spark, monkeypatch):
    length = 2048
    ascending = list(range(length))
    zigzag = [n // 2 if n & 1 else length - 1 - n // 2 for n in ascending]
    chains = [
        ascending,
        zigzag,
        random.Random(1).sample(ascending, length),
        [int(f"{n:011b}"[::-1], 2) for n in ascending],
    ]
    edges = [
        (a + k * length, b + k * length)
        for k, chain in enumerate(chains)
        for a, b in zip(chain, chain[1:])
    ]
    checkpoint_calls = []
    checkpoint = linkage.checkpoint
    monkeypatch.setattr(
        linkage,
        "checkpoint",
        lambda *args, **kwargs: checkpoint_calls.append(1)
        or checkpoint(*args, **kwargs),
    )

    components = linkage.find_connected_components(
        frame(spark, Table.of("links", high="bigint", low="bigint"), edges)
    )

    assert sorted(rows(components.frame.select("high", "low"))) == [
        (k * length + n, k * length)
        for k in range(len(chains))
        for n in range(1, length)
    ]
    assert len(checkpoint_calls) <= 22
