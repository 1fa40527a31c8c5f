"""Record linkage for employee ids that refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireledger.functions.sql import exprs
from hireledger.functions.text import normalize_name
from hireledger.scaling.checkpoints import Checkpoint, checkpoint
from hireledger.scaling.joins import lookup_join

_MATCH_COLUMNS = ["department_id", "hire_date", "plain_name"]


def link_employee_ids(hires: DataFrame) -> DataFrame:
    """Return one row per id with its ``person_id`` (the smallest id in its group) and ``group_size``.

    Two ids are linked if they share a department, hire date and name, ignoring case and spacing.
    Groups are the connected components of these links. Each id is linked only to the smallest id
    with the same match key, so a key shared by n ids produces n edges rather than all pairs.
    """
    normalized = hires.selectExpr(
        "id",
        "department_id",
        "CAST(hired_at AS date) AS hire_date",
        f"{normalize_name('name')} AS plain_name",
    )
    shared_keys = checkpoint(
        normalized.groupBy(*_MATCH_COLUMNS)
        .agg(*exprs("min(id) AS low", "max(id) AS greatest_id"))
        .filter("low < greatest_id AND plain_name <> ''")
        .drop("greatest_id")
    )
    edges = lookup_join(
        normalized, shared_keys.frame, _MATCH_COLUMNS, size=shared_keys.size
    ).selectExpr("id AS high", "low")
    components = find_connected_components(edges)

    members = components.frame.selectExpr("high AS id", "low AS person_id")
    group_sizes = members.groupBy("person_id").agg(*exprs("count(*) + 1 AS group_size"))
    linked_ids = lookup_join(
        members, group_sizes, "person_id", size=components.size
    ).unionByName(group_sizes.selectExpr("*", "person_id AS id"))
    return (
        hires.selectExpr("id")
        .distinct()
        .join(linked_ids, "id", "left")
        .selectExpr(
            "id",
            "coalesce(person_id, id) AS person_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def find_connected_components(edges: DataFrame) -> Checkpoint:
    """Rewrite edges (``high``, ``low``) until each id points to the smallest id in its component.

    Each iteration sets every id's parent to its smallest neighbour, shortcuts the parent edge to the
    grandparent, and moves its other edges to the parents of both endpoints. This preserves connectivity
    and flattens a chain of n ids in about log n iterations (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). The smallest id in a component has no row of its own.
    """
    current = checkpoint(_normalize_edges(edges).distinct())
    while True:
        parents = current.frame.groupBy("high").agg(*exprs("min(low) AS parent"))
        with_parent = lookup_join(current.frame, parents, "high", size=current.size)
        with_both_parents = lookup_join(
            with_parent,
            parents.selectExpr("high AS low", "parent AS low_parent"),
            "low",
            "left",
            current.size,
        )
        rewritten_edges = with_both_parents.selectExpr(
            "if(low = parent, high, parent) AS high",
            "coalesce(low_parent, low) AS low",
            "low <> parent OR low_parent IS NOT NULL AS moved",
        )
        updated = checkpoint(
            _normalize_edges(rewritten_edges, "moved")
            .groupBy("high", "low")
            .agg(*exprs("bool_or(moved) AS moved")),
            moves="count_if(moved)",
        )
        current.folder.remove()
        if updated.aggregates["moves"] == 0 and updated.rows == current.rows:
            return updated
        current = updated


def _normalize_edges(edges: DataFrame, *kept: str) -> DataFrame:
    return edges.filter("high <> low").selectExpr(
        "greatest(high, low) AS high", "least(high, low) AS low", *kept
    )
