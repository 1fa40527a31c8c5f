"""K-means clustering of departments by the mix of jobs they hire for.

A department's profile holds each job's share of its hires. Mistyped job ids make the job cardinality
unbounded, so profiles and centroids are stored as sparse tables rather than vectors. MLlib computes
initial clusters from low-dimensional sketches of the profiles. Lloyd's algorithm then refines the
assignments on the full profiles until convergence.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hireledger.functions.sql import exprs
from hireledger.scaling.checkpoints import Checkpoint, checkpoint
from hireledger.scaling.joins import lookup_join
from hireledger.scaling.measures import fixed_width_bytes
from hireledger.scaling.parallel import map_concurrently

_SKETCH_WIDTH = 128
_NUM_KMEANS_RUNS = 3
_PROFILE_ROWS_PER_TASK = 1_000_000

# Reassign a department only if the improvement exceeds floating-point noise, to guarantee convergence.
_MIN_IMPROVEMENT = 1e-9


def cluster_departments(
    hires: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return one row per department id with its ``hires``, ``peer_group`` and ``distance``.

    Each cluster is labelled with its smallest department id. ``distance`` is the squared Euclidean
    distance to the centroid, which is the cluster's unweighted mean profile.
    """
    counts = checkpoint(
        hires.groupBy("department_id", "job_id").agg(*exprs("count(*) AS n"))
    )
    assignments = _initialize_clusters(counts, num_clusters, seed)
    while assignments.aggregates["moves"]:
        previous, assignments = assignments, _checkpoint_assignments(
            _assign_to_nearest_centroid(counts, assignments, num_clusters), num_clusters
        )
        previous.folder.remove()
    counts.folder.remove()
    labels = ", ".join(
        f"{assignments.aggregates[f'smallest_{cluster}'] or 0}L"
        for cluster in range(num_clusters)
    )
    return assignments.frame.selectExpr(
        "department_id", "hires", f"array({labels})[group_no] AS peer_group", "distance"
    )


def _checkpoint_assignments(assignments: DataFrame, num_clusters: int) -> Checkpoint:
    return checkpoint(
        assignments,
        moves="count_if(moved)",
        **{
            f"size_{cluster}": f"count_if(group_no = {cluster})"
            for cluster in range(num_clusters)
        },
        **{
            f"smallest_{cluster}": f"min(if(group_no = {cluster}, department_id, NULL))"
            for cluster in range(num_clusters)
        },
    )


def _initialize_clusters(
    counts: Checkpoint, num_clusters: int, seed: int
) -> Checkpoint:
    """Return assignments from the best of several k-means runs on the sketches, all flagged as ``moved``."""
    # MLlib samples per partition, so a seed only gives reproducible clusters with the same partitioning and order.
    num_partitions = 2 + counts.rows // _PROFILE_ROWS_PER_TASK
    sketches = (
        _build_sketches(counts.frame)
        .repartition(num_partitions, "department_id")
        .sortWithinPartitions("department_id")
    )
    sketches.persist()
    try:
        # MLlib fails unless it starts from k distinct centroids; k initialization steps are sure to find them.
        k = min(num_clusters, sketches.select("sketch").distinct().count())
        if k > 1:
            models = map_concurrently(
                sketches.sparkSession,
                lambda run: KMeans(k=k, initSteps=k, seed=seed + run).fit(sketches),
                range(_NUM_KMEANS_RUNS),
            )
            predictions = min(
                models, key=lambda model: model.summary.trainingCost
            ).transform(sketches)
        else:
            predictions = sketches.selectExpr("*", "0 AS prediction")
        columns = [
            "department_id",
            "hires",
            "prediction AS group_no",
            "true AS moved",
            "0D AS distance",
        ]
        return _checkpoint_assignments(predictions.selectExpr(*columns), num_clusters)
    finally:
        sketches.unpersist()


def _build_sketches(counts: DataFrame) -> DataFrame:
    """Build fixed-width, L2-normalized sketches using signed feature hashing, which roughly preserves angles.

    Without normalization, the concentrated profiles of tiny departments would each get their own centroid.
    """
    sign = "if(xxhash64(job_id) < 0, -1, 1)"
    buckets = counts.groupBy(
        *exprs("department_id", f"pmod(hash(job_id), {_SKETCH_WIDTH}) AS cell")
    ).agg(*exprs("sum(n) AS n", f"double(sum(n * {sign})) AS amount"))
    normalized_value = (
        "coalesce(rint(1e6 * try_divide(amounts[cell], length)) / 1e6, 0)"
    )
    return (
        buckets.groupBy("department_id")
        .agg(
            *exprs(
                "sum(n) AS hires",
                "sqrt(sum(amount * amount)) AS length",
                "map_from_entries(collect_list(struct(cell, amount))) AS amounts",
            )
        )
        .selectExpr(
            "department_id",
            "hires",
            f"transform(sequence(0, {_SKETCH_WIDTH - 1}), cell -> {normalized_value}) AS sketch",
        )
        .withColumn("features", array_to_vector(col("sketch")))
    )


def _assign_to_nearest_centroid(
    counts: Checkpoint, assignments: Checkpoint, num_clusters: int
) -> DataFrame:
    """Run one iteration of Lloyd's algorithm. ``distance`` is measured to the centroid before reassignment."""
    sizes = {
        cluster: size
        for cluster in range(num_clusters)
        if (size := assignments.aggregates[f"size_{cluster}"])
    }
    shares = lookup_join(
        counts.frame, assignments.frame, "department_id", size=assignments.size
    ).selectExpr("department_id", "hires", "group_no", "job_id", "n / hires AS share")
    centroids = shares.groupBy("job_id").agg(
        *exprs(
            *(
                f"sum(if(group_no = {cluster}, share, 0)) / {size} AS centre_{cluster}"
                for cluster, size in sizes.items()
            )
        )
    )
    # |x - c|^2 = |c|^2 + sum of x * (x - 2c), and the sum only needs the jobs where x is nonzero.
    squared_norms = centroids.selectExpr(
        f"array({', '.join(f'sum(pow(centre_{cluster}, 2))' for cluster in sizes)})"
    ).scalar()
    partial_distances = ", ".join(
        f"sum(share * (share - 2 * centre_{cluster}))" for cluster in sizes
    )
    cluster_ids = f"array({', '.join(map(str, sizes))})"
    return (
        lookup_join(
            shares,
            centroids,
            "job_id",
            size=fixed_width_bytes(counts.rows, 1 + len(sizes)),
        )
        .groupBy("department_id", "hires", "group_no")
        .agg(*exprs(f"array({partial_distances}) AS overlaps"))
        .withColumn("lengths", squared_norms)
        .selectExpr(
            "*",
            "zip_with(lengths, overlaps, (a, b) -> greatest(a + b, 0)) AS distances",
        )
        .selectExpr(
            "*",
            f"element_at(distances, int(array_position({cluster_ids}, group_no))) AS distance",
            f"element_at({cluster_ids}, int(array_position(distances, array_min(distances)))) AS nearest",
        )
        .selectExpr(
            "*", f"distance - array_min(distances) > {_MIN_IMPROVEMENT} AS moved"
        )
        .selectExpr(
            "department_id",
            "hires",
            "if(moved, nearest, group_no) AS group_no",
            "moved",
            "distance",
        )
    )
