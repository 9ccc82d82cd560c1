"""Cluster projects into peer groups by their distribution of spending across departments.

Misspellings make department cardinality unbounded, so profiles and centroids have no fixed
dimension. K-means therefore runs on sparse rows: centroids are a table joined on department, and
only a few statistics per centroid are collected. Seeds are sampled by hashing profiles, so the
result is independent of input size and partitioning.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from outturn.operators.joins import lookup_join
from outturn.storage.scratch import materialize, short_lived

_MAX_ITERATIONS = 100

# After this many iterations, only the lowest-cost run continues.
_TRIAL_ITERATIONS = 2

# Reassign a project only if its distance improves by more than this, to ignore rounding error.
_MIN_GAIN = 0.0005

_PROJECT_COLUMNS = ("project_id", "country", "profile_id")


class _KMeansRun(NamedTuple):
    """State of one k-means run: the seed profile ID and project count of each cluster."""

    seeds: list[int]
    sizes: list[int]


def department_shares(expenses: DataFrame) -> DataFrame:
    """Return each department's `share` of its project's positive amounts.

    Shares are ratios, so no currency conversion is needed.
    """
    amounts = materialize(
        expenses.groupBy("project_id", "country", "department")
        .agg(expr("sum(greatest(amount_local, 0)) AS amount"))
        .filter("amount > 0"),
        "amounts",
    )
    totals = amounts.groupBy("project_id").agg(expr("sum(amount) AS total"))
    # Round off floating-point error from summation order so that equal profiles match exactly.
    return lookup_join(amounts, totals, ["project_id"]).selectExpr(
        "project_id", "country", "department", "bround(amount / total, 12) AS share"
    )


def cluster_projects(expenses: DataFrame, k: int = 4, num_runs: int = 6) -> DataFrame:
    """Run k-means on department shares; return each project's `cluster_id` and centroid `distance`.

    K-means finds only a local optimum, so several runs share the first passes and the lowest-cost
    run is kept. With fewer than `k` distinct profiles, each profile gets its own cluster.
    """
    with short_lived(expenses.sparkSession):
        profiles = (
            department_shares(expenses)
            .groupBy("project_id", "country")
            .agg(expr("sort_array(collect_list(struct(department, share))) AS profile"))
            .withColumn("profile_id", expr("xxhash64(to_json(profile))"))
        )
        projects = materialize(profiles, "profiles")
        if projects.isEmpty():
            clustered = projects.selectExpr("*", "0 AS cluster_id", "0D AS distance")
        else:
            clustered = _run_kmeans(*_init_centroids(projects, k, num_runs))
        result = clustered.select("project_id", "country", "cluster_id", "distance")
        return materialize(result, "clusters", lasting=True)


def _init_centroids(
    projects: DataFrame, k: int, num_runs: int
) -> tuple[DataFrame, dict[int, _KMeansRun]]:
    """Choose seeds with k-means++, sampling unused profiles weighted by squared distance."""
    runs = {run_id: _KMeansRun([], []) for run_id in range(num_runs)}
    for step in range(k):
        priority_aggs = []
        for run_id, (seeds, _) in runs.items():
            uniform = f"(xxhash64(profile_id, {run_id}, {step}) / pow(2, 64) + 0.5)"
            weight = f"pow(array_min(distances_{run_id}), 2)" if seeds else "1"
            is_candidate = f"{_seed_index_sql(seeds)} IS NULL"
            priority = f"if({is_candidate}, {weight} / -ln({uniform}), NULL)"
            priority_aggs.append(expr(f"max({priority}) AS lot_{run_id}"))
        profiles = projects.groupBy("profile_id").agg(
            expr("count(*) AS size"), *priority_aggs
        )
        sample_exprs = [
            f"max(struct(lot_{run_id} AS lot, profile_id, size))" for run_id in runs
        ]
        samples = profiles.selectExpr(*sample_exprs).first()
        if samples[0].lot is None:
            break
        for (seeds, sizes), sample in zip(runs.values(), samples):
            seeds.append(sample.profile_id)
            sizes.append(sample.size)
        seed_cols = {
            f"cluster_{r}": expr(_seed_index_sql(s)) for r, (s, _) in runs.items()
        }
        projects = _with_distances(projects.withColumns(seed_cols), runs)
    return projects, runs


def _run_kmeans(projects: DataFrame, runs: dict[int, _KMeansRun]) -> DataFrame:
    """Assign projects to the nearest centroid and recompute the centroids until convergence."""
    best_run = min(runs)
    clusters = range(len(runs[best_run].seeds))
    for iteration in range(_MAX_ITERATIONS):
        assigned = projects.withColumns(
            {f"moved_{r}": expr(_nearest_cluster_sql(r)) for r in runs}
        )
        sizes, reassignments, costs = _collect_iteration_stats(assigned, runs)
        # Repopulate each empty cluster with its seed profile.
        while empty_clusters := [
            key for key in product(runs, clusters) if not sizes[key]
        ]:
            for run_id, cluster in empty_clusters:
                reseed_expr = f"if(profile_id = {runs[run_id].seeds[cluster]}L, {cluster}, moved_{run_id})"
                assigned = assigned.withColumn(f"moved_{run_id}", expr(reseed_expr))
            sizes, reassignments, costs = _collect_iteration_stats(assigned, runs)
        if iteration >= _TRIAL_ITERATIONS or not reassignments.total():
            best_run = min(runs, key=lambda run_id: round(costs[run_id], 6))
            runs = {best_run: runs[best_run]}
            if not reassignments[best_run]:
                break
        for run_id, (_, run_sizes) in runs.items():
            run_sizes[:] = [sizes[run_id, cluster] for cluster in clusters]
        reassigned = assigned.withColumns(
            {f"cluster_{r}": col(f"moved_{r}") for r in runs}
        )
        projects = _with_distances(reassigned, runs)
    output_exprs = (
        f"cluster_{best_run} AS cluster_id",
        f"distances_{best_run}[cluster_{best_run}] AS distance",
    )
    return projects.selectExpr("*", *output_exprs)


def _seed_index_sql(seeds: Sequence[int]) -> str:
    seed_literals = ", ".join(f"{seed}L" for seed in seeds) or "bigint(NULL)"
    return f"int(nullif(array_position(array({seed_literals}), profile_id), 0) - 1)"


def _nearest_cluster_sql(run_id: int) -> str:
    distances = f"distances_{run_id}"
    cluster = f"cluster_{run_id}"
    nearest = f"int(array_position({distances}, array_min({distances})) - 1)"
    gain = f"{distances}[{cluster}] - array_min({distances})"
    return f"if({gain} <= {_MIN_GAIN}, {cluster}, {nearest})"


def _collect_iteration_stats(
    assigned: DataFrame, runs: Mapping[int, _KMeansRun]
) -> tuple[Counter, Counter, Counter]:
    """Return each run's new cluster sizes, reassignment count and sum of squared distances."""
    stack_args = ", ".join(
        f"{r}, moved_{r}, moved_{r} IS DISTINCT FROM cluster_{r}, distances_{r}[moved_{r}]"
        for r in runs
    )
    totals = (
        assigned.selectExpr(
            f"stack({len(runs)}, {stack_args}) AS (start, cluster, moves, distance)"
        )
        .groupBy("start", "cluster")
        .agg(*map(expr, ("count(*)", "count_if(moves)", "sum(distance * distance)")))
    )
    sizes = Counter()
    reassignments = Counter()
    costs = Counter()
    for run_id, cluster, size, num_reassigned, cost in totals.collect():
        sizes[run_id, cluster] = size
        reassignments[run_id] += num_reassigned
        costs[run_id] += cost
    return sizes, reassignments, costs


def _with_distances(projects: DataFrame, runs: Mapping[int, _KMeansRun]) -> DataFrame:
    """Set `distances_<run_id>` to the project's Euclidean distance from each centroid."""
    cluster_cols = [f"cluster_{run_id}" for run_id in runs]
    sizes = {(r, j): size for r in runs for j, size in enumerate(runs[r].sizes)}
    shares = projects.selectExpr(*_PROJECT_COLUMNS, *cluster_cols, "inline(profile)")
    mean_exprs = [
        f"sum(if(cluster_{run_id} = {cluster}, share, 0)) / {size} AS c_{run_id}_{cluster}"
        for (run_id, cluster), size in sizes.items()
    ]
    centroids = materialize(
        shares.groupBy("department").agg(*map(expr, mean_exprs)), "centres"
    )
    sq_norms = centroids.selectExpr(
        *[f"sum(c_{r}_{j} * c_{r}_{j})" for r, j in sizes]
    ).first()
    # |x - c|^2 = |c|^2 + sum(x * (x - 2c)), summed over only the project's own departments.
    distances: dict[int, list[str]] = {run_id: [] for run_id in runs}
    for (run_id, cluster), sq_norm in zip(sizes, sq_norms):
        sparse_sum = f"sum(share * (share - 2 * c_{run_id}_{cluster}))"
        distances[run_id].append(
            f"rint(sqrt(greatest({sq_norm!r}D + {sparse_sum}, 0)) * 1e6) / 1e6"
        )
    agg_exprs = [
        f"array({', '.join(exprs)}) AS distances_{r}" for r, exprs in distances.items()
    ]
    distances_df = (
        lookup_join(shares, centroids, ["department"], "inner")
        .groupBy(*_PROJECT_COLUMNS, *cluster_cols)
        .agg(
            expr("collect_list(struct(department, share)) AS profile"),
            *map(expr, agg_exprs),
        )
    )
    return materialize(distances_df, "distances")
