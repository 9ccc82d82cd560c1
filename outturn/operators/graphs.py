"""Connected components and link chain resolution in O(log n) iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from outturn.operators.joins import lookup_join
from outturn.operators.sizing import measured
from outturn.storage.scratch import materialize


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` ID that two rows share if and only if their `node`s are connected.

    `edges` is undirected, with bigint columns `a` and `b`. Each iteration contracts every node into
    the lowest-hash node among itself and its neighbours, then drops self-loops. Reseeding the hash
    each iteration shrinks any graph, including long paths, by a constant factor on average
    (Boegeholz, Brand and Todor, "In-database connected component analysis"). On alternate
    iterations, leaf nodes merge into their only neighbour instead, contracting a star in one step.
    """
    labelled = nodes.withColumn("component", col("node"))
    for seed in count():
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct(), "edges")
        if edges.isEmpty():
            return labelled
        target = f"min_by(neighbour, xxhash64({seed}, neighbour))"
        if seed % 2 == 0:
            exclude_self = "FILTER (WHERE neighbour != merged)"
            target = f"if(count(*) {exclude_self} = 1, min(neighbour) {exclude_self}, {target})"
        merges = measured(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (merged, neighbour)")
            .groupBy("merged")
            .agg(expr(f"{target} AS survivor"))
        )
        labelled = _apply_merges(labelled, "component", merges)
        edges = _apply_merges(_apply_merges(edges, "a", merges), "b", merges)


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve each `start` to its terminal node by pointer jumping, and add the number of `hops`.

    `links` has one row per `start`, with the `reached` node and an `outcome`. The outcome is null
    if the path continues, in which case `reached` must also appear as a `start`. Paths returned
    with a null outcome lead into a cycle. Each iteration doubles the distance covered.
    """
    paths = materialize(links.withColumn("hops", expr("1L")), "walks")
    unresolved_count = paths.filter("outcome IS NULL").count()
    previous_count = None
    # Each iteration resolves at least the shortest resolvable path, so stop once progress stalls.
    while unresolved_count not in (0, previous_count):
        next_hops = paths.selectExpr(
            "start AS reached", "struct(reached, outcome, hops) AS onward"
        )
        extended = lookup_join(
            paths.filter("outcome IS NULL"), next_hops, ["reached"]
        ).selectExpr(
            "start", "onward.reached", "onward.outcome", "hops + onward.hops AS hops"
        )
        paths = materialize(
            paths.filter("outcome IS NOT NULL").unionByName(extended), "walks"
        )
        unresolved_count, previous_count = (
            paths.filter("outcome IS NULL").count(),
            unresolved_count,
        )
    return paths


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup_join(df, merges.withColumnRenamed("merged", column), [column])
    return joined.withColumn(column, expr(f"coalesce(survivor, {column})")).drop(
        "survivor"
    )
