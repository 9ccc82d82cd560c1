"""Alias table maintenance: find IDs that need an alias and aliases that do not resolve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from outturn.functions.text import normalize_id, replace_lookalike_letters
from outturn.operators.graphs import follow_links
from outturn.operators.joins import lookup_join, null_safe_join, spread_join
from outturn.operators.near_match import with_edit_keys
from outturn.operators.sizing import measured
from outturn.plans.projects import ProjectRegistry
from outturn.storage.scratch import materialize


def suggest_aliases(source_df: DataFrame, projects: ProjectRegistry) -> DataFrame:
    """Return all registered IDs within edit distance 1 of each unknown `project_id` in `source_df`.

    Case and surrounding spaces are ignored. `look_alike` flags the most likely candidates, which
    differ only by O/0 or I/1. An ID with no match gets one row with a null `candidate_id`.
    """
    id_counts_df = source_df.groupBy("project_id").agg(expr("count(*) AS row_count"))
    unknown_df = measured(
        projects.resolve(id_counts_df, keep_unknown=True)
        .filter("canonical_id IS NULL")
        .selectExpr("project_id AS unknown_id", "row_count")
        .withColumn("typed", normalize_id("unknown_id"))
    )
    registered_df = projects.registry.select(
        expr("project_id AS candidate_id"), normalize_id("project_id").alias("meant")
    )
    fuzzy_matches_df = spread_join(
        with_edit_keys(unknown_df, "typed"),
        with_edit_keys(registered_df, "meant"),
        ["edit_key"],
    )
    is_lookalike = replace_lookalike_letters("typed") == replace_lookalike_letters(
        "meant"
    )
    pairs_df = fuzzy_matches_df.select(
        "unknown_id", "candidate_id", is_lookalike.alias("look_alike")
    )
    candidates_df = pairs_df.distinct()
    return null_safe_join(unknown_df, candidates_df, ["unknown_id"], "left").selectExpr(
        "unknown_id", "candidate_id", "look_alike IS TRUE AS look_alike", "row_count"
    )


def resolve_alias_chains(projects: ProjectRegistry) -> DataFrame:
    """Resolve each alias transitively to its `final_id`.

    `status` is 'resolved' at the first registered ID, 'dead_end' at an ID that is neither
    registered nor an alias, and 'cycle' if the chain never terminates. Cleaning follows only one
    hop, so a resolved multi-hop alias should be updated to point directly to its final ID.
    """
    registered_df = projects.registry.selectExpr(
        "project_id AS reached", "true AS is_registered"
    )
    aliased_df = projects.aliases.selectExpr(
        "alias_id AS reached", "true AS is_renamed"
    )
    edges_df = projects.aliases.selectExpr("alias_id AS start", "project_id AS reached")
    labeled_edges_df = lookup_join(
        lookup_join(edges_df, registered_df, ["reached"]), aliased_df, ["reached"]
    ).selectExpr(
        "start",
        "reached",
        "CASE WHEN is_registered THEN 'resolved' WHEN is_renamed IS NULL THEN 'dead_end' END"
        " AS outcome",
    )
    return follow_links(labeled_edges_df).selectExpr(
        "start AS alias_id",
        "coalesce(outcome, 'cycle') AS status",
        "nvl2(outcome, reached, NULL) AS final_id",
        "int(nvl2(outcome, hops, NULL)) AS hops",
    )


def with_inferred_aliases(
    projects: ProjectRegistry, unknown_df: DataFrame
) -> ProjectRegistry:
    """Return a copy of `projects` with an alias for each unambiguous `project_id` in `unknown_df`.

    The target is the end of the ID's alias chain if registered, otherwise its unique look-alike.
    """
    ids_df = materialize(unknown_df.select("project_id").distinct(), "unknown")
    resolved_df = (
        resolve_alias_chains(projects)
        .filter("status = 'resolved'")
        .select("alias_id", "final_id")
    )
    lookalikes_df = (
        suggest_aliases(ids_df, projects)
        .filter("look_alike")
        .groupBy(col("unknown_id").alias("alias_id"))
        .agg(expr("if(count(*) = 1, max(candidate_id), NULL) AS candidate_id"))
    )
    inferred_df = ids_df.selectExpr("project_id AS alias_id")
    for matches_df in (resolved_df, lookalikes_df):
        inferred_df = inferred_df.join(matches_df, "alias_id", "left")
    inferred_df = inferred_df.selectExpr(
        "alias_id", "nvl(final_id, candidate_id) AS project_id"
    ).dropna()
    inferred_df = materialize(inferred_df, "repairs")
    unchanged_df = lookup_join(projects.aliases, inferred_df, ["alias_id"], "left_anti")
    return ProjectRegistry(projects.registry, unchanged_df.unionByName(inferred_df))
