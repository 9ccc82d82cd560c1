"""Detect label spelling variants, which split dimension values and break budget joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from outturn.functions.text import normalize_label
from outturn.operators.graphs import with_components
from outturn.operators.joins import lookup_join
from outturn.operators.near_match import with_edit_keys
from outturn.operators.sizing import measured
from outturn.storage.scratch import materialize


def cluster_spelling_variants(
    df: DataFrame, label_column: str, min_length: int = 5
) -> DataFrame:
    """Return each distinct label with its cluster's size and most frequent spelling.

    That spelling is returned as `suggested_<label_column>`. Clusters are connected components of
    labels within one edit of each other after normalizing case and whitespace. Labels shorter
    than `min_length` must match exactly after normalization, since one edit to a short label is
    more likely a different word than a typo.
    """
    label_counts = (
        df.filter(f"{label_column} IS NOT NULL")
        .groupBy(label_column)
        .agg(expr("count(*) AS row_count"))
    )
    spellings = materialize(
        label_counts.withColumns(
            {
                "form": normalize_label(label_column),
                "spelling_id": monotonically_increasing_id(),
            }
        ),
        "spellings",
    )
    normalized_forms = measured(
        spellings.groupBy("form").agg(
            expr("min(spelling_id) AS node"), expr("sum(row_count) AS uses")
        )
    )
    # Forms sharing an edit key all match, so an edge from each to the most frequent one gives the
    # same components as all pairs would. A key has at most one form per character of the alphabet.
    keyed_df = with_edit_keys(
        normalized_forms.filter(f"length(form) >= {min_length}"), "form"
    )
    most_frequent = F.max(struct("uses", "node")).over(Window.partitionBy("edit_key"))
    edges = keyed_df.select(expr("node AS a"), most_frequent["node"].alias("b"))
    clustered_df = materialize(
        with_components(lookup_join(spellings, normalized_forms, ["form"]), edges),
        "groups",
    )
    clusters = clustered_df.groupBy("component").agg(
        expr(
            f"min_by({label_column}, struct(-row_count, {label_column})) AS suggested_{label_column}"
        ),
        expr("count(*) AS group_size"),
    )
    return lookup_join(clustered_df, clusters, ["component"]).select(
        label_column, "row_count", f"suggested_{label_column}", "group_size"
    )
