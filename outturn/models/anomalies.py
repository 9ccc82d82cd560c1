"""Anomaly scores for ledger rows, used to prioritize likely errors for review.

Four features of each row are discretized into classes and scored by how rare the class is within
the row's peer group: log2(most frequent class count / own class count). The most frequent class
scores 0, and a one-in-a-thousand class scores about 10. The scores share a unit, so they can be
summed, and the highest gives the main reason. No labelled data or tuning is needed.

The ledger is scanned twice, once to count and once to score. Counts are partially aggregated before
the shuffle. Scoring shuffles the ledger once for each count table that is too large to broadcast.
The two per-project tables are expected to be that large, so they are joined together first.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.fiscal import CLOSED_THROUGH, LATE_AFTER_DAYS
from outturn.functions.periods import days_after
from outturn.operators.joins import lookup_join
from outturn.operators.sizing import measured
from outturn.storage.scratch import materialize

# Feature name -> (columns that define the peer group, columns that define the class).
_FEATURES = {
    "amount": (["is_open"], ["sign", "doublings"]),
    "labels": (["country"], ["category", "department"]),
    "currency": (["project_id"], ["stated_currency"]),
    "arrival": (["is_open"], ["delay_class"]),
}

# Amounts are binned by their log2 distance from the geometric mean of this group.
_AMOUNT_GROUP = ("project_id", "category")

# Join keys for the per-project statistics: typical magnitude and currency score.
_CURRENCY_GROUP = (*_AMOUNT_GROUP, "stated_currency")

_OUTPUT_COLUMNS = (
    "project_id",
    "id",
    "date",
    "department",
    "category",
    "amount_local",
    "amount_eur",
    "stated_currency",
    "received_at",
)


def score_entries(
    expenses: DataFrame, closed_through: date = CLOSED_THROUGH
) -> DataFrame:
    """Return silver expenses with per-feature scores, their sum `anomaly_score`, and `main_reason`.

    `expenses` must include `id`, `received_at` and the source's `stated_currency`.
    """
    features_df = _extract_features(expenses, closed_through)
    counts = _count_feature_classes(features_df)
    baselines = materialize(
        counts["amount"]
        .filter("magnitude IS NOT NULL")
        .groupBy(*_AMOUNT_GROUP)
        .agg(
            expr(
                "int(rint(sum(magnitude * class_rows) / sum(class_rows))) AS usual_magnitude"
            )
        ),
        "usual",
    )
    counts["amount"] = _with_relative_magnitude(
        lookup_join(counts["amount"], baselines, _AMOUNT_GROUP)
    )

    def with_score(df: DataFrame, feature: str) -> DataFrame:
        peer_cols, class_cols = _FEATURES[feature]
        rarity = _score_rarity(
            counts[feature], peer_cols, class_cols, f"{feature}_score"
        )
        return lookup_join(df, rarity, [*peer_cols, *class_cols])

    project_stats = lookup_join(
        counts["currency"].select(*_CURRENCY_GROUP), baselines, _AMOUNT_GROUP
    )
    scored = _with_relative_magnitude(
        lookup_join(
            features_df,
            measured(with_score(project_stats, "currency")),
            _CURRENCY_GROUP,
        )
    )
    for feature in ("amount", "labels", "arrival"):
        scored = with_score(scored, feature)
    score_cols = [f"{name}_score" for name in _FEATURES]
    structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS trait)" for name in _FEATURES
    )
    return scored.selectExpr(
        *_OUTPUT_COLUMNS,
        *score_cols,
        f"{' + '.join(score_cols)} AS anomaly_score",
        f"if(anomaly_score > 0, greatest({structs}).trait, NULL) AS main_reason",
    )


def _extract_features(expenses: DataFrame, closed_through: date) -> DataFrame:
    return expenses.withColumn("delay", days_after("date", "received_at")).selectExpr(
        *_OUTPUT_COLUMNS,
        "country",
        # Null amounts and early arrivals are expected in open months.
        f"(date > DATE '{closed_through}') IS TRUE AS is_open",
        "int(sign(amount_local)) AS sign",
        "int(rint(log2(abs(amount_local)))) AS magnitude",
        f"int(sign(delay) * floor(log2(1 + abs(delay) / {LATE_AFTER_DAYS}))) AS delay_class",
    )


def _count_feature_classes(df: DataFrame) -> dict[str, DataFrame]:
    """Compute `class_rows` for every feature in one pass. Amounts are counted by raw magnitude."""
    groupings = {
        name: [*peer_cols, *class_cols]
        for name, (peer_cols, class_cols) in _FEATURES.items()
    }
    groupings["amount"] = [*_AMOUNT_GROUP, "is_open", "sign", "magnitude"]
    groupings["currency"] = list(_CURRENCY_GROUP)
    columns = dict.fromkeys(
        name for grouping in groupings.values() for name in grouping
    )
    # The last column of each grouping set is unique to that set, so it identifies the feature.
    cases = [
        f"WHEN grouping({cols[-1]}) = 0 THEN '{name}'"
        for name, cols in groupings.items()
    ]
    counts = materialize(
        df.groupingSets(list(groupings.values()), *columns).agg(
            expr(f"CASE {' '.join(cases)} END AS trait"), expr("count(*) AS class_rows")
        ),
        "traits",
    )
    return {feature: counts.filter(f"trait = '{feature}'") for feature in groupings}


def _with_relative_magnitude(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "magnitude - usual_magnitude AS doublings")


def _score_rarity(
    counts: DataFrame, peer_cols: list[str], class_cols: list[str], score_col: str
) -> DataFrame:
    totals = measured(
        counts.groupBy(*peer_cols, *class_cols).agg(
            expr("sum(class_rows) AS class_rows")
        )
    )
    max_counts = measured(
        totals.groupBy(*peer_cols).agg(expr("max(class_rows) AS commonest_rows"))
    )
    return measured(
        lookup_join(totals, max_counts, peer_cols).selectExpr(
            *peer_cols, *class_cols, f"log2(commonest_rows / class_rows) AS {score_col}"
        )
    )
