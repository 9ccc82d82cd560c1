"""Resolve input rows to canonical project IDs and enrich them with project attributes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from outturn.operators.joins import lookup_join
from outturn.operators.sizing import is_broadcastable
from outturn.rates.conversion import with_rate
from outturn.schemas import require_unique
from outturn.storage.scratch import materialize


@dataclass(frozen=True)
class ProjectRegistry:
    """The project registry and its aliases. Registry values override those in the source data.

    Aliases are resolved in a single hop, by exact ID match. Alias chains and likely typos are
    handled by the checks in `outturn.quality.aliases`, whose results are reviewed manually.

    Set `reused` for jobs that clean multiple loads: the two tables are then joined once and
    materialized, regardless of size.
    """

    registry: DataFrame
    aliases: DataFrame
    reused: bool = False

    def validate(self) -> None:
        """Raise an error on duplicate project IDs or alias IDs."""
        require_unique("project_registry", self.registry, "project_id")
        require_unique("project_aliases", self.aliases, "alias_id")

    def with_canonical_id(self, df: DataFrame) -> DataFrame:
        """Add `canonical_id`: the alias target if there is one, otherwise `project_id`."""
        joined_df = lookup_join(df, self._replacements, ["project_id"], hold_table=True)
        return joined_df.withColumn(
            "canonical_id", expr("coalesce(canonical_id, project_id)")
        )

    def resolve(
        self, df: DataFrame, keep_unknown: bool = False, rates: DataFrame | None = None
    ) -> DataFrame:
        """Add `canonical_id` and the registry's `country` and `original_currency`.

        Rows of unregistered projects are dropped unless `keep_unknown` is set, which keeps them
        with nulls in the added columns. `project_id` is unchanged. If `rates` is given, the
        currency's `rate` and `rate_status` are also added, joined per project rather than per row.
        """
        lookup_df = (
            self._spellings if rates is None else with_rate(self._spellings, rates)
        )
        override_cols = [name for name in lookup_df.columns if name != "project_id"]
        how = "left" if keep_unknown else "inner"
        return lookup_join(
            df.drop(*override_cols), lookup_df, ["project_id"], how, hold_table=True
        )

    @cached_property
    def _replacements(self) -> DataFrame:
        return self.aliases.selectExpr(
            "alias_id AS project_id", "project_id AS canonical_id"
        )

    @cached_property
    def _spellings(self) -> DataFrame:
        """Lookup of all IDs that resolve to a registered project, so input rows need one join."""
        projects_df = self.registry.selectExpr(
            "project_id AS canonical_id", "country", "currency AS original_currency"
        )
        identity_df = projects_df.selectExpr("canonical_id AS project_id", "*")
        unaliased_df = lookup_join(
            identity_df, self._replacements, ["project_id"], "left_anti"
        )
        aliased_df = lookup_join(
            self._replacements, projects_df, ["canonical_id"], "inner"
        )
        lookup_df = unaliased_df.unionByName(aliased_df)
        if is_broadcastable(lookup_df) and not self.reused:
            return lookup_df
        return materialize(lookup_df, "spellings", lasting=True)
