"""Resumable medallion pipeline: files to bronze, then silver, then the calendar and long fact.

Each stage reads the previous stage's persisted output. A stage is marked finished only after all
its tables are committed, so restarting a run repeats at most the interrupted stage.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outturn.plans.bronze import ingest_folder
from outturn.plans.long_fact import build_long_fact, build_month_calendar
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_budget, clean_expenses, store_layer
from outturn.quality.reconcile import compare_key_coverage
from outturn.session import run_concurrently
from outturn.storage.files import SharedPath
from outturn.storage.publishing import ParquetLayer

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "model")


@dataclass(frozen=True)
class MedallionRun:
    """A pipeline run that loads `landing_dir` into the layers in `out_dir`.

    Reuse a `run_id` to resume an interrupted run, or use a new one to reprocess the directory.
    """

    spark: SparkSession
    landing_dir: str
    out_dir: str
    projects: ProjectRegistry
    rates: DataFrame
    run_id: str

    def table(self, name: str) -> ParquetLayer:
        """Return an output table of this run, such as 'silver_budget' or 'fact_analysis'."""
        return ParquetLayer(self.spark, f"{self.out_dir}/{name}")

    def run(self, through: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including `through`, and return their names."""
        stage_funcs = {
            "bronze": self._bronze,
            "silver": self._silver,
            "model": self._model,
        }
        executed_stages = []
        for stage in STAGES[: STAGES.index(through) + 1]:
            marker = SharedPath(
                self.spark, f"{self.out_dir}/runs/{self.run_id}/{stage}.finished"
            )
            if marker.exists():
                log.info("run %s: %s was already finished", self.run_id, stage)
                continue
            stage_funcs[stage]()
            marker.create_text("")
            executed_stages.append(stage)
        return executed_stages

    def _bronze(self) -> None:
        ingest_folder(self.spark, self.landing_dir, self.projects).store(self.out_dir)

    def _silver(self) -> None:
        budget_df = clean_budget(self.table("bronze_budget").read(), self.projects)
        expenses_df = clean_expenses(
            self.table("bronze_expenses").read(), self.projects, self.rates
        )
        run_concurrently(
            self.spark,
            [
                lambda: store_layer(budget_df, self.table("silver_budget")),
                lambda: store_layer(expenses_df, self.table("silver_expenses")),
            ],
        )

    def _model(self) -> None:
        budget_df = self.table("silver_budget").read()
        expenses_df = self.table("silver_expenses").read()
        calendar_df = build_month_calendar(budget_df, expenses_df)
        fact_df = build_long_fact(budget_df, expenses_df)
        run_concurrently(
            self.spark,
            [
                lambda: _report_project_coverage(budget_df, expenses_df),
                lambda: self.table("dim_month_calendar").replace(
                    calendar_df, skip_if_empty=True
                ),
                lambda: self.table("fact_analysis").replace(
                    fact_df, skip_if_empty=True
                ),
            ],
        )


def publish_from_parquet(
    spark: SparkSession,
    budget_path: str,
    expenses_path: str,
    out_dir: str,
    projects: ProjectRegistry,
    rates: DataFrame,
) -> dict[str, str]:
    """Read raw rows from Parquet written by any tool and publish the downstream layers.

    Overwrites both silver tables, the month calendar and the long fact table, even with empty
    results. A missing column fails before anything is written. Returns the four output paths.
    """
    table_names = (
        "silver_budget",
        "silver_expenses",
        "dim_month_calendar",
        "fact_analysis",
    )
    layers = {name: ParquetLayer(spark, f"{out_dir}/{name}") for name in table_names}
    budget_df, expenses_df = (
        ParquetLayer(spark, path).read() for path in (budget_path, expenses_path)
    )
    cleaned_dfs = {
        "silver_budget": clean_budget(budget_df, projects),
        "silver_expenses": clean_expenses(expenses_df, projects, rates),
    }
    writes = [
        partial(store_layer, df, layers[name]) for name, df in cleaned_dfs.items()
    ]
    silver_dfs = run_concurrently(spark, writes)
    model_dfs = {
        "dim_month_calendar": build_month_calendar(*silver_dfs),
        "fact_analysis": build_long_fact(*silver_dfs),
    }
    run_concurrently(
        spark, [partial(layers[name].replace, df) for name, df in model_dfs.items()]
    )
    return {name: layer.path for name, layer in layers.items()}


def _report_project_coverage(budget: DataFrame, expenses: DataFrame) -> None:
    coverage_df = compare_key_coverage(budget, expenses, ["project_id"])
    counts = coverage_df.selectExpr(
        "count_if(NOT in_expenses)", "count_if(NOT in_budget)"
    ).first()
    if any(counts):
        log.warning(
            "%d project(s) have only a budget and %d have only expenses", *counts
        )
    else:
        log.info("budgets and expenses cover the same projects")
