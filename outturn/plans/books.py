"""Access to a directory of source tables, the layers derived from them, and the output location."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outturn import schemas
from outturn.operators.skew import sampled
from outturn.plans.bronze import SOURCE_KINDS, Delivery, ingest_folder
from outturn.plans.gold import join_budget_expenses
from outturn.plans.projects import ProjectRegistry
from outturn.plans.silver import clean_budget, clean_expenses, clean_local_expenses
from outturn.sources.archive import restore_folder
from outturn.sources.tables import read_table
from outturn.storage.publishing import ParquetLayer
from outturn.storage.scratch import new_scratch_path
from outturn.storage.stored_table import StoredTable


class Books:
    """Lazily loaded source tables, stored as `<name>.parquet` in `data_dir`.

    The cleaning methods accept source columns to pass through, such as `id`. See
    `ProjectRegistry` for `reused`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        reused: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._out_dir = out_dir
        self._reused = reused

    @cached_property
    def out_dir(self) -> str:
        """The output directory, defaulting to a scratch directory."""
        return str(self._out_dir or new_scratch_path(self.spark, "results"))

    @cached_property
    def landing_dir(self) -> str:
        """A scratch directory containing the files restored from `landing_files`."""
        scratch_dir = new_scratch_path(self.spark, "landing")
        restore_folder(self.landing_files, scratch_dir)
        return scratch_dir

    @cached_property
    def budget_rows(self) -> DataFrame:
        """Raw budget rows."""
        return self._read("budget_rows", schemas.BUDGET_ROWS)

    @cached_property
    def expense_rows(self) -> DataFrame:
        """Raw expense ledger rows."""
        return self._read("expense_rows", schemas.EXPENSE_ROWS)

    @cached_property
    def landing_files(self) -> DataFrame:
        """The archived landing directory, one row per file."""
        return self._read("landing_files", schemas.LANDING_FILES)

    @cached_property
    def rate_responses(self) -> DataFrame:
        """Saved responses from the exchange rate service."""
        return self._read("rate_responses", schemas.RATE_RESPONSES)

    @cached_property
    def pinned_rates(self) -> DataFrame:
        """Manually pinned exchange rates, one per currency for all dates, for reproducible runs."""
        return self._read("pinned_rates", schemas.PINNED_RATES)

    @cached_property
    def projects(self) -> ProjectRegistry:
        """The project registry and its aliases."""
        return ProjectRegistry(
            self._read("project_registry", schemas.PROJECT_REGISTRY),
            self._read("project_aliases", schemas.PROJECT_ALIASES),
            self._reused,
        )

    def validate(self) -> None:
        """Raise if the registry, aliases or pinned rates contain duplicate keys."""
        self.projects.validate()
        schemas.require_unique("pinned_rates", self.pinned_rates, "currency")

    def path(self, name: str) -> str:
        """Return the file or directory path of the source table `name`."""
        return f"{self.data_dir}/{name}.parquet"

    def layer(self, name: str) -> ParquetLayer:
        """Return the output layer `name`, which is fully overwritten on each run."""
        return ParquetLayer(self.spark, f"{self.out_dir}/{name}")

    def stored(self, name: str) -> StoredTable:
        """Return the output table `name`, which is loaded incrementally."""
        return StoredTable(self.spark, f"{self.out_dir}/{name}")

    def delivery(self, *kinds: str, counts_only: bool = False) -> Delivery:
        """Ingest the landing files of the given source kinds (both by default)."""
        return ingest_folder(
            self.spark,
            self.landing_dir,
            self.projects,
            kinds or SOURCE_KINDS,
            counts_only=counts_only,
        )

    def budget(self, *passthrough_cols: str) -> DataFrame:
        """Build the silver budget table."""
        return clean_budget(self.budget_rows, self.projects, passthrough_cols)

    def expenses(self, *passthrough_cols: str) -> DataFrame:
        """Build the silver expenses table, converted to EUR at the pinned rates."""
        return clean_expenses(
            self.expense_rows, self.projects, self.pinned_rates, passthrough_cols
        )

    def local_expenses(self, *passthrough_cols: str) -> DataFrame:
        """Build the silver expenses table in local currency, for jobs that do not need EUR."""
        return clean_local_expenses(self.expense_rows, self.projects, passthrough_cols)

    def silver(self) -> tuple[DataFrame, DataFrame]:
        """Build the silver budget and expenses tables."""
        return self.budget(), self.expenses()

    def gold(self, *passthrough_cols: str) -> DataFrame:
        """Build the gold table, a many-to-many join of budget and expenses on the budget line.

        Hot keys are detected from a sample of the raw rows, so only the sample is cleaned twice.
        """
        samples = (
            clean_budget(sampled(self.budget_rows), self.projects),
            clean_local_expenses(sampled(self.expense_rows), self.projects),
        )
        return join_budget_expenses(
            self.budget(*passthrough_cols), self.expenses(*passthrough_cols), samples
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)
