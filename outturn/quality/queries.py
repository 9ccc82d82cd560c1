"""Data quality checks, each runnable on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from outturn.operators.rows import union_tables
from outturn.plans.books import Books
from outturn.plans.long_fact import build_long_fact
from outturn.plans.silver import clean_expenses
from outturn.quality import aliases, entries, periods, profile, reconcile, spellings
from outturn.quality.quarantine import (
    quarantine_rows,
    replay_quarantine,
    require_matching_row_counts,
)
from outturn.rates.responses import get_latest_quotes
from outturn.rates.routes import fill_missing_rates
from outturn.session import run_concurrently


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, missing values and exact cardinality of each silver and gold column."""
    return profile.profile_layers(*Books(spark, data_dir).silver())


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the long fact table, with expenses before budgets."""
    fact_df = build_long_fact(*Books(spark, data_dir).silver()).select(
        "record_type",
        "date",
        "project_id",
        "country",
        "department",
        "category",
        "amount_eur_final",
    )
    sections = [
        fact_df.filter(f"record_type = '{record_type}'")
        for record_type in ("Expense", "Budget")
    ]
    sort_columns = ["date", "project_id", "department", "category", "amount_eur_final"]
    return profile.get_head_and_tail(sections, sort_columns)


def budget_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column usage in the budget files, including unexpected and missing columns."""
    return (
        Books(spark, data_dir)
        .delivery("budget", counts_only=True)
        .column_usage("budget")
    )


def ledger_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column usage in the ledgers, including unexpected and missing columns."""
    return (
        Books(spark, data_dir)
        .delivery("expenses", counts_only=True)
        .column_usage("expenses")
    )


def key_set_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether budgets and expenses cover the same projects, before and after aliases."""
    sources = Books(spark, data_dir)
    return reconcile.compare_project_coverage(
        sources.budget_rows, sources.expense_rows, sources.projects
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the source, silver and gold layers."""
    sources = Books(spark, data_dir)
    return reconcile.reconcile_row_counts(
        sources.budget_rows,
        sources.expense_rows,
        sources.projects,
        sources.pinned_rates,
    )


def gold_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the amounts dropped or duplicated by the gold join, per project."""
    return reconcile.measure_join_loss_and_fanout(*Books(spark, data_dir).silver())


def unbudgeted_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unbudgeted spending by project and the level at which the budget match fails."""
    return reconcile.classify_unbudgeted_expenses(*Books(spark, data_dir).silver())


def invalid_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw period value with its parsed date and row count."""
    sources = Books(spark, data_dir)
    return periods.profile_period_formats(sources.budget_rows, sources.expense_rows)


def open_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each project's actuals are blank in open months and populated in closed ones."""
    return periods.check_missing_actuals(Books(spark, data_dir).local_expenses())


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of closed months in which a project has a budget but reported no spending."""
    sources = Books(spark, data_dir)
    return periods.find_reporting_gaps(sources.budget(), sources.local_expenses())


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find already reported project-months changed by late-arriving rows, and by how much."""
    return periods.find_months_with_late_arrivals(
        Books(spark, data_dir).expenses("received_at")
    )


def ledger_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing entry IDs per project."""
    return entries.find_id_gaps(Books(spark, data_dir).local_expenses("id"))


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings: the same amount and budget line under different entry IDs."""
    return entries.find_duplicate_postings(Books(spark, data_dir).expenses("id"))


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative entries that have no matching posting or outnumber their matching postings."""
    return entries.find_unmatched_reversals(Books(spark, data_dir).expenses("id"))


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries with unusually high amounts for their project and category."""
    return entries.find_amount_outliers(Books(spark, data_dir).local_expenses("id"))


def currency_override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledgers whose stated currency differs from the registry, with both EUR amounts."""
    sources = Books(spark, data_dir)
    column_renames = {"currency": "stated_currency", "amount_eur": "stated_eur"}
    renamed_df = sources.expense_rows.withColumnsRenamed(column_renames)
    expenses = clean_expenses(
        renamed_df,
        sources.projects,
        sources.pinned_rates,
        list(column_renames.values()),
    )
    return entries.find_currency_mismatches(expenses)


def expense_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store valid ledger rows, quarantine the rest, and return the rejected rows with reasons."""
    sources = Books(spark, data_dir, out_dir)
    accepted = sources.stored("accepted_expenses")
    quarantine = sources.stored("expense_quarantine")
    quarantine_rows(
        sources.expense_rows,
        sources.projects,
        sources.pinned_rates,
        accepted,
        quarantine,
    )
    return quarantine.read().drop("amount_eur", "currency")


def quarantine_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay quarantined rows with inferred aliases and derived rates, and return the outcomes."""
    sources = Books(spark, data_dir, out_dir)
    raw_expenses = sources.expense_rows
    projects = sources.projects
    pinned_rates = sources.pinned_rates
    tables = sources.stored("accepted_expenses"), sources.stored("expense_quarantine")
    outcomes = sources.stored("quarantine_outcomes")
    setup_tasks = [
        lambda: quarantine_rows(raw_expenses, projects, pinned_rates, *tables),
        lambda: fill_missing_rates(
            pinned_rates, get_latest_quotes(sources.rate_responses)
        ),
    ]
    _, rates = run_concurrently(spark, setup_tasks)
    for _ in range(2):
        replay_quarantine("repairs", projects, rates, *tables, outcomes)
    require_matching_row_counts(raw_expenses, *tables)
    return outcomes.read()


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered projects as matches for unknown project IDs in the source data."""
    sources = Books(spark, data_dir)
    return aliases.suggest_aliases(
        union_tables([sources.budget_rows, sources.expense_rows]), sources.projects
    )


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its final target, reporting cycles and dangling references."""
    return aliases.resolve_alias_chains(Books(spark, data_dir).projects)


def category_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster category typos and case variants, and suggest a canonical spelling per cluster."""
    sources = Books(spark, data_dir)
    return spellings.cluster_spelling_variants(
        union_tables([sources.budget_rows, sources.expense_rows]), "category"
    )
