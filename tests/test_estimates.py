"""Test error bounds of approximate aggregates, and uniformity and determinism of audit sampling."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from outturn.plans.books import Books
from outturn.reports import queries as reports
from outturn.reports.estimates import sample_entries
from tests.support import assert_same_rows, run_reference_sql, collect_tuples


@pytest.fixture(params=["sample_tables", "skewed_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def expenses(folder, columns: str, condition: str) -> list[tuple]:
    select_sql = f"SELECT {columns} FROM stated WHERE {condition}"
    return collect_tuples(
        run_reference_sql(folder, "registered_expense_rows", select_sql)
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for country, day, *entry in expenses(
        folder, "country, date, project_id, id", "date NOT NULL"
    ):
        for group_key in ((2, country, day), (1, country, None), (0, None, None)):
            groups[group_key].append(tuple(entry))
    actual = collect_tuples(reports.approx_distinct_rollup(spark, str(folder)))
    assert len(actual) == len(groups)
    for *group_key, row_count, project_count, entry_count in actual:
        rows = groups[tuple(group_key)]
        assert row_count == len(rows)
        assert project_count == pytest.approx(
            len({row[0] for row in rows}), rel=0.05, abs=2
        )
        entries_with_id = {row for row in rows if row[1] is not None}
        assert entry_count == pytest.approx(len(entries_with_id), rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_bound(spark, folder):
    groups = defaultdict(list)
    converted_rows = expenses(
        folder, "country, department, amount_eur", "amount_eur NOT NULL"
    )
    for *group_key, amount in converted_rows:
        groups[tuple(group_key)].append(amount)
    actual = collect_tuples(reports.approx_expense_quantiles(spark, str(folder)))
    assert len(actual) == len(groups)
    for country, department, count, min_amount, *quantiles, max_amount in actual:
        amounts = sorted(groups[country, department])
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(amounts, estimate) <= (probability + 0.002) * count + 1
            assert bisect_right(amounts, estimate) >= (probability - 0.002) * count - 1


def test_sample_is_uniform_within_each_country(spark, folder):
    entries_by_country = defaultdict(list)
    sampled_indices = defaultdict(set)
    entries_with_id = expenses(
        folder, "DISTINCT country, project_id, id", "id NOT NULL"
    )
    for country, *entry in sorted(entries_with_id):
        entries_by_country[country].append(tuple(entry))
    sample = collect_tuples(reports.audit_sample(spark, str(folder)))
    for project_id, entry_id, country, stratum_size, weight in sample:
        assert (stratum_size, weight) == (
            len(entries_by_country[country]),
            stratum_size / min(stratum_size, 100),
        )
        sampled_indices[country].add(
            entries_by_country[country].index((project_id, entry_id))
        )
    assert len(sample) == sum(
        min(len(entries), 100) for entries in entries_by_country.values()
    )
    for country, entries in entries_by_country.items():
        indices = sorted(sampled_indices[country])
        assert len(indices) == min(len(entries), 100)
        assert all(
            abs(rank / len(indices) - index / len(entries)) < 0.25
            for rank, index in enumerate(indices)
        )


def test_sample_ignores_row_order_and_duplicates(spark, odd_tables):
    expenses_df = Books(spark, str(odd_tables)).local_expenses("id")
    duplicated_df = (
        expenses_df.filter("id % 2 = 0").union(expenses_df).repartition(5, "category")
    )
    assert_same_rows(sample_entries(duplicated_df), sample_entries(expenses_df))
