"""Tests that fuzzy matching of ids and labels agrees with brute-force pairwise comparison."""

import re
from collections import Counter
from pathlib import Path

import pytest

from outturn.quality.queries import alias_suggestions, category_spelling_groups
from tests.odd_rows import expense_row
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_tuples,
    within_one_edit,
    write_tables,
)

# Synthetic typos: a chain of single edits, near misses, and words too short for fuzzy matching.
LABELS = [
    *["chain" + "x" * count for count in range(12)],
    *("Hot  Meals", "hot\xa0meals ", "HOT MEAL", "Hot\tMeals", "Hot Maels"),
    *("Écoles", "éCOLES", "tea", "TEA", "teas", "tease", "trip\U0001f69a", "trips"),
]
PROJECT_IDS = [
    "T7",
    " t1 ",
    "ti",
    "T",
    "1T",
    "T11",
    "T\U0001f69a",
    "RENAMD",
    "nothing alike",
    " ",
]
SCENARIOS = [
    ("spark", "sample_tables"),
    ("spark", "empty_tables"),
    ("as_if_large", "typo_tables"),
]


@pytest.fixture(scope="module")
def typo_tables(odd_tables, tmp_path_factory) -> Path:
    rows = [
        *[expense_row(category=label) for label in LABELS],
        *map(expense_row, PROJECT_IDS),
    ]
    return write_tables(
        tmp_path_factory.mktemp("typos"), on_top_of=odd_tables, expense_rows=rows
    )


@pytest.fixture(params=SCENARIOS, ids=lambda scenario: scenario[1])
def scenario(request):
    return [request.getfixturevalue(name) for name in request.param]


def count_input_values(folder: Path, column: str) -> Counter:
    query = (
        f"SELECT {column} FROM budget_rows UNION ALL SELECT {column} FROM expense_rows"
    )
    return Counter(
        value
        for (value,) in collect_tuples(run_sql(folder, query))
        if value is not None
    )


def test_alias_suggestions(scenario):
    spark, folder = scenario
    registry = {
        project_id
        for project_id, _, _ in collect_tuples(run_sql(folder, "FROM project_registry"))
    }
    aliases = dict(collect_tuples(run_sql(folder, "FROM project_aliases")))

    def normalize_id(project_id):
        return project_id.strip(" ").encode().upper().decode()

    def normalize_lookalikes(project_id):
        return normalize_id(project_id).replace("O", "0").replace("I", "1")

    expected = []
    for raw_id, count in count_input_values(folder, "project_id").items():
        if aliases.get(raw_id, raw_id) not in registry:
            matches = [
                (
                    raw_id,
                    candidate,
                    normalize_lookalikes(raw_id) == normalize_lookalikes(candidate),
                    count,
                )
                for candidate in registry
                if within_one_edit(normalize_id(raw_id), normalize_id(candidate))
            ]
            expected += matches or [(raw_id, None, False, count)]
    assert_same_rows(alias_suggestions(spark, str(folder)), expected)


def test_category_spelling_groups(scenario):
    spark, folder = scenario
    counts = count_input_values(folder, "category")
    normalized = {
        label: re.sub("[ \xa0]+", " ", label).strip(" ").encode().lower().decode()
        for label in counts
    }

    def is_similar(a, b):
        return a == b or min(len(a), len(b)) >= 5 and within_one_edit(a, b)

    expected, ungrouped = [], set(counts)
    while ungrouped:
        group = [ungrouped.pop()]
        for member in group:
            neighbors = {
                label
                for label in ungrouped
                if is_similar(normalized[member], normalized[label])
            }
            ungrouped -= neighbors
            group.extend(neighbors)
        suggested = min(group, key=lambda label: (-counts[label], label))
        expected += [(label, counts[label], suggested, len(group)) for label in group]
    assert_same_rows(category_spelling_groups(spark, str(folder)), expected)
