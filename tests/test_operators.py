"""Generic operators match brute-force results and distribute hot keys across tasks."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from outturn.operators.graphs import follow_links, with_components
from outturn.operators.grouping import aggregate_fine_groups
from outturn.operators.joins import lookup_join, spread_join
from outturn.operators.medians import with_group_median
from outturn.operators.near_match import with_edit_keys
from outturn.operators.ordering import (
    first_per_group,
    with_preceding,
    with_rank,
    with_row_number,
)
from outturn.operators.rows import greatest_per_key
from outturn.operators.sieve import BloomFilter
from outturn.operators.sizing import is_broadcastable, measured
from outturn.operators.skew import split_hot_groups
from outturn.session import scoped_settings
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    table,
    collect_tuples,
    within_one_edit,
    work_done,
)

_RANDOM = random.Random(7)

# Two hot keys, one of them null, among many small groups. `place` is unique and `value` has ties.
ROWS = [
    (
        _RANDOM.choice(["hot", None, f"k{position % 300}"]),
        position,
        _RANDOM.choice([None, *range(50)]),
    )
    for position in range(9000)
]
GROUPS = defaultdict(list)
for _row in ROWS:
    GROUPS[_row[0]].append(_row)


def skewed(spark):
    return table(spark, "key string, place int, value int", ROWS)


def largest_task_share(df) -> float:
    settings = {"coalescePartitions.enabled": "false", "skewJoin.enabled": "false"}
    aqe_overrides = {
        f"spark.sql.adaptive.{name}": value for name, value in settings.items()
    }
    with scoped_settings(df.sparkSession, aqe_overrides):
        partition_sizes = Counter(
            collect_tuples(df.select(spark_partition_id(), "*").toArrow().select([0]))
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_keys_are_detected_only_in_large_input(spark, as_if_large):
    assert split_hot_groups(skewed(spark), ["key"])[1] is None
    _, hot_df = split_hot_groups(skewed(as_if_large), ["key"])
    assert {key for key, _, _ in collect_tuples(hot_df)} == {"hot", None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(any_size, how):
    names = {None: "nameless", "k1": "one", "unused": "none"}
    lookup_df = table(any_size, "key string, name string", names.items())
    joined_df = lookup_join(skewed(any_size), lookup_df, ["key"], how)
    expected = {
        "inner": [(*row, names[row[0]]) for row in ROWS if row[0] in names],
        "left": [(*row, names.get(row[0])) for row in ROWS],
        "left_semi": [row for row in ROWS if row[0] in names],
        "left_anti": [row for row in ROWS if row[0] not in names],
    }
    assert_same_rows(joined_df, expected[how])


def test_lookup_join_matches_int_and_bigint_keys(as_if_large):
    bigint_df = table(as_if_large, "value bigint", [(1,), (2**40,)])
    joined_df = lookup_join(skewed(as_if_large), bigint_df, ["value"], "inner")
    assert_same_rows(joined_df, [row for row in ROWS if row[2] == 1])


def test_lookup_table_is_broadcast_only_if_size_check_passes(spark, as_if_large):
    for session, expected in ((spark, True), (as_if_large, False)):
        joined_df = lookup_join(
            skewed(session), table(session, "key string", [("hot",)]), ["key"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expected


def test_aggregate_of_large_input_is_broadcastable_once_measured(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        counts_df = skewed(spark).groupBy("key").count()
        assert not is_broadcastable(counts_df)
        assert is_broadcastable(measured(counts_df))


def test_join_with_skew_on_both_sides_is_complete_and_balanced(as_if_large):
    left_rows = [*product("a", range(4000)), *product("bcd", range(2))]
    right_rows = [*[("b", 0)] * 4000, *product("ace", range(2))]
    left_df = table(as_if_large, "key string, x int", left_rows)
    right_df = table(as_if_large, "key string, y int", right_rows)
    joined_df = spread_join(left_df, right_df, ["key"])
    matches_by_key = {
        key: [y for right_key, y in right_rows if right_key == key] for key in "abcd"
    }
    assert_same_rows(
        joined_df, [(key, x, y) for key, x in left_rows for y in matches_by_key[key]]
    )
    for key in "ab":
        assert largest_task_share(joined_df.filter(f"key = '{key}'")) <= 0.5


@pytest.mark.parametrize("values", [1, 3, 4000], ids=["identical", "mixed", "distinct"])
def test_hot_key_join_is_balanced_with_one_small_file_per_side(spark, tmp_path, values):
    input_dfs = []
    for name, count in (("x", 4000), ("y", 1000)):
        columns = {
            "key": pa.nulls(count, pa.string()),
            name: [n % values for n in range(count)],
        }
        pq.write_table(pa.table(columns), tmp_path / name)
        input_dfs.append(spark.read.parquet(str(tmp_path / name)))
    joined_df = spread_join(*input_dfs, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    _, counts, sums = zip(
        *collect_tuples(joined_df.groupBy("task").agg(F.count("*"), expr("sum(x * y)")))
    )
    assert sum(counts) == 4_000_000 and max(counts) <= 2 * 4_000_000 / 8
    assert sum(sums) == sum(n % values for n in range(4000)) * sum(
        n % values for n in range(1000)
    )


def test_lookup_join_splits_hot_key_with_and_without_aqe_skew_join(as_if_large):
    df = as_if_large.range(80_000, numPartitions=8).selectExpr(
        "rand(0) AS x", "0 AS key"
    )
    lookup_df = table(as_if_large, "key int, name string", [(0, "hot")])
    config_prefix = "spark.sql.adaptive.skewJoin"
    for settings in ({"skewedPartitionThresholdInBytes": "1k"}, {"enabled": "false"}):
        with scoped_settings(
            as_if_large, {f"{config_prefix}.{k}": v for k, v in settings.items()}
        ):
            joined_df = lookup_join(df, lookup_df, ["key"]).select(
                spark_partition_id(), "x", "name"
            )
            partition_sizes = Counter(
                partition_id
                for partition_id, _, name in collect_tuples(joined_df)
                if name == "hot"
            )
        assert (
            partition_sizes.total() == 80_000
            and max(partition_sizes.values()) <= 40_000
        )


def test_rank(any_size):
    ranked_df = with_rank(
        skewed(any_size).dropna(subset="value"), ["key"], "value", "rank"
    )
    expected = []
    for group in GROUPS.values():
        values = sorted(
            (value for _, _, value in group if value is not None), reverse=True
        )
        expected += [
            (*row, values.index(row[2]) + 1) for row in group if row[2] is not None
        ]
    assert_same_rows(ranked_df, expected)


def test_aggregates_over_preceding_rows(any_size):
    aggregates = {f"{agg}_before": (agg, "value") for agg in ("sum", "min", "max")}
    expected = []
    for group in GROUPS.values():
        preceding = []
        for row in group:
            expected.append(
                (
                    *row,
                    *[agg(preceding) if preceding else None for agg in (sum, min, max)],
                )
            )
            preceding += [] if row[2] is None else [row[2]]
    assert_same_rows(
        with_preceding(skewed(any_size), ["key"], ["place"], **aggregates), expected
    )


def test_row_number_distributes_hot_key_across_tasks(as_if_large):
    single_key_df = skewed(as_if_large).withColumn("key", lit("all"))
    numbered_df = with_row_number(single_key_df, ["key"], ["place"], "number")
    assert_same_rows(
        numbered_df.select("place", "number"), [(n, n + 1) for n in range(len(ROWS))]
    )
    assert largest_task_share(numbered_df) <= 0.5


def test_rank_distributes_tied_rows_across_tasks(as_if_large):
    tied_df = table(
        as_if_large, "key string, value double", [("all", 0.0), ("all", -0.0)] * 3000
    )
    ranked_df = with_rank(tied_df.repartition(8), ["key"], "value", "rank")
    assert set(collect_tuples(ranked_df.select("rank"))) == {(1,)}
    assert largest_task_share(ranked_df) <= 0.5


def test_median(any_size):
    expected = []
    for group in GROUPS.values():
        values = [value for _, _, value in group if value is not None]
        median = float(statistics.median(values)) if values else None
        expected += [(*row, median, len(values)) for row in group]
    assert_same_rows(with_group_median(skewed(any_size), ["key"], "value"), expected)


def test_hot_key_median_interpolates_between_middle_values(as_if_large):
    df = table(as_if_large, "key string, value int", [("hot", 1), ("hot", 4)] * 2000)
    assert set(
        collect_tuples(with_group_median(df, ["key"], "value").select("group_median"))
    ) == {(2.5,)}


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_n_df = first_per_group(skewed(spark), ["key"], ["place"], 2, "number")
    assert "Partial" in get_physical_plan(top_n_df).partition("Exchange")[2]
    expected = [
        (*row, n)
        for group in GROUPS.values()
        for n, row in enumerate(group[:2], start=1)
    ]
    assert_same_rows(top_n_df, expected)


def test_greatest_per_key_takes_all_columns_from_same_row(spark):
    rows = [("a", 1, 9), ("a", 2, None), ("a", None, 9), (None, 1, 1), (None, 1, 2)]
    deduplicated_df = greatest_per_key(
        table(spark, "key string, age int, x int", rows), ["key"], ["age"]
    )
    assert_same_rows(deduplicated_df, [("a", 2, None), (None, 1, 2)])


def test_strings_share_blocking_key_iff_within_one_edit(spark):
    texts = {
        "".join(chars)
        for length in range(4)
        for chars in product("ab\U0001f69a", repeat=length)
    }
    long_text = "".join(random.Random(1).choices("cdefg", k=130))
    for index in (0, 62, 63, 64, 65, 127, 128, 129):
        prefix, char, suffix = (
            long_text[:index],
            long_text[index],
            long_text[index + 1 :],
        )
        texts |= {
            prefix + replacement + suffix for replacement in (char, "", "x", "x" + char)
        }
    texts_by_key = defaultdict(set)
    for text, key in collect_tuples(
        with_edit_keys(table(spark, "text string", zip(texts)), "text")
    ):
        texts_by_key[str(key)].add(text)
    candidate_pairs = {
        pair for group in texts_by_key.values() for pair in product(group, repeat=2)
    }
    assert candidate_pairs == {
        pair for pair in product(texts, repeat=2) if within_one_edit(*pair)
    }


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    edges = [*[(n + 1, n) for n in range(99)], *[(100, n) for n in range(100, 150)]]
    components_df = with_components(
        spark.range(151).toDF("node"), table(spark, "a long, b long", edges)
    )
    members = defaultdict(set)
    for node, component in collect_tuples(components_df):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(100)),
        set(range(100, 150)),
        {150},
    ]


def test_follow_links_resolves_chains_and_leaves_cycles_unresolved(spark):
    chain = [(n, n - 1, "end" if n == 1 else None) for n in range(1, 70)]
    cycle = [(100, 101, None), (101, 102, None), (102, 101, None)]
    paths_df = follow_links(
        table(spark, "start int, reached int, outcome string", chain + cycle)
    )
    assert_same_rows(
        paths_df.filter("outcome IS NOT NULL"), [(n, 0, "end", n) for n in range(1, 70)]
    )
    assert paths_df.filter("outcome IS NULL").count() == len(cycle)


def test_exploded_small_table_is_not_broadcast(spark):
    ids_df = table(spark, "id string", [(f"P{number:04d}",) for number in range(50)])
    typo_keys_df = with_edit_keys(table(spark, "typed string", [("PO007",)]), "typed")
    matches_df = spread_join(
        typo_keys_df, with_edit_keys(ids_df, "id"), ["edit_key"]
    ).select("typed", "id")
    assert collect_tuples(matches_df) == [("PO007", "P0007")]
    assert "Broadcast" not in get_physical_plan(matches_df)


@pytest.mark.parametrize("words", [1, 1 << 20], ids=["crowded", "roomy"])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr("outturn.operators.sieve._WORDS", words)
    inserted_keys = {None, *(f"k{number}" for number in range(20))}
    bloom_filter = BloomFilter(table(spark, "key string", zip(inserted_keys)), ["key"])
    candidates = collect_tuples(bloom_filter.maybe_listed(skewed(spark)))
    excluded = collect_tuples(bloom_filter.unlisted(skewed(spark)))
    assert excluded and not inserted_keys & {key for key, _, _ in excluded}
    assert_same_rows(candidates + excluded, ROWS)


def test_fine_grained_aggregation_is_correct_and_preaggregates_hot_keys(any_size):
    with work_done(any_size) as metrics:
        counts = dict(
            collect_tuples(
                aggregate_fine_groups(skewed(any_size), ["key"], F.count("*"))
            )
        )
    assert counts == {key: len(group) for key, group in GROUPS.items()}
    assert metrics.rows_shuffled < len(ROWS) / 2
    assert_same_rows(aggregate_fine_groups(skewed(any_size), ["key"]), zip(GROUPS))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hash_join_lookup_returns_same_rows_without_sort(as_if_large, how):
    names = {None: "nameless", "k1": "one", "unused": "none"}
    lookup_df = table(as_if_large, "key string, name string", names.items())
    joined_df = lookup_join(
        skewed(as_if_large), lookup_df, ["key"], how, hold_table=True
    )
    assert "Sort" not in get_physical_plan(joined_df)
    expected_left_rows = [row for row in ROWS if how == "left" or row[0] in names]
    assert_same_rows(
        joined_df, [(*row, names.get(row[0])) for row in expected_left_rows]
    )


def test_oversized_lookup_table_falls_back_to_sort_merge_join(as_if_large):
    oversized_df = as_if_large.range(10**10).selectExpr("id AS value")
    joined_df = lookup_join(
        skewed(as_if_large), oversized_df, ["value"], hold_table=True
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
