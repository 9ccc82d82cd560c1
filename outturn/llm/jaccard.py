"""An exact similarity self-join of documents on their word n-gram sets, using prefix trees.

Identical sets are deduplicated first. Each set is then indexed in the trie of one bucket, its
`home`, and probes the few other buckets that may contain a match. Similar sets must share some of
their rarest n-grams, so prefix filtering assigns buckets without enumerating pairs. The home bucket
is keyed by the most frequent n-gram in the prefix, which colocates a cluster of near-duplicates. A
bucket too large for one task is split into a grid of tiles. Each tile returns one row per linked
set, and connected components are computed from those rows.

Counting a cluster's links requires all of its tiles, but finding components does not: an oversized
bucket is first joined against a subset of itself, and members connected by that pass need not be
compared again.

N-grams are compared by 64-bit hash.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)

from outturn.llm.prefix_tree import PrefixTree
from outturn.llm.shingles import GramSet, compute_frequency_levels, build_ordered_sets
from outturn.llm.tasks import (
    join_results,
    derive_columns,
    iter_text_batches,
    row_key,
    text_bytes,
    unique_column_name,
    working_steps,
)
from outturn.llm.tiles import join_within_buckets
from outturn.llm.words import offsets
from outturn.operators.graphs import with_components
from outturn.operators.sizing import get_shuffle_partitions
from outturn.storage.scratch import materialize

# Extend the prefix by one n-gram per this many n-grams of required overlap. True matches then share
# that many more prefix n-grams, which filters out candidates that overlap by chance.
_GRAMS_PER_WITNESS = 100


def similarity_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    tile_size: int = 800_000,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose `n`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Adds `n_shingles` and `component_id`, the smallest `doc_id` in the connected component. With
    `count_links`, also adds `n_links`, the number of other matching rows, including duplicates.
    Texts without words match nothing. Duplicate rows match each other, and `component_id` is null
    only if all ids in the component are null. `tile_size`, in n-grams, bounds task memory and does
    not affect the result.
    """
    components = _compute_components(docs, n, threshold, tile_size, count_links)
    results = components.selectExpr(
        "key", "n_shingles", "leader.doc_id AS component_id", "n_links"
    )
    return join_results(
        docs, row_key(), results if count_links else results.drop("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tile_size: int = 800_000
) -> DataFrame:
    """Keep the row with the smallest id in each component of `similarity_classes`.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    key = unique_column_name(docs, "_key")
    row_num = unique_column_name(docs, "_copy")
    leaders = _compute_components(
        docs, n, threshold, tile_size, count_links=False
    ).filter("key = leader")
    leader_docs = docs.withColumn(key, row_key()).join(
        leaders.select(col("key").alias(key)).hint("shuffle_hash"), key, "left_semi"
    )
    window = Window.partitionBy(key).orderBy(to_json(struct("*").dropFields("text")))
    return (
        leader_docs.withColumn(row_num, row_number().over(window))
        .filter(f"{row_num} = 1")
        .drop(key, row_num)
    )


def _compute_components(
    docs: DataFrame, n: int, threshold: float, tile_size: int, count_links: bool
) -> DataFrame:
    """Return `n_shingles`, `n_links` and `leader` (min key in the component) per distinct `key`."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n must be at least 1, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    spark = docs.sparkSession
    with working_steps(spark):
        levels = spark.sparkContext.broadcast(compute_frequency_levels(docs, n))
        texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
        profiles = materialize(
            _build_shingle_profiles(texts, n, exact_threshold, levels), "profiles"
        )
        sets = materialize(_deduplicate_sets(profiles), "sets")

        def find_links(assignments: DataFrame) -> DataFrame:
            by_set = assignments.groupBy("node").agg(
                expr("flatten(collect_list(seats)) AS seats")
            )
            keyed = by_set.filter("size(seats) > 0").join(
                sets.drop("prefix", "digest"), "node"
            )
            tiled_texts = texts.join(
                materialize(keyed, "seats").hint("shuffle_hash"), "key"
            )
            return materialize(
                _join_tiles(tiled_texts, n, exact_threshold, levels), "links"
            )

        bucket_assignments = materialize(
            _assign_buckets(sets, exact_threshold), "placements"
        )
        links = join_within_buckets(
            bucket_assignments, find_links, tile_size, every_pair=count_links
        )
        levels.unpersist()
        return materialize(
            _label_components(profiles, sets, links), "classes", lasting=True
        )


def _build_shingle_profiles(
    texts: DataFrame, n: int, threshold: Fraction, levels: Broadcast
) -> DataFrame:
    def build_profile(grams: np.ndarray) -> tuple:
        min_overlap = math.ceil(threshold * len(grams))
        prefix = grams[
            : len(grams) - min_overlap + 1 + min_overlap // _GRAMS_PER_WITNESS
        ]
        return len(grams), xxhash.xxh3_128_digest(grams), prefix.view(np.int64)

    def build_profiles(arrays: Iterator[pa.Array]) -> Iterator[Iterable]:
        for batch in iter_text_batches(arrays):
            yield zip(
                *(
                    build_profile(s.grams)
                    for s in build_ordered_sets(batch, n, levels.value)
                )
            )

    schema = "size long, digest binary, prefix array<long>"
    return derive_columns(texts, col("text"), schema, build_profiles).drop("text")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    agg_exprs = ("min(key) AS key", "count(*) AS copies", "first(prefix) AS prefix")
    sets = (
        profiles.filter("size > 0").groupBy("digest", "size").agg(*map(expr, agg_exprs))
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _assign_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the buckets (`home`) that each set is indexed in (`resident`) or probes.

    Each similar pair is compared exactly once: if two sets have different home buckets, the one
    whose bucket has the less frequent n-gram probes the other's.
    """

    def min_overlap_sql(size_expr: str) -> str:
        numerator, denominator = threshold.as_integer_ratio()
        return f"({size_expr} * {numerator} + {denominator - 1}) DIV {denominator}"

    # The smallest possible match has the size of the minimum overlap and the shortest prefix
    # extension.
    overlap_filter = f"witnesses > {min_overlap_sql(min_overlap_sql('size'))} DIV {_GRAMS_PER_WITNESS}"
    overlap_count = expr("count(*) AS witnesses")
    postings = sets.selectExpr("node", "size", "explode(prefix) AS gram")
    shared_grams = (
        postings.groupBy("gram").agg(expr("count(*) AS holders")).filter("holders > 1")
    )
    shared_grams = materialize(shared_grams, "popular")
    shared_postings = materialize(
        postings.join(shared_grams.hint("shuffle_hash"), "gram"), "shared"
    )
    home_sql = (
        "max(shiftleft(least(holders, 4194303), 40) | gram & 1099511627775) AS home"
    )
    home_buckets = (
        shared_postings.groupBy("node", "size")
        .agg(expr(home_sql), overlap_count)
        .filter(overlap_filter)
    )
    home_buckets = materialize(home_buckets.drop("witnesses"), "homes")
    members = shared_postings.drop("size").join(
        home_buckets.hint("shuffle_hash"), "node"
    )
    size_bounds = members.groupBy("gram", col("home").alias("host")).agg(
        expr("min(size) AS smallest"), expr("max(size) AS largest")
    )
    probes = (
        members.join(size_bounds, "gram")
        .filter(f"host > home AND largest >= {min_overlap_sql('size')}")
        .filter(f"size >= {min_overlap_sql('smallest')}")
        .groupBy("node", "size", "host")
        .agg(overlap_count)
        .filter(overlap_filter)
    )
    return home_buckets.selectExpr("node", "size", "home", "true AS resident").union(
        probes.selectExpr("node", "size", "host", "false")
    )


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    node: int
    copies: int
    stored: bool
    probing: bool
    shingles: GramSet


def _join_tiles(
    tiled_texts: DataFrame, n: int, threshold: Fraction, levels: Broadcast
) -> DataFrame:
    """Return the matching row count and local component `root` for each tile and linked set."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for batch in batches:
            home, i, j, *member_cols = batch.drop_columns("text").to_pydict().values()
            text_batches = iter_text_batches([batch["text"]])
            shingles = (
                s
                for texts in text_batches
                for s in build_ordered_sets(texts, n, levels.value)
            )
            yield from map(_TileMember, zip(home, i, j), *member_cols, shingles)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [np.zeros((4, 0), np.int64)]
        for _, members in groupby(iter_members(batches), attrgetter("tile")):
            results.append(_join_tile({m.node: m for m in members}.values(), threshold))
        yield pa.record_batch(
            list(np.hstack(results)), names=["home", "node", "root", "n_links"]
        )

    tile_cols = ("home", "i", "j")
    return (
        tiled_texts.selectExpr("node", "copies", "text", "inline(seats)")
        .select(*tile_cols, "node", "copies", "stored", "probing", "text")
        .repartition(get_shuffle_partitions(tiled_texts.sparkSession), *tile_cols)
        .sortWithinPartitions(*tile_cols)
        .mapInArrow(join_partition, "home long, node long, root long, n_links long")
    )


def _join_tile(members: Iterable[_TileMember], threshold: Fraction) -> np.ndarray:
    """Join the sets in one tile. Each local component's root is its smallest stored node."""
    tiles, *member_cols, shingles = zip(
        *sorted(members, key=lambda m: (not m.stored, m.node))
    )
    nodes, copies, stored, probing = map(np.array, member_cols)
    roots = np.arange(len(nodes))
    n_links = np.zeros_like(nodes)
    if stored.any() and probing.any():
        sizes = np.array([len(s.grams) for s in shingles])
        tree = PrefixTree(
            _to_trie_paths(shingles, sizes), sizes, np.flatnonzero(stored).tolist()
        )
        for probe, matches in tree.matches(np.flatnonzero(probing), threshold):
            matches = matches[(matches < probe) | ~stored[matches]]
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            if (roots[matches] != roots[probe]).any():
                merged_roots = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    home = np.full_like(nodes, tiles[0][0])
    return np.stack([home, nodes, nodes[roots], n_links])[:, n_links > 0]


def _to_trie_paths(shingles: Iterable[GramSet], sizes: np.ndarray) -> list[np.ndarray]:
    """Encode each set as a path of the tile's shared n-grams, numbered in reverse corpus order.

    This puts frequent n-grams near the root, where many sets can share a path prefix.
    """
    grams, frequency_levels = map(np.concatenate, zip(*shingles))
    unique_grams, inverse, counts = np.unique(
        grams, return_inverse=True, return_counts=True
    )
    levels = np.empty(len(unique_grams), frequency_levels.dtype)
    levels[inverse] = frequency_levels
    shared = np.flatnonzero(counts > 1)
    gram_ids = np.full(len(unique_grams), -1, np.int32)
    gram_ids[shared[np.argsort(levels[shared], kind="stable")[::-1]]] = np.arange(
        len(shared)
    )
    return [
        path[path >= 0][::-1]
        for path in np.split(gram_ids[inverse], offsets(sizes)[1:-1])
    ]


def _label_components(
    profiles: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    link_counts = links.groupBy("node").agg(expr("sum(n_links) AS n_links"))
    components = with_components(
        link_counts, links.selectExpr("node AS a", "root AS b")
    )
    members = sets.join(components, "node", "left").selectExpr(
        "digest",
        "key",
        "coalesce(component, node) AS component",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    members = materialize(members, "members")
    leaders = materialize(
        members.groupBy("component").agg(F.min("key").alias("leader")), "leaders"
    )
    return (
        profiles.select("key", "size", "digest")
        .distinct()
        .join(members.drop("key").join(leaders, "component"), "digest", "left")
        .selectExpr(
            "key",
            "size AS n_shingles",
            "coalesce(leader, key) AS leader",
            "coalesce(n_links, 0) AS n_links",
        )
    )
