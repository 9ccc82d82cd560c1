"""Split the buckets of the similarity join into tiles of bounded size.

Each bucket (`home`) holds indexed (`resident`) and probe-only sets, hash-partitioned into parts.
In tile (i, j), the indexed sets of part i are stored in the trie and the sets of part j probe it.
The `seats` column lists a set's tile assignments and its role in each.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from outturn.storage.scratch import materialize

# Fixed overhead per set, in n-grams, used when computing tile sizes.
_SET_OVERHEAD = 400

# Up to this many parts, joining the full grid costs little more than pruning it.
_HOT_BUCKET_PARTS = 4

# Indexed sets probe only their own and later parts, so each pair is compared once. The first
# `settled_parts` parts are not compared with each other.
_PARTNER_PARTS_SQL = "if(skipped < parts, sequence(skipped, parts - 1), array())"
_GRID_TILES_SQL = f"""concat(
    transform(filter({_PARTNER_PARTS_SQL}, j -> resident),
              j -> struct(home, part AS i, j AS j, true AS stored, j = part AS probing)),
    transform(filter({_PARTNER_PARTS_SQL}, i -> i > part OR NOT resident),
              i -> struct(home, i AS i, part AS j, false AS stored, true AS probing)))"""

# Part 0 is joined to itself and to one other part in each tile.
_STAR_TILES_SQL = """transform(if(part = 0, sequence(1, parts - 1), array(part)),
                     j -> struct(home, 0 AS i, j AS j, part = 0 AS stored, true AS probing))"""


def join_within_buckets(
    assignments: DataFrame,
    join: Callable[[DataFrame], DataFrame],
    tile_size: int,
    every_pair: bool,
) -> DataFrame:
    """Assign the sets (`node, size, home, resident`) to tiles and return the edges `join` finds.

    Unless `every_pair` is set, the edges only preserve the connected components. A linear first
    pass then finds the largest component in each hot bucket, which is marked `settled` and compared
    only with the remaining sets. This avoids quadratic cost on large clusters of near-duplicates.
    """
    partitioned = _split_buckets(
        assignments.withColumn("settled", lit(False)), tile_size
    )
    hot_buckets = partitioned.filter(f"parts > {_HOT_BUCKET_PARTS}")
    if every_pair or hot_buckets.isEmpty():
        return join(partitioned.withColumn("seats", expr(_GRID_TILES_SQL)))
    star_edges = join(hot_buckets.withColumn("seats", expr(_STAR_TILES_SQL)))
    component_sizes = star_edges.groupBy("home", "root").count()
    largest = component_sizes.groupBy("home").agg(expr("max_by(root, count) AS root"))
    largest = materialize(largest, "roots")
    settled = star_edges.join(largest, ["home", "root"]).selectExpr(
        "home", "node", "true settled"
    )
    flagged = materialize(
        assignments.join(settled, ["home", "node"], "left").fillna(False), "marked"
    )
    return star_edges.union(
        join(
            _split_buckets(flagged, tile_size).withColumn(
                "seats", expr(_GRID_TILES_SQL)
            )
        )
    )


def _split_buckets(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Add each set's `part`, its bucket's number of `parts`, and how many it skips (`skipped`)."""

    def part_count_sql(condition: str) -> str:
        return (
            f"int(ceil(sum(if({condition}, size + {_SET_OVERHEAD}, 0)) / {tile_size}))"
        )

    bucket_stats = assignments.groupBy("home").agg(
        expr(f"{part_count_sql('settled')} AS settled_parts"),
        expr(f"{part_count_sql('NOT settled')} AS open_parts"),
        expr("count(*) AS guests"),
    )
    open_part_sql = "settled_parts + pmod(hash(node), open_parts)"
    return assignments.join(
        materialize(bucket_stats.filter("guests > 1"), "loads"), "home"
    ).selectExpr(
        "*",
        f"if(settled, pmod(hash(node), settled_parts), {open_part_sql}) AS part",
        "settled_parts + open_parts AS parts",
        "if(settled, settled_parts, 0) AS skipped",
    )
