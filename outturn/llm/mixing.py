"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, plus a second time with
probability 0.4. The cube method samples these extra copies so that the source's word and document
totals both match their expected values. Each source is hash-partitioned into cells that run the
flight phase independently. Up to two undecided documents per cell are regrouped for the next round,
and only a source's final cell runs the landing phase. As a result, a source of any size deviates
from its target by at most half a document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from outturn.llm import cube
from outturn.llm.tasks import (
    join_results,
    derive_columns,
    iter_text_batches,
    row_key,
    text_bytes,
    unique_column_name,
    working_steps,
)
from outturn.llm.words import Words
from outturn.operators.joins import lookup_join
from outturn.operators.ordering import with_row_number
from outturn.operators.rows import union_tables
from outturn.storage.scratch import materialize


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Return `source, weight`, assigning weights round-robin in code point order, nulls last."""
    sources = docs.selectExpr("source", "0 AS corpus").distinct()
    numbered = with_row_number(sources, ["corpus"], [asc_nulls_last("source")], "place")
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    cell_size: int = 500,
) -> DataFrame:
    """Compute the number of `copies` of each document to include in the mix.

    A budget of `share` times the total word count is allocated by `weights` (`source, weight`).
    Each target is capped at `max_copies` times the source size, and the excess is redistributed by
    weight. Also adds `size` in words, `source_size` and the source's `target`.

    Null is treated as a regular source. A source without a positive weight gets no copies, and one
    with no words gets one copy of each document. Rows with the same id, source and text get the
    same number of copies. The sample depends on the rows, `seed` and `cell_size`, but not on row
    order or partitioning.
    """
    if cell_size < 8:
        raise ValueError("cells of fewer than 8 documents would settle too few of them")
    with working_steps(docs.sparkSession):
        units = materialize(_build_sampling_units(docs), "units")
        sources = materialize(
            _allocate_targets(units, weights, share, max_copies), "targets"
        )
        rate_sql = f"if(source_size = 0, sign(weight), least(target / source_size, {max_copies}))"
        units = (
            lookup_join(units, sources.withColumn("rate", expr(rate_sql)), ["source"])
            .withColumn("chance", expr("rate - floor(rate)"))
            .drop("weight")
        )
        sampled = _draw_balanced_sample(units, seed, cell_size).selectExpr(
            "key",
            "size",
            "source_size",
            "target",
            "int(floor(rate) + chance) AS copies",
        )
        return join_results(
            docs, row_key("source"), materialize(sampled, "mix", lasting=True)
        )


def mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row of `docs` by the number of copies `plan_mix` assigns with these `options`."""
    row_col = unique_column_name(docs, "_row")
    packed = docs.select("doc_id", "source", "text", struct("*").alias(row_col))
    planned = plan_mix(packed, weights, **options)
    return planned.select(inline(array_repeat(row_col, col("copies"))))


def _build_sampling_units(docs: DataFrame) -> DataFrame:
    def count_words(arrays):
        return ((Words(texts).counts,) for texts in iter_text_batches(arrays))

    keyed = docs.select(row_key("source").alias("key"), "source", "text")
    with_sizes = derive_columns(keyed, text_bytes(), "size long", count_words)
    return with_sizes.groupBy("key", "source", "size").agg(expr("count(*) AS repeats"))


def _allocate_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by raising the words per unit weight until no more sources hit their cap."""
    sizes = units.groupBy("source").agg(
        expr("sum(size * repeats) AS source_size"), expr("count(*) AS crowd")
    )
    source_weights = weights.groupBy("source").agg(
        expr("double(sum(weight)) AS weight")
    )
    sources = lookup_join(sizes, source_weights, ["source"]).withColumn(
        "weight", expr("greatest(weight, 0)")
    )
    sources = materialize(sources, "sources")
    cap, scale = f"source_size * {max_copies}", 0.0
    while True:
        is_capped = f"weight > 0 AND weight * {scale!r}D > {cap}"
        remaining_words = (
            f"sum(source_size) * {share!r}D - sum(if({is_capped}, {cap}, 0))"
        )
        remaining_weight = f"sum(if({is_capped}, 0, weight))"
        (next_scale,) = sources.selectExpr(
            f"try_divide({remaining_words}, {remaining_weight})"
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", expr(f"least(weight * {scale!r}D, {cap})")
            )
        scale = next_scale


def _draw_balanced_sample(units: DataFrame, seed: int, cell_size: int) -> DataFrame:
    """Resolve each `chance` to 0 or 1. `crowd` is an upper bound on a source's undecided units."""
    resolved: list[DataFrame] = []
    while True:
        partitioned = units.withColumns(
            {
                "lot": xxhash64("key", lit(seed), lit(len(resolved))),
                "cells": expr(f"ceil(crowd / {cell_size})"),
            }
        ).withColumn("cell", expr("pmod(lot, cells)"))
        updated = partitioned.groupBy("source", "cell").applyInArrow(
            _run_cell_flight_phase, partitioned.schema
        )
        updated = materialize(updated.withColumn("crowd", expr("2 * cells")), "flight")
        resolved.append(updated.filter("chance IN (0, 1)"))
        units = updated.filter("chance NOT IN (0, 1)")
        if units.isEmpty():
            return union_tables(resolved)


def _run_cell_flight_phase(units: pa.Table) -> pa.Table:
    """Run a cell's flight phase longest document first, leaving short ones for the landing phase."""
    units = units.take(
        pc.sort_indices(units, [("size", "descending"), ("lot", "ascending")])
    )
    probs = units["chance"].to_numpy().copy()
    sizes = units["size"].to_numpy()
    repeats = units["repeats"].to_numpy()
    cube.run_flight_phase(
        probs, sizes, repeats, np.random.default_rng(abs(units["lot"][0].as_py()))
    )
    if units["cells"][0].as_py() == 1:
        cube.run_landing_phase(probs, sizes, repeats)
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs)
    )
