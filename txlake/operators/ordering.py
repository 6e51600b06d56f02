"""Deduplication, ranking, running totals and exact quantiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlake.functions.columns import ColumnOrName, as_column, zero_if_null
from txlake.operators.joins import broadcast_if_small

# Block width in currency units. Each block holds at most 50,000 distinct amounts.
AMOUNT_BLOCK_WIDTH = 500

# Blocks per unit of sqrt(value). This splits the full range of amounts into one million blocks.
_BLOCKS_PER_ROOT = 10


def get_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, optionally with the key's row count as ``count_as``.

    The remaining columns break ties, so the result is independent of partitioning. Using an
    aggregate lets Spark reduce hot keys map-side, before the shuffle.
    """
    tiebreakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    first_rows = df.groupBy(*keys).agg(
        F.min(F.struct(*order_by, *tiebreakers)).alias("_first"),
        F.count("*").alias("_count"),
    )
    columns = [name if name in keys else f"_first.{name}" for name in df.columns]
    return first_rows.select(
        *columns, *([F.col("_count").alias(count_as)] if count_as else [])
    )


def filter_top_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: int
) -> DataFrame:
    """Keep the rows whose dense ``rank`` by descending value is at most ``ranks``, including ties.

    Spark applies the limit in each task before the shuffle, so only candidate rows reach the final ranking.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    return df.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= ranks
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    measures: Sequence[str],
    block: int = AMOUNT_BLOCK_WIDTH,
) -> DataFrame:
    """Add ``running_<measure>`` (including the current row) and ``overall_<measure>`` per key.

    ``order_by`` must be numeric and nearly unique within a key, such as the values of a histogram.
    It is bucketed into blocks of width ``block``, which are summed independently. Only one row per
    block goes through the per-key window that computes the block's starting offset.
    """
    bucketed = df.withColumn("_order", as_column(order_by)).withColumn(
        "_block", _get_block_id(F.col("_order") / block)
    )
    return _accumulate_within_blocks(
        bucketed, _compute_block_offsets(bucketed, keys, measures), keys, measures
    )


def compute_order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Compute exact order statistics per key from a materialized histogram of ``value_col`` and ``count``.

    ``positions`` maps each output name to a 1-based position in ascending order, expressed in terms
    of ``overall_count``. The result contains ``overall_count`` and, for each name, the value and
    ``<name>_count``, the number of values at or below it.

    A first pass counts narrow blocks of values, so only blocks containing a target position are
    sorted. Block width grows with the square root of the value, which bounds both block size and block count.
    """
    signed_sqrt = F.signum(value_col) * F.sqrt(F.abs(value_col))
    bucketed = histogram.withColumns(
        {
            "_order": F.col(value_col),
            "_block": _get_block_id(signed_sqrt * _BLOCKS_PER_ROOT),
        }
    )
    block_start = F.col("_before_count")
    block_end = F.expr("_before_count + _block_count")
    contains_target = reduce(
        or_,
        (
            (block_start < position) & (position <= block_end)
            for position in positions.values()
        ),
    )
    target_blocks = broadcast_if_small(
        _compute_block_offsets(bucketed, keys, ["count"]).filter(contains_target)
    )
    aggs = []
    for name, position in positions.items():
        reaches_position = F.col("running_count") >= position
        aggs.append(F.min(F.when(reaches_position, F.col(value_col))).alias(name))
        aggs.append(
            F.min(F.when(reaches_position, F.col("running_count"))).alias(
                f"{name}_count"
            )
        )
    ranked = _accumulate_within_blocks(bucketed, target_blocks, keys, ["count"])
    return ranked.groupBy(*keys).agg(
        F.max("overall_count").alias("overall_count"), *aggs
    )


def compute_exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``lower`` and ``upper`` middle values per key, and their mean as the exact ``median``."""
    positions = {
        "lower": F.expr("(overall_count + 1) div 2"),
        "upper": F.expr("overall_count div 2 + 1"),
    }
    return compute_order_statistics(histogram, keys, value_col, positions).withColumn(
        "median", F.expr("(lower + upper) * 0.5")
    )


def _get_block_id(scaled_value: Column) -> Column:
    """Return a non-nullable block ID. A nullable join key would add a filter to one side and prevent shuffle reuse."""
    return zero_if_null(F.floor(scaled_value))


def _compute_block_offsets(
    bucketed: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure within each block, over the preceding blocks, and over the whole key."""
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = bucketed.groupBy(*keys, "_block").agg(
        *(F.sum(name).alias(f"_block_{name}") for name in measures)
    )
    return block_totals.select(
        "*",
        *(
            zero_if_null(F.sum(f"_block_{name}").over(preceding_window)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(
            F.sum(f"_block_{name}").over(full_window).alias(f"overall_{name}")
            for name in measures
        ),
    )


def _accumulate_within_blocks(
    bucketed: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute running totals for each block in ``offsets``, starting from the block's offset."""
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, [*keys, "_block"])
        .withColumns(
            {
                f"running_{name}": F.col(f"_before_{name}")
                + F.sum(name).over(running_window)
                for name in measures
            }
        )
        .drop(
            "_order",
            "_block",
            *(
                f"_{prefix}_{name}"
                for name in measures
                for prefix in ("block", "before")
            ),
        )
    )
