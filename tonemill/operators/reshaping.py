"""Shared DataFrame transformations: unpivoting, top-k per group and cumulative sums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, row_number, stack


def stack_columns(
    df: DataFrame,
    values: Mapping[str | int, Column | str],
    key_name: str,
    value_name: str,
) -> DataFrame:
    """Repeat each row once per entry of ``values``, with the entry's key and value added."""
    stack_args = [arg for key, value in values.items() for arg in (lit(key), value)]
    return df.select(
        "*", stack(lit(len(values)), *stack_args).alias(key_name, value_name)
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows of each group, with their one-based rank in ``place``.

    For k up to 1,000, Spark limits each task's rows to k per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= k)


def with_descending_cumulative_sums(
    df: DataFrame, by: str, order_col: str, value_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Add an exclusive cumulative sum ``<col>_above`` and a group total ``<col>_all`` per value.

    Rows are summed in descending order of ``order_col``, an integer that is unique within a group.
    To avoid sorting a whole group in one task, sums are computed within blocks of ``block_size``
    consecutive ``order_col`` values, then offset by the totals of the higher blocks.
    The input is read twice, so materialise it first.
    """

    def sum_preceding(name: str, order_by: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_by))
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            name
        )

    rows = df.withColumn("block", floor(col(order_col) / block_size))
    block_totals = rows.groupBy(by, "block").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = block_totals.select(
        by,
        "block",
        *(
            sum_preceding(name, "block", by).alias(f"{name}_above")
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(by)).alias(f"{name}_all")
            for name in value_cols
        ),
    )
    sums = {
        f"{c}_above": col(f"{c}_above") + sum_preceding(c, order_col, by, "block")
        for c in value_cols
    }
    # The cumulative sums already require a shuffle by block, so the join reuses that shuffle.
    return (
        rows.join(offsets.hint("shuffle_hash"), [by, "block"])
        .withColumns(sums)
        .drop("block")
    )
