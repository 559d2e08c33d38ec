"""Exact window functions and rank selection over groups of any size.

A plain window sorts each group in one task, which fails for a global ranking of customers or for a hot
key that holds a third of a table. This module range-partitions the sort order into ranges of similar
size, regardless of group boundaries. Windows run within each range, and the few groups that span a
range boundary are completed from one summary row per range.

Boundaries are sampled once and embedded in the plan as literals. A row's range then depends only on its
values, so a retried task sees the same rows. Boundaries affect only load balance, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.operators.search import MAX_BOUNDARIES, RangeBoundaries

ROWS_PER_RANGE = 1_000_000
RANGES_PER_CORE = 2
SAMPLES_PER_RANGE = 32
# Half the hard limit, to leave headroom for variation in the random sample's size.
MAX_RANGES = MAX_BOUNDARIES // 2
# Smaller ranges reduce the data to sort when only a few ranks are requested.
MIN_SELECTION_RANGES = 100

RANGE_ID_COLUMN = "_range"


@dataclass(frozen=True)
class RangeWindowFunction:
    """A window function that can be computed per range partition.

    ``over`` applies the function to a window. ``summarise`` aggregates a range's values, given their sort
    keys, into the single value that other ranges need. ``combine`` merges the result from a row's own
    range with the result carried over from the other ranges.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column, start: int = 0) -> RangeWindowFunction:
    """Compute ``start`` plus the running sum over the group's preceding rows."""
    return RangeWindowFunction(
        value,
        lambda values, window: F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda values, _: F.sum(values),
        lambda local_sum, carried_sum: F.coalesce(
            local_sum + carried_sum, local_sum, carried_sum, F.lit(0)
        )
        + start,
    )


def place() -> RangeWindowFunction:
    """Compute the 1-based row number within the group."""
    return sum_before(F.lit(1), start=1)


def max_before(value: Column) -> RangeWindowFunction:
    """Compute the running maximum over the group's preceding rows, ignoring nulls."""
    return RangeWindowFunction(
        value,
        lambda values, window: F.max(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda values, _: F.max(values),
        F.greatest,
    )


def lag_value(value: Column) -> RangeWindowFunction:
    """Get the previous row's value, or null for a group's first row. ``value`` must not be null."""
    return RangeWindowFunction(
        value, lambda values, window: F.lag(values).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> RangeWindowFunction:
    """Get the next row's value, or null for a group's last row. ``value`` must not be null."""
    return RangeWindowFunction(
        value, lambda values, window: F.lead(values).over(window), F.min_by, F.coalesce
    )


def with_running_columns(
    rows: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    **columns: RangeWindowFunction,
) -> DataFrame:
    """Add running ``columns`` computed over each group in ascending order.

    ``order_by`` must be unique within a group, and group keys must not be null. The input is scanned
    several times but shuffled once, so pass a stored or materialized table.
    """
    sort_columns = [*group_by, *order_by]
    boundaries = _sample_range_boundaries(
        rows,
        sort_columns,
        RANGES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed = boundaries.with_bucket(rows, RANGE_ID_COLUMN, sort_columns)

    # Only a range's first and last groups can span other ranges, which bounds the broadcast size.
    summaries = (
        bucketed.filter(_group_spans_boundary(group_by, boundaries))
        .groupBy(RANGE_ID_COLUMN, *group_by)
        .agg(
            *(
                spec.summarise(spec.value, F.struct(*order_by)).alias(name)
                for name, spec in columns.items()
            )
        )
    )
    cross_range_window = Window.partitionBy(*group_by).orderBy(RANGE_ID_COLUMN)
    carryover = summaries.select(
        RANGE_ID_COLUMN,
        *group_by,
        *(
            spec.over(F.col(name), cross_range_window).alias(f"_far_{name}")
            for name, spec in columns.items()
        ),
    )

    local_window = Window.partitionBy(RANGE_ID_COLUMN, *group_by).orderBy(*order_by)
    result_columns = [
        spec.combine(spec.over(spec.value, local_window), F.col(f"_far_{name}")).alias(
            name
        )
        for name, spec in columns.items()
    ]
    partitioned = bucketed.repartitionById(len(boundaries) + 1, RANGE_ID_COLUMN)
    return partitioned.join(
        F.broadcast(carryover), [RANGE_ID_COLUMN, *group_by], "left"
    ).select(*rows.columns, *result_columns)


def select_rows_at_ranks(
    rows: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str],
    ranks_for_size: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the rows at the given ranks of each group in ascending order, such as the median.

    ``ranks_for_size`` maps a group's size to the 1-based target ranks; ``place_no`` in the result is the
    0-based index into those ranks. Only ranges that contain a target rank are sorted. Intended for
    low-cardinality group keys, such as months, because one row per group and rank is broadcast.
    """
    sort_columns = [*group_by, *order_by]
    bucketed = _sample_range_boundaries(
        rows, sort_columns, MIN_SELECTION_RANGES
    ).with_bucket(rows, RANGE_ID_COLUMN, sort_columns)
    group_window = Window.partitionBy(*group_by)
    range_counts = bucketed.groupBy(RANGE_ID_COLUMN, *group_by).count()
    target_ranks = (
        range_counts.withColumns(
            {
                "_before": F.sum("count").over(group_window.orderBy(RANGE_ID_COLUMN))
                - F.col("count"),
                "_total": F.sum("count").over(group_window),
            }
        )
        .select(
            "*",
            F.posexplode(F.array(*ranks_for_size(F.col("_total")))).alias(
                "place_no", "_place"
            ),
        )
        .withColumn("_wanted", F.col("_place") - F.col("_before"))
        .filter(F.col("_wanted").between(1, F.col("count")))
        .select(RANGE_ID_COLUMN, *group_by, "place_no", "_wanted")
    )
    local_window = Window.partitionBy(RANGE_ID_COLUMN, *group_by, "place_no").orderBy(
        *order_by
    )
    return (
        bucketed.join(F.broadcast(target_ranks), [RANGE_ID_COLUMN, *group_by])
        .withColumn("_place", F.row_number().over(local_window))
        .filter(F.col("_place") == F.col("_wanted"))
        .select(*rows.columns, "place_no")
    )


def _sample_range_boundaries(
    rows: DataFrame, columns: Sequence[str], min_ranges: int
) -> RangeBoundaries:
    """Pick evenly spaced boundaries in the sort order from a sample of at most about a million rows."""
    row_count = rows.count()
    sample_size = SAMPLES_PER_RANGE * min(
        max(row_count // ROWS_PER_RANGE, min_ranges), MAX_RANGES
    )
    # A table smaller than the sample size is used in full, with a smaller stride between boundaries.
    stride = max(SAMPLES_PER_RANGE * min(row_count, sample_size) // sample_size, 1)
    sample = rows.select(*columns).sample(
        sample_size / max(row_count, sample_size), seed=1
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct(*columns)))
    boundary_keys = F.filter(sorted_keys, lambda _, index: (index + 1) % stride == 0)
    return RangeBoundaries(
        sample.agg(boundary_keys.alias("cuts")).select(F.inline("cuts"))
    )


def _group_spans_boundary(
    group_by: Sequence[str], boundaries: RangeBoundaries
) -> Column:
    """Check whether either boundary of the row's range falls within the row's group."""

    def matches_group(boundary: Column) -> Column:
        return F.struct(*(boundary[name].alias(name) for name in group_by)) == F.struct(
            *group_by
        )

    if not group_by:
        return F.lit(True)
    return matches_group(
        F.get(boundaries.array(), F.col(RANGE_ID_COLUMN) - 1)
    ) | matches_group(F.get(boundaries.array(), RANGE_ID_COLUMN))
