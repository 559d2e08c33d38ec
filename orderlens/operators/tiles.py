"""Exact ``ntile`` over a whole table, without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Each bracket around a tile boundary holds about 4 / SKETCH_ACCURACY of the rows.
SKETCH_ACCURACY = 10_000
# Upper bound on the natural logarithm of any 64-bit ID.
LOG_ID_LIMIT = 45


def with_ntiles(
    rows: DataFrame, num_tiles: int, tie_breaker: str, **measures: Column
) -> DataFrame:
    """Add one column per integer or decimal measure, equal to ``ntile(num_tiles)`` ordered by that measure ascending.

    Tile sizes differ by at most one, with larger tiles first, and the unique integer ``tie_breaker`` orders equal
    values. Only each tile's first row is located: one pass brackets it with a quantile sketch, and a second sorts
    just the brackets. Every row is then compared with these boundaries, so the table itself is never shuffled.
    Pass a stored or materialized table.
    """
    row_count = rows.count()
    min_tile_size, remainder = divmod(row_count, num_tiles)
    start_ranks = [
        min_tile_size * tile_index + min(remainder, tile_index) + 1
        for tile_index in range(1, min(num_tiles, row_count))
    ]
    points = rows.select(F.posexplode(F.array(*measures.values())), tie_breaker).toDF(
        "measure", "value", "tie"
    )
    boundaries = (
        _select_points_at_ranks(
            points.withColumn("key", _sort_key(points)), start_ranks, row_count
        )
        if start_ranks
        else []
    )
    if len(boundaries) != len(start_ranks) * len(measures):
        raise ValueError(
            "measures must not be null, and the tie breaker must be unique"
        )

    def assign_tile(measure_index: int, value: Column) -> Column:
        boundary_flags = [
            (value > boundary.value)
            | ((value == boundary.value) & (F.col(tie_breaker) >= boundary.tie))
            for boundary in boundaries
            if boundary.measure == measure_index
        ]
        return sum(
            (flag.cast("long") for flag in boundary_flags), F.lit(1).cast("long")
        )

    return rows.withColumns(
        {
            name: assign_tile(i, value)
            for i, (name, value) in enumerate(measures.items())
        }
    )


def _sort_key(points: DataFrame) -> Column:
    """Return a double that is non-decreasing in ``value, tie`` order, so that a sketch can split tied values."""
    scale = getattr(points.schema["value"].dataType, "scale", 0)
    tie_fraction = (
        f"(signum(tie) * log1p(abs(double(tie))) + {LOG_ID_LIMIT}) / {2 * LOG_ID_LIMIT}"
    )
    return F.expr(f"double(value * {10**scale}) + {tie_fraction}")


def _select_points_at_ranks(
    points: DataFrame, ranks: list[int], row_count: int
) -> list[Row]:
    """Collect the points at the given ranks for each measure."""
    margin = 2 / SKETCH_ACCURACY + 2 / row_count
    quantiles = [
        min(max(rank / row_count + sign * margin, 0.0), 1.0)
        for rank in ranks
        for sign in (-1, 1)
    ]
    sketches = points.groupBy("measure").agg(
        F.percentile_approx("key", quantiles, SKETCH_ACCURACY).alias("edges")
    )
    lower_bounds_reached = " + ".join(
        f"int(key >= edges[{2 * i}])" for i in range(len(ranks))
    )
    upper_bounds_exceeded = " + ".join(
        f"int(key > edges[{2 * i + 1}])" for i in range(len(ranks))
    )

    # Points outside the brackets are only counted, not sorted.
    zones = points.join(F.broadcast(sketches), "measure").selectExpr(
        "measure",
        f"{lower_bounds_reached} + {upper_bounds_exceeded} AS zone",
        f"if({lower_bounds_reached} > {upper_bounds_exceeded}, struct(value, tie), NULL) AS point",
    )
    rank = F.sum("count").over(Window.partitionBy("measure").orderBy("zone", "point"))
    ranked = (
        zones.groupBy(zones.columns)
        .count()
        .withColumn("place", rank)
        .filter(F.col("place").isin(ranks))
    )
    return ranked.filter("point IS NOT NULL").select("measure", "point.*").collect()
