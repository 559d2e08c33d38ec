"""Four-week forecast of daily demand per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.model import Tables
from orderlens.models.fitting import clamp, cutoff_date
from orderlens.sources.scratch import materialize

PERIOD_DAYS = 28
PERIODS_PER_YEAR = 13

# Fractions of the latest log growth and of prior years' seasonal log growth that are expected to recur.
TREND_DAMPING = 0.2
SEASON_DAMPING = 0.3
# Additive smoothing for the growth ratio, so that noise in a low-volume category is not mistaken for a trend.
PRIOR_UNITS = 3


def category_demand_forecast(
    shop: Tables,
    holdout_days: int = PERIOD_DAYS,
    spike_fence: float = 1.5,
    max_growth: float = 2.0,
) -> DataFrame:
    """Forecast units ordered per category, across all statuses, for each of the 28 days after the cutoff.

    The forecast is level x trend x seasonality x weekday factor. Levels are means over four-week periods. The trend
    is the latest period-over-period growth, and seasonality is the mean growth into the forecast period in all prior
    years. Weekday factors are estimated from all weeks. After order lines are aggregated by category and day, group
    sizes are bounded by the number of days.

    Two parameters limit the effect of outliers such as campaigns and bulk orders; ``math.inf`` disables either.
    Daily demand is capped at ``spike_fence`` interquartile ranges above its period's upper quartile, and growth is
    clamped to a factor of ``max_growth`` in either direction.
    """
    cutoff = F.lit(cutoff_date(shop, holdout_days))
    series_df = materialize(_build_daily_series(shop, cutoff), "demand")
    series_df = series_df.join(
        F.broadcast(_compute_weekday_factors(series_df)), "weekday", "left"
    ).fillna(1.0, "weekday_factor")

    level = F.col("level")
    periods_ago = F.col("periods_ago")
    previous_level = F.lead(level).over(
        Window.partitionBy("category").orderBy(periods_ago)
    )
    growth = clamp(
        (level + PRIOR_UNITS) / (previous_level + PRIOR_UNITS),
        1 / max_growth,
        max_growth,
    )

    def mean_log_growth(condition: Column) -> Column:
        return F.zeroifnull(F.avg(F.when(condition, F.col("step"))))

    trend = mean_log_growth(periods_ago == 0) * TREND_DAMPING
    seasonality = (
        mean_log_growth((periods_ago + 1) % PERIODS_PER_YEAR == 0) * SEASON_DAMPING
    )
    forecast_levels_df = (
        _compute_period_levels(series_df, spike_fence)
        .withColumn("step", F.when(previous_level > 0, F.log(growth)))
        .groupBy("category")
        .agg(
            (F.min_by(level, periods_ago) * F.exp(trend + seasonality)).alias("outlook")
        )
    )
    return (
        series_df.filter(F.col("day") > 0)
        .join(forecast_levels_df, "category", "left")
        .select(
            "category",
            F.date_add(cutoff, "day").alias("forecast_date"),
            F.round(F.zeroifnull("outlook") * F.col("weekday_factor"), 4).alias(
                "forecast_units"
            ),
            F.col("units").alias("actual_units"),
        )
    )


def _build_daily_series(shop: Tables, cutoff: Column) -> DataFrame:
    """Build a zero-filled series of units per category and ``day``, the offset from the cutoff.

    Each series starts with the period of the category's first order. Categories with no orders by the cutoff are excluded.
    """
    demand_df = materialize(
        shop.order_items.join(shop.orders, "order_id")
        .join(shop.products.select("product_id", "category"), "product_id")
        .groupBy("category", F.datediff("order_date", cutoff).alias("day"))
        .agg(F.sum("quantity").alias("units")),
        "category-days",
    )
    return (
        demand_df.filter(F.col("day") <= 0)
        .groupBy("category")
        .agg((F.floor(-F.min("day") / PERIOD_DAYS) + 1).cast("int").alias("periods"))
        .select(
            "category",
            F.explode(
                F.sequence(1 - F.col("periods") * PERIOD_DAYS, F.lit(PERIOD_DAYS))
            ).alias("day"),
        )
        .join(demand_df, ["category", "day"], "left")
        .fillna(0, "units")
        .withColumn("weekday", F.pmod("day", F.lit(7)))
    )


def _compute_weekday_factors(series_df: DataFrame) -> DataFrame:
    """Compute each weekday's median share of weekly demand across all categories, normalised to a mean of 1."""
    week_window = Window.partitionBy(F.floor(-F.col("day") / 7))
    return (
        series_df.filter(F.col("day") <= 0)
        .groupBy("day", "weekday")
        .agg(F.sum(F.greatest("units", F.lit(0))).alias("units"))
        .withColumn("share", ratio("units", F.avg("units").over(week_window)))
        .groupBy("weekday")
        .agg(F.median("share").alias("share"))
        .select(
            "weekday",
            ratio("share", F.avg("share").over(Window.partitionBy())).alias(
                "weekday_factor"
            ),
        )
    )


def _compute_period_levels(series_df: DataFrame, spike_fence: float) -> DataFrame:
    """Compute mean daily demand per category and past period, after removing weekday effects and capping outliers."""
    quartiles = F.percentile("adjusted", [0.25, 0.75]).over(
        Window.partitionBy("category", "periods_ago")
    )
    return (
        series_df.filter((F.col("day") <= 0) & (F.col("weekday_factor") > 0))
        .withColumn("adjusted", F.greatest("units", F.lit(0)) / F.col("weekday_factor"))
        .withColumn("periods_ago", F.floor(-F.col("day") / PERIOD_DAYS))
        .withColumn("fence", quartiles[1] + spike_fence * (quartiles[1] - quartiles[0]))
        .groupBy("category", "periods_ago")
        .agg(F.avg(F.least("adjusted", "fence")).alias("level"))
    )
