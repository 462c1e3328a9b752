"""Forecast daily unit demand per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join
from salesmart.operators.rows import build_date_spine, global_aggregate
from salesmart.period import Period
from salesmart.reports.sales import daily_category_sales
from salesmart.schemas import CATEGORY
from salesmart.workspace import materialize

# A day is an outlier (promotion or outage) if it deviates by more than this factor from the median
# of the same weekday in the surrounding weeks.
_OUTLIER_FACTOR = 2
_WINDOW_RADIUS_WEEKS = 4
# The slope is shrunk by half with this many days of history, and less as the history grows.
_TREND_PRIOR_DAYS = 21


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    horizon: Period,
    half_life_days: float = 120,
) -> DataFrame:
    """Return forecast and actual daily units for each category with sales before the horizon.

    Fits a linear trend to each category's full history, with weights that halve every
    ``half_life_days``, and multiplies it by shop-wide weekly seasonality. Outliers (promotions and
    outages) are detected on shop-wide totals, which are the least noisy, and excluded from both.
    """
    daily_sales = materialize(
        daily_category_sales(orders, items, products).drop("cents")
    )
    history = daily_sales.filter(F.col("sales_date") < horizon.first)
    training_days = materialize(_select_training_days(history, horizon))

    # Least squares with each day weighted by seasonality and recency. Days without sales contribute
    # nothing to a category's sums, so they need no zero-filled rows.
    seasonality = F.col("rhythm")
    day_offset = F.col("age")
    units = F.col("units")
    decay = F.pow(
        2,
        (day_offset - F.lit(training_days.agg(F.max(day_offset)).first()[0]))
        / half_life_days,
    )
    category_sums = (
        skew_join(history, training_days, "sales_date", "left")
        .groupBy(CATEGORY)
        .agg(
            F.sum(decay * units).alias("y"),
            F.sum(decay * day_offset * units).alias("xy"),
        )
    )
    moments = F.struct(
        F.sum(decay * seasonality).alias("w"),
        F.sum(decay * seasonality * day_offset).alias("x"),
        F.sum(decay * seasonality * day_offset * day_offset).alias("xx"),
    )
    w, x, xx, y, xy = map(F.col, ("shop.w", "shop.x", "shop.xx", "y", "xy"))
    ridge_penalty = w * w * _TREND_PRIOR_DAYS**2 / 12
    slope = F.try_divide(w * xy - x * y, w * xx - x * x + ridge_penalty)
    trends = category_sums.withColumn(
        "shop", global_aggregate(training_days, moments)
    ).select(
        CATEGORY, slope.alias("slope"), F.try_divide(y - slope * x, w).alias("level")
    )

    dates = F.sequence(F.lit(horizon.first), F.lit(horizon.last))
    grid = (
        trends.select("*", F.posexplode(dates).alias("age", "sales_date"))
        .withColumn("weekday", F.weekday("sales_date"))
        .join(
            training_days.groupBy("weekday").agg(F.max("rhythm").alias("rhythm")),
            "weekday",
            "left",
        )
    )
    forecast = (F.col("level") + F.col("slope") * day_offset) * F.coalesce(
        seasonality, F.lit(1)
    )
    return skew_join(
        grid, daily_sales, [CATEGORY, "sales_date"], "left", match_nulls=True
    ).select(
        CATEGORY,
        F.col("sales_date").alias("forecast_date"),
        F.coalesce(units, F.lit(0)).alias("actual_units"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
    )


def _select_training_days(history: DataFrame, horizon: Period) -> DataFrame:
    """Return non-outlier days with a negative day offset (``age``) and seasonality (``rhythm``)."""
    daily_units = history.groupBy("sales_date").agg(F.sum("units").alias("total"))
    totals = (
        build_date_spine(daily_units, "sales_date")
        .join(daily_units, "sales_date", "left")
        .fillna(0)
    )
    totals = totals.withColumns(
        {
            "weekday": F.weekday("sales_date"),
            "age": F.datediff("sales_date", F.lit(horizon.first)),
        }
    )
    weekday_window = Window.partitionBy("weekday")
    rolling_window = weekday_window.orderBy("sales_date").rowsBetween(
        -_WINDOW_RADIUS_WEEKS, _WINDOW_RADIUS_WEEKS
    )
    totals = totals.withColumn(
        "around", F.array_sort(F.collect_list("total").over(rolling_window))
    )
    median = F.get("around", (F.array_size("around") / 2).cast("int"))
    total = F.col("total")
    # At low volume, noise alone can exceed any ratio. It scales with the square root of the count.
    within_noise = F.abs(total - median) <= 8 * F.sqrt(median + 1)
    is_inlier = within_noise | total.between(
        median / _OUTLIER_FACTOR, median * _OUTLIER_FACTOR
    )

    inliers = totals.filter(is_inlier)
    seasonality = F.try_divide(
        "weekday_mean", global_aggregate(inliers, F.avg("total"))
    )
    return inliers.withColumn(
        "weekday_mean", F.avg("total").over(weekday_window)
    ).select("sales_date", "weekday", "age", seasonality.alias("rhythm"))
