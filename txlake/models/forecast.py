"""Forecast daily volume and revenue per category."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlake.config import CATEGORIES
from txlake.functions.columns import alias_columns, zero_if_null
from txlake.sources.scratch import checkpoint

# A category's weekday factor is shrunk towards the global one, which dominates below about this many payments.
SEASONALITY_PAYMENTS = 2_000


def forecast_categories(
    transactions: DataFrame,
    start_date: date,
    days: int = 7,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return forecasts and actuals for ``days`` days from ``start_date``, fitting only on earlier rows.

    Volume is the category's level times a weekday factor times a linear trend shared by all
    categories. Revenue is that volume times the category's mean transaction amount, which is far
    more stable than daily revenue because a few large payments dominate a single day.
    """
    is_history = F.col("tx_date") < start_date
    w_category = Window.partitionBy("category")
    w_date = Window.partitionBy("tx_date")
    w_weekday = Window.partitionBy("weekday")
    w_weekday_category = Window.partitionBy("weekday", "category")

    def mask_future(name: str) -> Column:
        return F.when(is_history, F.col(name))

    global_factor = F.coalesce(
        F.try_divide(
            F.sum(mask_future("count")).over(w_weekday),
            F.sum(mask_future("level")).over(w_weekday),
        ),
        F.lit(1),
    )
    weekday_factor = (
        zero_if_null(F.sum(mask_future("count")).over(w_weekday_category))
        + SEASONALITY_PAYMENTS * global_factor
    ) / (
        zero_if_null(F.sum(mask_future("level")).over(w_weekday_category))
        + SEASONALITY_PAYMENTS
    )
    # The weekday factors already capture the within-week trend, so centre time on each weekday's mean date.
    elapsed_days = zero_if_null(
        F.col("day_no") - F.avg(mask_future("day_no")).over(w_weekday)
    )
    volume = F.greatest(
        F.expr("typical * (1 + coalesce(growth, 0) * elapsed)"), F.lit(0.0)
    )
    return (
        _dense_daily_totals(
            transactions, start_date, start_date + timedelta(days=days - 1), categories
        )
        .withColumns(
            {
                "weekday": F.weekday("tx_date"),
                "day_no": F.unix_date("tx_date"),
                "level": F.avg(mask_future("count")).over(w_category),
                "ticket": F.try_divide(
                    F.sum(mask_future("amount")).over(w_category),
                    F.sum(mask_future("count")).over(w_category),
                ),
            }
        )
        .withColumns(
            {"typical": F.col("level") * weekday_factor, "elapsed": elapsed_days}
        )
        .withColumn(
            "excess",
            F.try_divide(
                F.sum(mask_future("count")).over(w_date), F.sum("typical").over(w_date)
            ),
        )
        .withColumn("growth", F.regr_slope("excess", "elapsed").over(w_category))
        .filter(~is_history)
        .select(
            *alias_columns(
                forecast_date="tx_date",
                category="category",
                actual_count="count",
                actual_amount="amount",
                forecast_count=volume,
                forecast_amount=volume
                * F.greatest(F.col("ticket").cast("double"), F.lit(0.0)),
            )
        )
    )


def _dense_daily_totals(
    transactions: DataFrame, start_date: date, end_date: date, categories: Sequence[str]
) -> DataFrame:
    """Return zero-filled daily ``count`` and ``amount`` per category, from the earliest stored date to ``end_date``."""
    totals = checkpoint(
        transactions.filter(F.col("tx_date") <= end_date)
        .groupBy(
            "tx_date",
            F.when(F.col("category").isin(*categories), F.col("category")).alias(
                "category"
            ),
        )
        .agg(*alias_columns(count=F.count("*"), amount=F.sum("amount")))
    )
    dates = F.sequence(F.least(F.min("tx_date"), F.lit(start_date)), F.lit(end_date))
    date_spine = totals.agg(F.explode(dates).alias("tx_date")).withColumn(
        "category", F.explode(F.lit(list(categories)))
    )
    return date_spine.join(totals, ["tx_date", "category"], "left").fillna(0)
