"""Per-state tax collection forecasts for remittance planning.

A single state's monthly series is too noisy to fit on its own, so growth and seasonality are
estimated across all states, and the total is allocated by each state's historical share. Sales are
first aggregated by state and month, so all window functions run over a small number of rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions.columns import coalesce_zero
from levyline.functions.dates import month_label, month_start
from levyline.functions.money import sum_money
from levyline.operators.ledger import Ledger
from levyline.sources.scratch import checkpoint

DEFAULT_FIRST_MONTH = date(2026, 1, 1)

# Clamp the year-over-year growth factor, treating extreme values as one-offs rather than trends.
MIN_GROWTH, MAX_GROWTH = 0.5, 2.0
# Weight of a month in a state's share, relative to the same month a year later.
YEARLY_DECAY = 0.8


def state_tax_forecast(
    ledger: Ledger, first_month: date = DEFAULT_FIRST_MONTH, months: int = 6
) -> DataFrame:
    """Return forecast and actual tax per state for `months` months, fitted on earlier months."""
    start = F.lit(first_month.replace(day=1))
    # A month is identified by its offset from the first forecast month.
    offset = F.months_between(month_start("txn_date"), start).cast("int")
    monthly_tax = checkpoint(
        ledger.state_invoices.groupBy("state_code", offset.alias("offset")).agg(
            sum_money("tax_collected").alias("tax")
        )
    )
    history = monthly_tax.where(F.col("offset") < 0)
    horizon = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("offset")
    return (
        _state_shares(history)
        .select("state_code", "share", horizon)
        .join(_overall_forecast(history, horizon), "offset")
        .join(monthly_tax, ["state_code", "offset"], "left")
        .select(
            "state_code",
            month_label(F.add_months(start, "offset")).alias("period"),
            coalesce_zero("tax").alias("actual_tax"),
            F.round(F.greatest(F.col("share") * F.col("overall"), F.lit(0.0)), 2).alias(
                "forecast_tax"
            ),
        )
    )


def _state_shares(history: DataFrame) -> DataFrame:
    weight = F.sum(F.col("tax") * F.pow(F.lit(YEARLY_DECAY), -F.col("offset") / 12))
    share = F.try_divide("weight", F.sum("weight").over(Window.partitionBy()))
    return (
        history.groupBy("state_code")
        .agg(weight.alias("weight"))
        .select("state_code", coalesce_zero(share).alias("share"))
    )


def _overall_forecast(history: DataFrame, horizon: Column) -> DataFrame:
    """Forecast total tax across all states for each month in the horizon.

    The forecast is the growth-adjusted mean of the same calendar month in earlier years.
    It falls back to all months if the history does not include that calendar month.
    """
    totals = history.groupBy(F.col("offset").alias("past")).agg(
        F.sum("tax").cast("double").alias("tax")
    )
    all_months = Window.partitionBy()
    prior_year_tax = F.sum("tax").over(Window.orderBy("past").rangeBetween(-12, -12))
    comparable_tax = F.when(F.col("year_before").isNotNull(), F.col("tax"))
    growth = F.coalesce(
        F.try_divide(
            F.sum(comparable_tax).over(all_months),
            F.sum("year_before").over(all_months),
        ),
        F.lit(1.0),
    )
    months_apart = F.col("offset") - F.col("past")
    # Expected level of a past month relative to the forecast month, given the growth trend.
    trend_factor = F.pow("growth", -months_apart / 12)

    def estimate_level(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("tax"))),
            F.sum(F.when(condition, trend_factor)),
        )

    return (
        totals.withColumn("year_before", prior_year_tax)
        .withColumn(
            "growth", F.least(F.greatest(growth, F.lit(MIN_GROWTH)), F.lit(MAX_GROWTH))
        )
        .select("past", "tax", "growth", horizon)
        .groupBy("offset")
        .agg(
            F.coalesce(
                estimate_level(months_apart % 12 == 0), estimate_level(F.lit(True))
            ).alias("overall")
        )
    )
