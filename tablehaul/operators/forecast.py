"""Forecast daily row counts, so that incomplete loads can be detected without a source count."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    lit,
    regr_slope,
    sequence,
    weekday,
    when,
)

from tablehaul.functions.names import column

MIN_TRAINING_DAYS = 8


def forecast_daily_rows(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    time_col: str,
    train_from: date,
    forecast_from: date,
    forecast_to: date,
) -> DataFrame:
    """Return ``actual_rows`` and ``expected_rows`` per group and ``load_date`` in ``[forecast_from, forecast_to)``.

    For each group in ``groups_df``, fit a linear trend with a per-weekday intercept to the daily counts
    before ``forecast_from``, including days with no rows. The least-squares fit has a closed form: the
    slope is estimated on the residuals after subtracting the weekday means. All groups can therefore
    be fitted at once, using two windows over one row per group and day.
    """
    if (
        forecast_from - train_from
    ).days < MIN_TRAINING_DAYS or forecast_to <= forecast_from:
        raise ValueError(
            f"a forecast needs {MIN_TRAINING_DAYS} days to learn from and a day to predict"
        )
    last_day = forecast_to - timedelta(days=1)
    day = column(time_col).cast("date")
    counts_df = (
        df.filter(day.between(train_from, last_day))
        .groupBy(column(key), day.alias("load_date"))
        .agg(count("*").alias("actual_rows"))
    )
    calendar_df = groups_df.select(
        column(key),
        explode(sequence(lit(train_from), lit(last_day))).alias("load_date"),
    )
    daily_df = (
        calendar_df.join(counts_df, [key, "load_date"], "left")
        .fillna({"actual_rows": 0})
        .repartition(column(key))
    )

    is_training = col("load_date") < forecast_from
    elapsed_days = datediff("load_date", lit(train_from))
    actual = col("actual_rows")
    weekday_window = Window.partitionBy(column(key), weekday("load_date"))
    group_window = Window.partitionBy(column(key))
    centred_df = daily_df.withColumns(
        {
            "level": avg(when(is_training, actual)).over(weekday_window),
            "offset": elapsed_days
            - avg(when(is_training, elapsed_days)).over(weekday_window),
        }
    )
    slope = regr_slope(when(is_training, actual - col("level")), "offset").over(
        group_window
    )
    fitted_df = centred_df.withColumn(
        "expected_rows", col("level") + slope * col("offset")
    )
    return fitted_df.filter(~is_training).select(
        column(key), "load_date", "actual_rows", "expected_rows"
    )
