"""Approximate statistics and fitted baselines for load planning and anomaly detection."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from tablehaul.functions.times import micros_between, timestamp_ntz_literal
from tablehaul.jobs.charges import CHARGE_SCHEMA, FORMATS, validate_feeds
from tablehaul.jobs.membership import create_warehouse, read
from tablehaul.operators import anomalies, sketches
from tablehaul.operators.forecast import forecast_daily_rows
from tablehaul.operators.lines import select_valid_rows

LAG_PERCENTILES = [50, 95, 99]
# Deliveries before this cutoff are the training data for the baseline model.
SCREENING_START = datetime(2024, 6, 21)


def distinct_keys_per_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visits and accounts per load day and overall, as a cheap complement to row counts."""
    load_day = coalesce(col("created_on").cast("date").cast("string"), lit("undated"))
    visits = read(spark, data_dir, "facility_visits").withColumn("load_day", load_day)
    estimate_columns = {"visit_estimate": "visit_id", "user_estimate": "user_id"}
    return sketches.estimate_distinct(
        visits, "load_day", estimate_columns, overall="all"
    )


def visit_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate range boundaries that balance the visit log across 32 parallel readers despite skewed IDs."""
    return sketches.estimate_range_boundaries(
        read(spark, data_dir, "facility_visits"), "visit_id", ranges=32
    )


def arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of visit arrival lag per channel, to size the lookback window of incremental loads."""
    lag = micros_between(col("visited_at"), col("created_on"))
    lags = read(spark, data_dir, "facility_visits").withColumn("lag", lag)
    return sketches.estimate_percentiles(
        lags, ["channel"], "lag", [pct / 100 for pct in LAG_PERCENTILES]
    ).select(
        "channel",
        get(lit(LAG_PERCENTILES), "position").alias("pct"),
        col("value").alias("lag_micros"),
        col("row_count").alias("lag_rows"),
    )


def hot_visit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and facilities with at least 1% of all visits, which would skew a read or a join."""
    return sketches.find_hot_keys(
        read(spark, data_dir, "facility_visits"), ["user_id", "facility_id"], share=0.01
    )


def expected_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's daily visit counts in June with a forecast fitted on January to May."""
    visits = read(spark, data_dir, "facility_visits")
    facilities = read(spark, data_dir, "facilities")
    return forecast_daily_rows(
        visits,
        facilities,
        "facility_id",
        "created_on",
        date(2024, 1, 1),
        date(2024, 6, 1),
        date(2024, 7, 1),
    )


def anomalous_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivered file against its sender's baseline; ``learnt_from`` flags the training files.

    The lines are read once. The features and the model are saved as tables so that later files can be scored.
    """
    warehouse = create_warehouse(spark)
    features = warehouse.table("delivery_traits")
    model = warehouse.table("delivery_model")
    parsed = validate_feeds(
        read(spark, data_dir, "feed_lines"), *FORMATS
    ).withColumnRenamed("dialect", "sender")
    is_training = col("delivered_at") < timestamp_ntz_literal(SCREENING_START)
    features.replace(anomalies.delivery_traits(parsed, amounts=["amount"]))
    model.replace(anomalies.fit_baseline(features.read().filter(is_training)))
    return anomalies.score_deliveries(features.read(), model.read()).withColumn(
        "learnt_from", is_training
    )


def screened_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of all deliveries except anomalous ones, which are held back for manual review."""
    lines = anomalies.exclude_anomalous_files(
        read(spark, data_dir, "feed_lines"), anomalous_deliveries(spark, data_dir)
    )
    target = create_warehouse(spark).table("charges")
    target.replace(
        select_valid_rows(
            validate_feeds(lines, *FORMATS), CHARGE_SCHEMA, keep=["file_url"]
        )
    )
    return target.read()
