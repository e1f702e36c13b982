"""Fit a baseline to each sender's deliveries and flag anomalous files before loading them.

A file's features (traits) are its line count, bad line rate, null rate per field and mean log-scaled
amounts. The model holds a robust centre and spread per sender and trait, so outliers in the training
data do not distort it. Scores also account for the sampling variance of small files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from tablehaul.functions.names import quote

# Standard deviations between the first and ninth deciles. The interquartile range is unsuitable: most
# files have no bad lines, yet a few bad lines are normal.
INTERDECILE_RANGE_SIGMAS = 2.563
# Scores are robust z-scores: the distance from the baseline in standard deviations.
DEFAULT_ANOMALY_THRESHOLD = 4.0


def delivery_traits(parsed_df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Return one row per file and trait, given ``parse_lines`` output with ``sender`` and ``delivered_at``.

    Sizes and amounts are on a log scale. The sampling variance of ``value`` is
    ``unit_variance / sample_size``.
    """
    field_names = parsed_df.schema["row"].dataType.names
    valid_values = {
        name: when(isnull("reason"), col(f"row.{quote(name)}")) for name in field_names
    }
    line_count = F.count("*")
    valid_count = count_if(isnull("reason"))

    def build_trait(
        name: str, value: Column, unit_variance: Column, sample_size: Column
    ) -> Column:
        return struct(
            lit(name).alias("trait"),
            value.alias("value"),
            unit_variance.alias("unit_variance"),
            sample_size.alias("sample_size"),
        )

    def build_rate_trait(name: str, count: Column, total: Column) -> Column:
        # Agresti-Coull smoothing avoids underestimating the variance for rates near 0 and 1.
        smoothed = (count + 2) / (total + 4)
        return build_trait(
            name, try_divide(count, total), smoothed * (1 - smoothed), total
        )

    traits = [
        build_trait("size", log(line_count), lit(1.0), line_count),
        build_rate_trait("bad_lines", line_count - valid_count, line_count),
    ]
    traits += [
        build_rate_trait(
            f"nulls:{name}", valid_count - F.count(valid_values[name]), valid_count
        )
        for name in field_names
    ]
    for name in amounts:
        log_amount = asinh(valid_values[name])
        traits.append(
            build_trait(
                f"level:{name}",
                avg(log_amount),
                var_samp(log_amount),
                F.count(log_amount),
            )
        )
    file_stats_df = parsed_df.groupBy("file_url", "sender").agg(
        F.max("delivered_at").alias("delivered_at"),
        line_count.alias("line_count"),
        (line_count - valid_count).alias("bad_lines"),
        array(*traits).alias("traits"),
    )
    return file_stats_df.select(*file_stats_df.columns[:-1], inline("traits")).filter(
        isnotnull("value")
    )


def fit_baseline(traits: DataFrame) -> DataFrame:
    """Fit the baseline model: the median (``centre``) and robust ``spread`` per sender and trait."""
    deciles = percentile_approx("value", [0.1, 0.5, 0.9])
    return traits.groupBy("sender", "trait").agg(
        F.count("*").alias("deliveries"),
        deciles[1].alias("centre"),
        ((deciles[2] - deciles[0]) / INTERDECILE_RANGE_SIGMAS).alias("spread"),
        zeroifnull(percentile_approx("unit_variance", 0.5)).alias("usual_variance"),
    )


def score_deliveries(
    traits: DataFrame, model: DataFrame, threshold: float = DEFAULT_ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each file's most anomalous ``trait``, that trait's signed ``score``, and an ``unusual`` flag.

    Files from senders missing from the model have a null score and are flagged as unusual.
    """
    variance = col("spread") ** 2 + greatest("unit_variance", "usual_variance") / col(
        "sample_size"
    )
    # The floor keeps the score finite for a trait with zero variance.
    z_score = (col("value") - col("centre")) / sqrt(greatest(variance, lit(1e-6)))
    scored_df = traits.join(model, ["sender", "trait"], "left").withColumn(
        "score", F.round(z_score, 3)
    )
    top_anomaly = F.max(
        when(isnotnull("score"), struct(F.abs("score").alias("size"), "trait", "score"))
    )
    return scored_df.groupBy(
        "file_url", "sender", "delivered_at", "line_count", "bad_lines"
    ).agg(
        top_anomaly["trait"].alias("trait"),
        top_anomaly["score"].alias("score"),
        coalesce(top_anomaly["size"] > threshold, lit(True)).alias("unusual"),
    )


def exclude_anomalous_files(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out the lines of files flagged as ``unusual`` so that a load does not publish them."""
    return lines.join(
        scores.filter("unusual").select("file_url"), "file_url", "left_anti"
    )
