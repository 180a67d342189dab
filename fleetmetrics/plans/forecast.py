"""Forecast of query-shape executions per interval from their delta history.

Executions between consecutive completed snapshots (``digest_count_deltas``) are
summed per instance, digest and interval of ``interval_minutes``, counted at the
later snapshot. A shape is forecast to run as often as in its median interval:
bursts are common, histories are short and their first and last intervals cut
short, all of which pulls lines and means far off. The forecast covers the
intervals of the next hour after the instance's last interval with data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.plans.digests import digest_count_deltas

HORIZON_MINUTES = 60
INTERVAL_MINUTES = 5


def interval_executions(deltas: DataFrame, interval_minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Executions per ``instance, digest, interval`` (interval = scrape_id // interval length)."""
    width = interval_minutes * 60 * 1000
    return deltas.groupBy("instance", "digest", F.floor(F.col("scrape_id") / F.lit(width)).alias("interval")).agg(
        F.sum("executions").cast("double").alias("executions")
    )


def median_forecast(
    series: DataFrame, horizon_minutes: int = HORIZON_MINUTES, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Per shape, the median of its intervals for each interval of the horizon.

    ``series`` has ``instance, digest, interval, executions``.
    """
    width = interval_minutes * 60 * 1000
    steps = max(1, horizon_minutes // interval_minutes)
    typical = series.groupBy("instance", "digest").agg(
        F.median("executions").alias("forecast_executions"),
        F.regr_slope("executions", "interval").alias("slope"),
        F.avg("executions").alias("mean_executions"),
        F.count(F.lit(1)).alias("history_intervals"),
    )
    last = series.groupBy("instance").agg(F.max("interval").alias("last_interval"))
    ahead = F.explode(F.sequence(F.col("last_interval") + 1, F.col("last_interval") + steps)).alias("interval")
    return typical.join(last.select("instance", ahead), "instance").select(
        "instance",
        "digest",
        F.timestamp_millis((F.col("interval") * F.lit(width)).cast("bigint")).alias("interval_start"),
        "forecast_executions",
        "slope",
        "mean_executions",
        "history_intervals",
    )


def digest_volume_forecast(
    spark: SparkSession, root: str, horizon_minutes: int = HORIZON_MINUTES, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Each shape's executions per interval forecast for the next hour."""
    series = interval_executions(digest_count_deltas(spark, root), interval_minutes)
    return median_forecast(series, horizon_minutes, interval_minutes)
