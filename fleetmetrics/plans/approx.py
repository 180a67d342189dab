"""Approximate summaries: distinct shapes, latency quantiles and heavy shapes.

Each is one aggregate with a mergeable partial state, so Spark combines map-side
and shuffles only per-group sketches, never the rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles
from fleetmetrics.plans import pool
from fleetmetrics.sources.tables import load_tables

# Relative standard deviation of the distinct-count sketch: about 1%, so a 5%
# error is five deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.95, 0.99]
HEAVY_SHARE = 0.01


def approx_distinct_digests(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct digests per instance over all completed digest cycles."""
    t = load_tables(spark, root)
    rows = cycles.gated_digest_rows(t.query_digests, t.scrape_log)
    return rows.groupBy("instance").agg(
        F.approx_count_distinct("digest", DISTINCT_RSD).cast("bigint").alias("approx_digests"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile ping of ONLINE backends per instance and label."""
    report = pool.pool_report(load_tables(spark, root))
    rows = report.filter((F.col("status") == "ONLINE") & (F.col("Latency_us") > 0))
    q = F.percentile_approx("Latency_us", QUANTILES, QUANTILE_ACCURACY)
    out = rows.groupBy("instance", "hostgroup").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "instance",
        "hostgroup",
        "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50_us", "p95_us", "p99_us"])],
    )


def approx_heavy_digests(spark: SparkSession, root: str, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Digests with at least ``min_share`` of the executions in the latest snapshots.

    The per-digest totals are one partial aggregate; the fleet total is a scalar
    subquery, computed once and used as a constant. Shares are exact, which meets any
    approximation bound, and the aggregate's state per task is one row per digest.
    """
    t = load_tables(spark, root)
    rows = cycles.latest_digest_rows(t.query_digests, t.scrape_log).filter(F.col("count_star").isNotNull())
    per_digest = rows.groupBy("digest").agg(F.sum("count_star").alias("executions"))
    total = rows.agg(F.sum("count_star")).scalar()
    share = F.when(total > 0, F.col("executions") / total).cast("double")
    return per_digest.select("digest", share.alias("share")).filter(F.col("share") >= F.lit(min_share))
