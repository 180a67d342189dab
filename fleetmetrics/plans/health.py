"""Jobs over the collection-outcome log: failures, outages, gaps and summaries.

The log has one row per cycle (plus exact copies), so it is small next to the
snapshots; its per-instance windows partition by instance, and each instance
holds one row per cycle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles
from fleetmetrics.sources.tables import read_table

DEFAULT_GAP_MS = 30000


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return cycles.distinct_cycles(read_table(spark, root, "scrape_log"))


def up_value():
    return F.when(cycles.all_stages_ok(), F.lit(1.0)).otherwise(F.lit(0.0))


def health_summary(outcomes: DataFrame) -> DataFrame:
    """Per instance: cycles, failures per stage, the current up and the last full success.

    ``outcomes`` must hold each cycle once. The aggregate is order-free, so a
    streaming form can keep it as state.
    """
    ok = cycles.all_stages_ok()
    return outcomes.groupBy("instance").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(ok).alias("up_cycles"),
        F.count_if(F.col("connect_ok") == F.lit(False)).alias("connect_failures"),
        F.count_if(F.col("pool_ok") == F.lit(False)).alias("pool_failures"),
        F.count_if(F.col("digest_ok") == F.lit(False)).alias("digest_failures"),
        F.max("scrape_id").alias("last_scrape_id"),
        F.max_by(up_value(), "scrape_id").alias("last_up"),
        F.max(F.when(ok, F.col("scrape_id"))).alias("last_success_scrape_id"),
    )


def instance_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return health_summary(_outcomes(spark, root))


def scrape_stage_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every failed cycle with the stage that failed, its error and how late its row came."""
    rows = _outcomes(spark, root).filter(~cycles.all_stages_ok())
    stage = (
        F.when(F.col("connect_ok") == F.lit(False), F.lit("connect"))
        .when(~cycles.is_true(F.col("pool_ok")), F.lit("pool"))
        .otherwise(F.lit("digest"))
    )
    logged_ms = F.unix_millis(F.col("logged_at").cast("timestamp"))
    return rows.select(
        "instance", "scrape_id", stage.alias("failed_stage"), "error",
        (logged_ms - F.col("scrape_id")).alias("delay_ms"),
    )


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive failed cycles per instance, with the cycle that recovered.

    Runs are numbered by the gaps-and-islands rule: the count of successful cycles
    before a failed one is the same throughout its run.
    """
    rows = _outcomes(spark, root).select("instance", "scrape_id", cycles.all_stages_ok().alias("ok"))
    w = Window.partitionBy("instance").orderBy("scrape_id")
    rows = rows.select(
        "instance", "scrape_id", "ok",
        F.sum(F.col("ok").cast("int")).over(w).alias("run"),
        F.lead("scrape_id").over(w).alias("next_id"),
    )
    failed = rows.filter(~F.col("ok"))
    return failed.groupBy("instance", "run").agg(
        F.min("scrape_id").alias("first_scrape_id"),
        F.max("scrape_id").alias("last_scrape_id"),
        F.count(F.lit(1)).alias("cycles"),
        F.max_by("next_id", "scrape_id").alias("recovered_scrape_id"),
    ).select("instance", "first_scrape_id", "last_scrape_id", "cycles", "recovered_scrape_id")


def scrape_gaps(spark: SparkSession, root: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Consecutive cycles of an instance more than ``gap_ms`` apart."""
    rows = _outcomes(spark, root).select("instance", "scrape_id")
    w = Window.partitionBy("instance").orderBy("scrape_id")
    rows = rows.select("instance", F.lag("scrape_id").over(w).alias("prev_scrape_id"), "scrape_id")
    gap = F.col("scrape_id") - F.col("prev_scrape_id")
    return rows.filter(gap > F.lit(gap_ms)).select("instance", "prev_scrape_id", "scrape_id", gap.alias("gap_ms"))


def _unusable(rows: DataFrame, outcomes: DataFrame, stage_ok, source: str) -> DataFrame:
    per_cycle = rows.groupBy("instance", "scrape_id").agg(F.count(F.lit(1)).alias("rows"))
    status = outcomes.select("instance", "scrape_id", stage_ok.alias("_ok"))
    reason = F.when(F.col("_ok").isNull(), F.lit("no_log")).otherwise(F.lit("stage_failed"))
    return (
        per_cycle.join(status, ["instance", "scrape_id"], "left")
        .filter(~F.coalesce(F.col("_ok"), F.lit(False)))
        .select(F.lit(source).alias("source"), "instance", "scrape_id", reason.alias("reason"), "rows")
    )


def unusable_snapshot_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot cycles the stage gate drops: no outcome row, or a stage that failed.

    Snapshot rows are counted per cycle first (map-side partial counts), so the
    join with the outcome log sees one row per cycle, not one per snapshot row.
    """
    outcomes = _outcomes(spark, root)
    pool_rows = cycles.distinct_pool_rows(read_table(spark, root, "conn_pool"))
    digest_rows = cycles.distinct_digest_rows(read_table(spark, root, "query_digests"))
    return _unusable(pool_rows, outcomes, cycles.pool_stage_ok(), "conn_pool").unionByName(
        _unusable(digest_rows, outcomes, cycles.all_stages_ok(), "query_digests")
    )
