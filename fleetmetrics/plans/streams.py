"""The streaming jobs run once over a whole history, returning their output table.

Each job starts its stream with an ``availableNow`` trigger, so it processes
every outcome row present and stops; a live deployment starts the same streams
from ``fleetmetrics.streaming`` with the 9-second processing-time trigger and
keeps them running. Outputs and checkpoints go to a new folder under the
session's checkpoint folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics import schemas
from fleetmetrics.operators import exposition, metrics
from fleetmetrics.operators.metrics import PREFIX
from fleetmetrics.plans import digests, pool
from fleetmetrics.schemas import SERIES
from fleetmetrics.sources.tables import load_tables
from fleetmetrics.sources.workdir import run_folder
from fleetmetrics.streaming import jobs

log = logging.getLogger(__name__)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_samples(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Samples appended cycle by cycle as outcome rows arrive."""
    base = run_folder(spark, "stream-samples")
    _run(jobs.run_samples(spark, root, f"{base}/samples", f"{base}/checkpoint", once=True, prefix=prefix))
    return jobs.read_appended(spark, f"{base}/samples", schemas.SAMPLES)


def stream_latest_gauges(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """The current series kept as streaming state, fed by the sample stream."""
    base = run_folder(spark, "stream-gauges")
    _run(jobs.run_samples(spark, root, f"{base}/samples", f"{base}/checkpoint-samples", once=True, prefix=prefix))
    _run(jobs.run_latest_gauges(spark, f"{base}/samples", f"{base}/current", f"{base}/checkpoint-current", once=True))
    return jobs.read_changes(spark, f"{base}/current", schemas.CURRENT, SERIES)


def stream_health_samples(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Up samples appended as outcome rows arrive."""
    base = run_folder(spark, "stream-health")
    _run(jobs.run_health_samples(spark, root, f"{base}/up", f"{base}/checkpoint", once=True, prefix=prefix))
    return spark.read.parquet(f"{base}/up").select("instance", "scrape_id", "row_seq", "metric", "value")


def stream_digest_top(spark: SparkSession, root: str) -> DataFrame:
    """Top query-shape groups ranked cycle by cycle as outcome rows arrive."""
    base = run_folder(spark, "stream-top")
    _run(jobs.run_digest_top(spark, root, f"{base}/top", f"{base}/checkpoint", once=True))
    return jobs.read_appended(spark, f"{base}/top", digests.published_top(load_tables(spark, root)).schema)


def stream_pool_report(spark: SparkSession, root: str) -> DataFrame:
    """Labelled pool report rows appended cycle by cycle as outcome rows arrive."""
    base = run_folder(spark, "stream-pool")
    _run(
        jobs.run_pool_report(
            spark, root, f"{base}/report", f"{base}/checkpoint", f"{base}/quarantine", once=True
        )
    )
    return jobs.read_appended(spark, f"{base}/report", pool.pool_report(load_tables(spark, root)).schema)


def stream_instance_health(spark: SparkSession, root: str) -> DataFrame:
    """The per-instance health summary kept as streaming state."""
    base = run_folder(spark, "stream-instance-health")
    _run(jobs.run_instance_health(spark, root, f"{base}/health", f"{base}/checkpoint", once=True))
    return jobs.read_changes(spark, f"{base}/health", jobs.HEALTH, ["instance"])


def fleet_exporter_run(spark: SparkSession, root: str, prefix: str = PREFIX, out: str | None = None) -> DataFrame:
    """Run the exporter fleet over the whole history; the export lines of the final series.

    Invalid pattern settings are reported at start (written beside the outputs and
    logged as a warning). Given an ``out`` used before, the run resumes from its
    checkpoints.
    """
    base = out or run_folder(spark, "exporter")
    invalid, running = jobs.run_exporter(spark, root, base, once=True, prefix=prefix)
    bad = invalid.count()
    if bad:
        log.warning("%d exporters have invalid pattern settings; see %s/invalid_settings", bad, base)
    for query in running:
        _run(query)
    current = jobs.current_series(spark, f"{base}/current")
    return exposition.exposition_lines(current, metrics.metric_catalog(spark, prefix), prefix)
