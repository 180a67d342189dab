"""Structured Streaming forms of the cycle-by-cycle jobs.

The outcome log is the stream: a cycle is handled when its ``scrape_log`` row
arrives, however late, and its snapshot rows are then read from the stored
tables. Progress and state live in checkpoint folders under the session's
checkpoint folder, so a stopped job resumes without losing cycles.
"""

from fleetmetrics.streaming.jobs import (
    run_digest_top,
    run_exporter,
    run_health_samples,
    run_instance_health,
    run_latest_gauges,
    run_pool_report,
    run_samples,
)

__all__ = [
    "run_digest_top",
    "run_exporter",
    "run_health_samples",
    "run_instance_health",
    "run_latest_gauges",
    "run_pool_report",
    "run_samples",
]
